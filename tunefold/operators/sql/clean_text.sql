-- Playlist names and descriptions cleaned: NULL to empty, outer U+0000..U+0020 trimmed, " to ' and | to :.
SELECT id,
       translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name,
       translate(regexp_replace(coalesce(description, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS description
FROM (SELECT DISTINCT * FROM playlists)
