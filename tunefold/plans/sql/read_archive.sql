-- Tracks as read back from archive text: cleaned single-line text, whole-second UTC times, -1 popularity as NULL.
SELECT replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') AS id,
       replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') AS name,
       replace(replace(translate(regexp_replace(coalesce(album_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') AS album_id,
       timezone('UTC', date_trunc('second', added)) AS added, duration_ms, track_number, explicit,
       CASE WHEN popularity = -1 THEN NULL ELSE popularity END AS popularity
FROM (SELECT DISTINCT * FROM tracks)
