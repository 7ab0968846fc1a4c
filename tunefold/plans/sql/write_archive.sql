-- Archive text lines of every stored table: cleaned, quoted strings; bare numbers and booleans;
-- -1 for a NULL integer; whole-second UTC times.
SELECT DISTINCT 'genre' AS table_name, CAST(coalesce(id, -1) AS VARCHAR) || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT id, name FROM genres)
UNION ALL
SELECT DISTINCT 'album' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || CAST(coalesce(tracks, -1) AS VARCHAR) || '|' || CAST(coalesce(popularity, -1) AS VARCHAR) AS line FROM (SELECT DISTINCT id, name, tracks, popularity FROM albums)
UNION ALL
SELECT DISTINCT 'artist' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || CAST(coalesce(popularity, -1) AS VARCHAR) || '|' || CAST(coalesce(followers, -1) AS VARCHAR) AS line FROM (SELECT DISTINCT id, name, popularity, followers FROM artists)
UNION ALL
SELECT DISTINCT 'playlist' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(description, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(owner_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || CASE WHEN public THEN 'true' WHEN NOT public THEN 'false' ELSE '' END || '|' || CAST(coalesce(followers, -1) AS VARCHAR) || '|' || CAST(coalesce(total_tracks, -1) AS VARCHAR) AS line FROM (SELECT DISTINCT id, name, description, owner_id, public, followers, total_tracks FROM playlists)
UNION ALL
SELECT DISTINCT 'track' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(album_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || coalesce(strftime(timezone('UTC', added), '%Y-%m-%dT%H:%M:%SZ'), '') || '"' || '|' || CAST(coalesce(duration_ms, -1) AS VARCHAR) || '|' || CAST(coalesce(track_number, -1) AS VARCHAR) || '|' || CASE WHEN explicit THEN 'true' WHEN NOT explicit THEN 'false' ELSE '' END || '|' || CAST(coalesce(popularity, -1) AS VARCHAR) AS line FROM (SELECT DISTINCT id, name, album_id, added, duration_ms, track_number, explicit, popularity FROM tracks)
UNION ALL
SELECT DISTINCT 'owner' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT id, name FROM owners)
UNION ALL
SELECT DISTINCT 'album_artists' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(artist_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT id, artist_id FROM album_artists)
UNION ALL
SELECT DISTINCT 'album_tracks' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(track_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT album_id AS id, id AS track_id FROM tracks)
UNION ALL
SELECT DISTINCT 'artist_genres' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || CAST(coalesce(genre_id, -1) AS VARCHAR) AS line FROM (SELECT DISTINCT id, genre_id FROM artist_genres)
UNION ALL
SELECT DISTINCT 'playlist_tracks' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(track_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT id, track_id FROM playlist_tracks)
UNION ALL
SELECT DISTINCT 'track_artists' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(artist_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' AS line FROM (SELECT DISTINCT id, artist_id FROM track_artists)
UNION ALL
SELECT DISTINCT 'user_password' AS table_name, '"' || replace(replace(translate(regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || '"' || replace(replace(translate(regexp_replace(coalesce(password, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'), chr(13), ' '), chr(10), ' ') || '"' || '|' || CASE WHEN is_admin THEN 'true' WHEN NOT is_admin THEN 'false' ELSE '' END AS line FROM (SELECT id, '' AS password, false AS is_admin FROM (SELECT DISTINCT id FROM owners WHERE id <> 'admin') UNION ALL SELECT 'admin', '', true)
