-- Stored references that point at no row, per link column.
SELECT 'tracks' AS table_name, 'album_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM albums x WHERE x.id = r.album_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.album_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM albums x WHERE x.id = r.album_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM tracks) r WHERE r.album_id <> ''
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM playlists x WHERE x.id = r.id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM playlists x WHERE x.id = r.id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM playlist_tracks) r
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'track_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracks x WHERE x.id = r.track_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.track_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracks x WHERE x.id = r.track_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM playlist_tracks) r
UNION ALL
SELECT 'track_artists' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracks x WHERE x.id = r.id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracks x WHERE x.id = r.id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM track_artists) r
UNION ALL
SELECT 'track_artists' AS table_name, 'artist_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.artist_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.artist_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.artist_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM track_artists) r
UNION ALL
SELECT 'album_artists' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM albums x WHERE x.id = r.id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM albums x WHERE x.id = r.id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM album_artists) r
UNION ALL
SELECT 'album_artists' AS table_name, 'artist_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.artist_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.artist_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.artist_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM album_artists) r
UNION ALL
SELECT 'artist_genres' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.id = r.id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM artist_genres) r
UNION ALL
SELECT 'artist_genres' AS table_name, 'genre_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM genres x WHERE x.id = r.genre_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.genre_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM genres x WHERE x.id = r.genre_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM artist_genres) r
UNION ALL
SELECT 'playlists' AS table_name, 'owner_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM owners x WHERE x.id = r.owner_id)) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT r.owner_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM owners x WHERE x.id = r.owner_id)) AS BIGINT) AS dangling_ids
FROM (SELECT DISTINCT * FROM playlists) r
