-- Row counts of the twelve stored warehouse tables: distinct rows of each source.
SELECT 'genre' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM genres)
UNION ALL SELECT 'album', count(*) FROM (SELECT DISTINCT * FROM albums)
UNION ALL SELECT 'artist', count(*) FROM (SELECT DISTINCT * FROM artists)
UNION ALL SELECT 'playlist', count(*) FROM (SELECT DISTINCT * FROM playlists)
UNION ALL SELECT 'track', count(*) FROM (SELECT DISTINCT * FROM tracks)
UNION ALL SELECT 'owner', count(*) FROM (SELECT DISTINCT * FROM owners)
UNION ALL SELECT 'album_artists', count(*) FROM (SELECT DISTINCT * FROM album_artists)
UNION ALL SELECT 'album_tracks', count(*) FROM (SELECT DISTINCT album_id, id FROM tracks)
UNION ALL SELECT 'artist_genres', count(*) FROM (SELECT DISTINCT * FROM artist_genres)
UNION ALL SELECT 'playlist_tracks', count(*) FROM (SELECT DISTINCT * FROM playlist_tracks)
UNION ALL SELECT 'track_artists', count(*) FROM (SELECT DISTINCT * FROM track_artists)
UNION ALL SELECT 'user_password', count(*) FROM (
  SELECT DISTINCT id FROM owners WHERE id <> 'admin' UNION ALL SELECT 'admin')
