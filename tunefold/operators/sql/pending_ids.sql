-- Referenced album and artist ids with no entity row.
SELECT DISTINCT 'album' AS entity, album_id AS id FROM tracks
WHERE album_id <> '' AND album_id NOT IN (SELECT id FROM albums)
UNION ALL
SELECT DISTINCT 'artist' AS entity, artist_id AS id
FROM (SELECT artist_id FROM track_artists UNION SELECT artist_id FROM album_artists)
WHERE artist_id NOT IN (SELECT id FROM artists)
