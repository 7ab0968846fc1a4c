-- Artists and entries in total and those reaching at least one genre of the dictionary.
WITH p AS (SELECT DISTINCT * FROM playlists),
pt AS (SELECT DISTINCT * FROM playlist_tracks),
ta AS (SELECT DISTINCT * FROM track_artists),
ag AS (SELECT DISTINCT * FROM artist_genres),
g AS (SELECT DISTINCT * FROM genres),
a AS (SELECT DISTINCT * FROM artists),
ga AS (SELECT DISTINCT ag.id FROM ag WHERE ag.genre_id IN (SELECT id FROM g)),
gt AS (SELECT DISTINCT ta.id FROM ta WHERE ta.artist_id IN (SELECT id FROM ga)),
e AS (SELECT pt.track_id FROM p JOIN pt ON p.id = pt.id)
SELECT (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM a) AS artists,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM a WHERE id IN (SELECT id FROM ga)) AS artists_with_genre,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS entries,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE track_id IN (SELECT id FROM gt)) AS entries_with_genre
