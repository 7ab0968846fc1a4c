-- Every listener's ten most frequent genres with rank.
WITH p AS (SELECT DISTINCT * FROM playlists),
pt AS (SELECT DISTINCT * FROM playlist_tracks),
ta AS (SELECT DISTINCT * FROM track_artists),
ag AS (SELECT DISTINCT * FROM artist_genres),
g AS (SELECT DISTINCT * FROM genres),
c AS (SELECT p.owner_id, g.name AS genre_name, count(*) AS occurrences
      FROM p JOIN pt ON p.id = pt.id JOIN ta ON pt.track_id = ta.id
      JOIN ag ON ta.artist_id = ag.id JOIN g ON ag.genre_id = g.id
      GROUP BY p.owner_id, g.name),
r AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY occurrences DESC, genre_name) AS rk FROM c)
SELECT owner_id, CAST(rk AS INTEGER) AS rank, genre_name, CAST(occurrences AS BIGINT) AS occurrences
FROM r WHERE rk <= 10
