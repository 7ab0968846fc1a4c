-- For every listener, others' ten most frequent genres among those the listener never reaches.
WITH p AS (SELECT DISTINCT * FROM playlists),
pt AS (SELECT DISTINCT * FROM playlist_tracks),
ta AS (SELECT DISTINCT * FROM track_artists),
ag AS (SELECT DISTINCT * FROM artist_genres),
g AS (SELECT DISTINCT * FROM genres),
j AS (SELECT p.owner_id, g.name AS genre_name
      FROM p JOIN pt ON p.id = pt.id JOIN ta ON pt.track_id = ta.id
      JOIN ag ON ta.artist_id = ag.id JOIN g ON ag.genre_id = g.id),
own AS (SELECT DISTINCT owner_id, genre_name FROM j),
users AS (SELECT DISTINCT owner_id AS user_id FROM p),
c AS (SELECT users.user_id, j.genre_name, count(*) AS occurrences
      FROM users JOIN j ON j.owner_id <> users.user_id
      WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.owner_id = users.user_id AND own.genre_name = j.genre_name)
      GROUP BY users.user_id, j.genre_name),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY occurrences DESC, genre_name) AS rk FROM c)
SELECT user_id AS owner_id, CAST(rk AS INTEGER) AS rank, genre_name, CAST(occurrences AS BIGINT) AS occurrences
FROM r WHERE rk <= 10
