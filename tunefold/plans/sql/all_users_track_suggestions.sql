-- Track suggestions for every listener with seed 'tunefold', ranked by md5 draw order.
WITH p AS (SELECT DISTINCT * FROM playlists),
pt AS (SELECT DISTINCT * FROM playlist_tracks),
ta AS (SELECT DISTINCT * FROM track_artists),
ag AS (SELECT DISTINCT * FROM artist_genres),
g AS (SELECT DISTINCT * FROM genres),
t AS (SELECT DISTINCT * FROM tracks),
a AS (SELECT DISTINCT * FROM artists),
j AS (SELECT p.owner_id, g.id AS genre_id, g.name AS genre_name
      FROM p JOIN pt ON p.id = pt.id JOIN ta ON pt.track_id = ta.id
      JOIN ag ON ta.artist_id = ag.id JOIN g ON ag.genre_id = g.id),
users AS (SELECT DISTINCT owner_id AS user_id FROM p),
c AS (SELECT users.user_id, j.genre_id, j.genre_name, count(*) AS occurrences
      FROM users JOIN j ON j.owner_id <> users.user_id
      GROUP BY users.user_id, j.genre_id, j.genre_name),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                         ORDER BY occurrences DESC, genre_name, genre_id) AS rk FROM c) WHERE rk <= 10),
cand AS (SELECT t.id AS track_id, a.id AS artist_id, ag.genre_id, t.name AS track_name, a.name AS artist_name,
                md5('tunefold' || ':' || t.id || ':' || a.id || ':' || CAST(ag.genre_id AS VARCHAR)) AS draw
         FROM ag JOIN a ON a.id = ag.id JOIN ta ON ta.artist_id = a.id JOIN t ON t.id = ta.id
         WHERE t.popularity > 0),
picks AS (SELECT top.user_id, cand.*, top.genre_name,
                 row_number() OVER (PARTITION BY top.user_id ORDER BY draw, track_id, artist_id, cand.genre_id) AS rk
          FROM top JOIN cand ON cand.genre_id = top.genre_id)
SELECT user_id AS owner_id, CAST(rk AS INTEGER) AS rank, track_id, artist_id, CAST(genre_id AS BIGINT) AS genre_id,
       track_name, artist_name, genre_name
FROM picks WHERE rk <= 10
