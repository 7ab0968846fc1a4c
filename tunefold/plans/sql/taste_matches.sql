-- Cosine between the genre profiles of the busiest listener and of every other listener.
WITH pl AS (SELECT DISTINCT * FROM playlists), pt AS (SELECT DISTINCT * FROM playlist_tracks),
ta AS (SELECT DISTINCT * FROM track_artists), ag AS (SELECT DISTINCT * FROM artist_genres),
me AS (SELECT owner_id FROM pl GROUP BY owner_id ORDER BY count(DISTINCT id) DESC, owner_id LIMIT 1),
profile AS (
  SELECT pl.owner_id, g.name, CAST(count(*) AS DOUBLE) AS n
  FROM pl JOIN pt ON pt.id = pl.id JOIN ta ON ta.id = pt.track_id JOIN ag ON ag.id = ta.artist_id JOIN genres g ON g.id = ag.genre_id
  GROUP BY pl.owner_id, g.name),
mine AS (SELECT name, n FROM profile WHERE owner_id = (SELECT owner_id FROM me))
SELECT p.owner_id, coalesce(sum(p.n * m.n), 0) / (sqrt(sum(p.n * p.n)) * (SELECT sqrt(sum(n * n)) FROM mine)) AS similarity,
       count(m.n) AS shared_genres
FROM profile p LEFT JOIN mine m ON m.name IS NOT DISTINCT FROM p.name
WHERE p.owner_id <> (SELECT owner_id FROM me) AND EXISTS (SELECT 1 FROM mine)
GROUP BY p.owner_id
