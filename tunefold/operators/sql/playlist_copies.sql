-- Playlists with at least four fifths of their tracks in common, from the counts of all pairs.
WITH pl AS (SELECT DISTINCT id FROM playlists), pt AS (SELECT DISTINCT id, track_id FROM playlist_tracks WHERE id IN (SELECT id FROM pl)),
sizes AS (SELECT id, count(*) AS n FROM pt GROUP BY id),
pairs AS (SELECT a.id, b.id AS other, count(*) AS n_both FROM pt a JOIN pt b ON b.track_id = a.track_id AND b.id <> a.id GROUP BY a.id, b.id),
near AS (
  SELECT p.id, p.other, n_both::DOUBLE / (x.n + y.n - n_both) AS similarity
  FROM pairs p JOIN sizes x ON x.id = p.id JOIN sizes y ON y.id = p.other WHERE 5 * n_both >= 4 * (x.n + y.n - n_both)),
ranked AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other) AS place FROM near)
SELECT pl.id, coalesce(copies, 0) AS copies, other AS closest_id, similarity FROM pl LEFT JOIN ranked r ON r.id = pl.id AND place = 1
