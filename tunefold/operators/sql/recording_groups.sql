-- Tracks of one name and artist whose lengths differ by two seconds at most, and chains of such tracks.
WITH RECURSIVE named AS (
  SELECT t.id, t.duration_ms, a.artist_id,
         translate(translate(regexp_replace(coalesce(t.name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM tracks t JOIN (SELECT DISTINCT * FROM track_artists) a ON a.id = t.id),
matches AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM named a JOIN named b
  ON a.name = b.name AND a.artist_id = b.artist_id AND abs(a.duration_ms - b.duration_ms) <= 2000 WHERE a.name <> ''),
reach AS (SELECT id AS a, id AS b FROM tracks UNION SELECT r.a, m.b FROM reach r JOIN matches m ON m.a = r.b)
SELECT a AS track_id, min(b) AS recording_id, count(*) AS releases FROM reach GROUP BY a
