-- Genres of the stored archive merged with a new collection, with their artists and playlist entries.
-- from: response_records
, new_names AS (SELECT name FROM genre_cat WHERE name NOT IN (SELECT name FROM genres)),
merged_genres AS (
  SELECT id, name FROM genres
  UNION ALL SELECT row_number() OVER (ORDER BY name) + (SELECT coalesce(max(id), 0) FROM genres), name FROM new_names),
artist_links AS (
  SELECT id, genre_id FROM artist_genres
  UNION SELECT a.id, m.id FROM (SELECT id, unnest(genres) AS name FROM artists_sel) a
        JOIN (SELECT name, min(id) AS id FROM merged_genres GROUP BY name) m ON m.name = a.name),
credits AS (SELECT id, artist_id FROM track_artists UNION SELECT id, unnest(artist_ids) FROM merged_x),
entries AS (SELECT id, track_id FROM playlist_tracks UNION SELECT playlist_id, id FROM ptracks_sel),
reached AS (
  SELECT l.genre_id, count(*) AS n FROM entries e
  JOIN (SELECT DISTINCT c.id AS track_id, l.genre_id FROM credits c JOIN artist_links l ON l.id = c.artist_id) l ON l.track_id = e.track_id
  GROUP BY l.genre_id)
SELECT g.id, g.name, (SELECT count(DISTINCT l.id) FROM artist_links l WHERE l.genre_id = g.id) AS artists, coalesce(r.n, 0) AS entries
FROM merged_genres g LEFT JOIN reached r ON r.genre_id = g.id
