-- Pages and objects that a crawl still has to ask for.
-- from: response_records
, parents AS (
  SELECT DISTINCT kind, parent_id AS id FROM latest
  WHERE parent_id IS NOT NULL AND kind IN ('user_playlists', 'playlist_tracks', 'album_tracks')
  UNION SELECT 'playlist_tracks', playlist_id FROM selected_x
  UNION SELECT 'album_tracks', id FROM album_ids),
ranges AS (
  SELECT p.kind, p.id, coalesce(min(s.last_page), greatest(max(s.page_no), max(s.page_no + 1) FILTER (WHERE s.gp)), 0) AS last
  FROM parents p LEFT JOIN stat s ON s.kind = p.kind AND s.parent_id = p.id GROUP BY p.kind, p.id),
expected AS (SELECT kind, id, CAST(unnest(range(CAST(last AS BIGINT) + 1)) AS INTEGER) AS page_no FROM ranges)
SELECT e.kind, e.id, e.page_no, l.status
FROM expected e LEFT JOIN stat s ON s.kind = e.kind AND s.parent_id = e.id AND s.page_no = e.page_no
LEFT JOIN latest l ON l.kind = e.kind AND l.parent_id = e.id AND l.page_no = e.page_no
WHERE NOT coalesce(s.gp, false)
UNION ALL
SELECT 'playlist', o.id, NULL, l.status
FROM (SELECT DISTINCT playlist_id AS id FROM owned_min WHERE playlist_id NOT IN (SELECT id FROM playlists_x)) o
LEFT JOIN latest l ON l.kind = 'playlist' AND l.parent_id = o.id AND l.page_no = 0
UNION ALL SELECT 'albums', id, NULL, NULL FROM album_ids WHERE id NOT IN (SELECT id FROM albums_x)
UNION ALL SELECT 'artists', id, NULL, NULL FROM artist_ids WHERE id <> '' AND id NOT IN (SELECT id FROM artists_x)
UNION ALL SELECT 'genre_seeds', NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM items WHERE kind = 'genre_seeds')
