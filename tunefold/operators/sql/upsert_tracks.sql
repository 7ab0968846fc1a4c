-- Stored tracks plus merged tracks of new ids, unknown popularity as -1.
-- from: response_records
SELECT id, name, album_id, timezone('UTC', added) AS added, duration_ms, track_number, explicit, popularity
FROM (SELECT DISTINCT * FROM tracks)
UNION ALL
SELECT id, name, album_id, added, duration_ms, track_number, explicit, coalesce(popularity, -1)
FROM merged_all WHERE id NOT IN (SELECT id FROM tracks)
