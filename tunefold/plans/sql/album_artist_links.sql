-- Collected albums and their credited artists.
-- from: response_records
SELECT DISTINCT id, unnest(artist_ids) AS artist_id FROM albums_sel
