-- Collected artists and their genres by catalogue genre id.
-- from: response_records
SELECT DISTINCT a.id, g.id AS genre_id
FROM (SELECT id, unnest(genres) AS name FROM artists_sel) a JOIN genre_cat g ON g.name = a.name
