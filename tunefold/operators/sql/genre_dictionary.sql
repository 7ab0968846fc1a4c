-- Seed and artist genres numbered 1..n by name.
-- from: response_records
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name FROM (
  SELECT DISTINCT name FROM (SELECT name FROM seeds_x UNION ALL SELECT unnest(genres) FROM artists_x)
  WHERE name <> '')
