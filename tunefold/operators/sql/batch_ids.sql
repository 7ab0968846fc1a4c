-- Pending ids cut into batches of twenty per entity, in ascending binary id order.
WITH p AS (
  SELECT DISTINCT 'album' AS entity, album_id AS id FROM tracks
  WHERE album_id <> '' AND album_id NOT IN (SELECT id FROM albums)
  UNION ALL
  SELECT DISTINCT 'artist' AS entity, artist_id AS id
  FROM (SELECT artist_id FROM track_artists UNION SELECT artist_id FROM album_artists)
  WHERE artist_id NOT IN (SELECT id FROM artists)),
n AS (SELECT entity, id, (row_number() OVER (PARTITION BY entity ORDER BY id) - 1) // 20 AS batch_no FROM p)
SELECT entity, CAST(batch_no AS BIGINT) AS batch_no, string_agg(id, ',' ORDER BY id) AS ids,
       CAST(count(*) AS INTEGER) AS n_ids
FROM n GROUP BY entity, batch_no
