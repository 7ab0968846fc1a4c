-- One current copy per (kind, parent_id, page_no): latest fetched_at, then landed_at, status, body.
SELECT kind, parent_id, page_no, status, body, timezone('UTC', fetched_at) AS fetched_at,
       timezone('UTC', landed_at) AS landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, parent_id, page_no
                               ORDER BY fetched_at DESC, landed_at DESC, status DESC, body DESC) AS rn
  FROM api_responses) WHERE rn = 1
