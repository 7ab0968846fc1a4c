-- Landed responses per kind and status: rows, distinct parents, repeated copies.
SELECT kind, status, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT parent_id) AS BIGINT) AS parents,
       CAST(count(*) - count(DISTINCT (coalesce(parent_id, chr(0) || 'null'), parent_id IS NULL, page_no)) AS BIGINT) AS repeats
FROM api_responses GROUP BY kind, status
