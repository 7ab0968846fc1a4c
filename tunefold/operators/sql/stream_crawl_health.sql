-- Responses per fetch hour, kind and status, repeats included.
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, kind, status, CAST(count(*) AS BIGINT) AS responses
FROM api_responses GROUP BY ALL
