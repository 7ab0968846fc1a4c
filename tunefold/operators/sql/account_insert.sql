-- Roster plus the first valid create of every id that no account holds.
WITH o AS (SELECT DISTINCT id FROM owners),
acc AS (SELECT id, '' AS password, false AS is_admin FROM o WHERE id <> 'admin'
        UNION ALL SELECT 'admin', '', true),
r AS (SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uid, password, requested_at, request_id FROM account_requests
      WHERE action = 'create' AND password IS NOT NULL),
f AS (SELECT uid, first(password ORDER BY requested_at, request_id) AS password FROM r WHERE uid <> '' GROUP BY uid)
SELECT * FROM acc
UNION ALL
SELECT uid AS id, password, false AS is_admin FROM f WHERE uid NOT IN (SELECT id FROM acc)
