-- Roster with each existing account's password replaced by its last update.
WITH o AS (SELECT DISTINCT id FROM owners),
acc AS (SELECT id, '' AS password, false AS is_admin FROM o WHERE id <> 'admin'
        UNION ALL SELECT 'admin', '', true),
r AS (SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uid, password, requested_at, request_id FROM account_requests
      WHERE action = 'update' AND password IS NOT NULL),
l AS (SELECT uid, last(password ORDER BY requested_at, request_id) AS password FROM r GROUP BY uid)
SELECT acc.id, coalesce(l.password, acc.password) AS password, acc.is_admin
FROM acc LEFT JOIN l ON l.uid = acc.id
