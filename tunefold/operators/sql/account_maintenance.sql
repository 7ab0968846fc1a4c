-- Every request applied in (requested_at, request_id) order to the roster.
WITH o AS (SELECT DISTINCT id FROM owners),
acc AS (SELECT id, '' AS password, false AS is_admin FROM o WHERE id <> 'admin'
        UNION ALL SELECT 'admin', '', true),
r AS (SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uid, action, password, requested_at, request_id FROM account_requests
      WHERE password IS NOT NULL AND action IN ('create', 'update')),
c AS (SELECT uid, first(password ORDER BY requested_at, request_id) AS password,
             min((requested_at, request_id)) AS at
      FROM r WHERE action = 'create' AND uid <> '' AND uid NOT IN (SELECT id FROM acc) GROUP BY uid),
held AS (SELECT acc.id, acc.is_admin,
                coalesce((SELECT last(r.password ORDER BY r.requested_at, r.request_id) FROM r
                          WHERE r.action = 'update' AND r.uid = acc.id), acc.password) AS password
         FROM acc),
made AS (SELECT c.uid AS id, false AS is_admin,
                coalesce((SELECT last(r.password ORDER BY r.requested_at, r.request_id) FROM r
                          WHERE r.action = 'update' AND r.uid = c.uid AND (r.requested_at, r.request_id) > c.at),
                         c.password) AS password
         FROM c)
SELECT id, password, is_admin FROM held UNION ALL SELECT id, password, is_admin FROM made
