-- Lookup requests against the roster: free or the account's row.
WITH o AS (SELECT DISTINCT id FROM owners),
acc AS (SELECT id, '' AS password, false AS is_admin FROM o WHERE id <> 'admin'
        UNION ALL SELECT 'admin', '', true),
r AS (SELECT request_id, regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id FROM account_requests WHERE action = 'lookup')
SELECT r.request_id, r.user_id, acc.id IS NULL AS is_free, acc.password, acc.is_admin
FROM r LEFT JOIN acc ON acc.id = r.user_id
