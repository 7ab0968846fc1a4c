-- One ordinary account per distinct owner id plus the admin account.
WITH o AS (SELECT DISTINCT id FROM owners),
acc AS (SELECT id, '' AS password, false AS is_admin FROM o WHERE id <> 'admin'
        UNION ALL SELECT 'admin', '', true)
SELECT * FROM acc
