-- Owner ids with more than one display name, names in code-point order.
SELECT id AS owner_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS n_names
FROM owners GROUP BY id HAVING count(DISTINCT name) > 1
