-- Distinct owner id and display name pairs of the kept playlists.
-- from: response_records
SELECT DISTINCT owner_id AS id, owner_name AS name FROM kept_x
