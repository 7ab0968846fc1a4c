-- Distinct playlist and track pairs of the kept playlists.
-- from: response_records
SELECT DISTINCT playlist_id AS id, id AS track_id FROM ptracks_sel
