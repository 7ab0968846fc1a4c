-- Album id and track id of every distinct stored track.
SELECT album_id AS id, id AS track_id FROM (SELECT DISTINCT * FROM tracks)
