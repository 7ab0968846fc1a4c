-- Selected playlists with at least one valid track.
-- from: response_records
SELECT * FROM kept_x
