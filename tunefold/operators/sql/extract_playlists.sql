-- Typed playlists from playlist responses; the later fetch wins per id.
-- from: response_records
SELECT * FROM playlists_x
