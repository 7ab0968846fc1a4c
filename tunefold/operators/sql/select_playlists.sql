-- First twelve owned playlists per user with 5 to 50 declared tracks.
-- from: response_records
SELECT * FROM selected_x
