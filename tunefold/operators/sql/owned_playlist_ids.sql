-- Listed playlists owned by the listed user with at least five declared tracks.
-- from: response_records
SELECT * FROM owned_x WHERE total >= 5
