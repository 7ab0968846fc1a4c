-- Catalogue entities reached from the crawled users; genres by name.
-- from: response_records
SELECT 'playlist' AS entity, id FROM kept_x
UNION ALL SELECT 'album', id FROM albums_sel
UNION ALL SELECT 'track', id FROM merged_x
UNION ALL SELECT 'artist', id FROM artists_sel
UNION ALL SELECT 'genre', name FROM genre_cat
