-- Typed track records of complete album pages.
-- from: response_records
SELECT * FROM atracks_x
