-- Typed track records of complete playlist pages.
-- from: response_records
SELECT * FROM ptracks_x
