-- Typed album records of album batches.
-- from: response_records
SELECT * FROM albums_x
