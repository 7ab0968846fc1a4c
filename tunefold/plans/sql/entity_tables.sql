-- Track table of the collected catalogue in archive column order.
-- from: response_records
SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity FROM merged_x
