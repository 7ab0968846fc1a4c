-- One record per track from all playlist and album pages; playlist copies win.
-- from: response_records
SELECT * FROM merged_all
