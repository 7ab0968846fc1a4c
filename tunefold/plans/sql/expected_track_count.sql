-- Plain sum of declared album sizes.
SELECT CAST(sum(tracks) AS BIGINT) AS expected_tracks FROM (SELECT DISTINCT * FROM albums)
