-- Per album: declared tracks, tracks held for it, missing tracks (never below zero).
WITH al AS (SELECT DISTINCT * FROM albums),
t AS (SELECT album_id, count(*) AS n FROM (SELECT DISTINCT * FROM tracks) GROUP BY album_id)
SELECT al.id AS album_id, al.name AS album_name, al.tracks AS declared_tracks,
       CAST(coalesce(t.n, 0) AS BIGINT) AS collected_tracks,
       CAST(greatest(al.tracks - coalesce(t.n, 0), 0) AS BIGINT) AS missing_tracks
FROM al LEFT JOIN t ON t.album_id = al.id
