-- Per owner id: playlists, entries, explicit entries, rounded mean popularity.
WITH p AS (SELECT DISTINCT * FROM playlists),
pt AS (SELECT DISTINCT * FROM playlist_tracks),
t AS (SELECT DISTINCT * FROM tracks),
e AS (SELECT p.owner_id, t.explicit, t.popularity
      FROM p JOIN pt ON p.id = pt.id LEFT JOIN t ON t.id = pt.track_id),
agg AS (SELECT owner_id, count(*) AS entries, count(*) FILTER (WHERE explicit) AS explicit_entries,
               sum(popularity::HUGEINT) FILTER (WHERE popularity > 0) AS s,
               count(*) FILTER (WHERE popularity > 0)::HUGEINT AS n
        FROM e GROUP BY owner_id),
pl AS (SELECT owner_id, count(DISTINCT id) AS playlists FROM p GROUP BY owner_id)
SELECT pl.owner_id, CAST(pl.playlists AS BIGINT) AS playlists,
       CAST(coalesce(agg.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(agg.explicit_entries, 0) AS BIGINT) AS explicit_entries,
       CASE WHEN agg.n > 0 THEN CAST((2 * agg.s + agg.n) // (2 * agg.n) AS DOUBLE) END AS avg_popularity
FROM pl LEFT JOIN agg ON agg.owner_id = pl.owner_id
