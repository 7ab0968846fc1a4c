-- Distinct playlist memberships whose track exists, with the track's stored popularity.
SELECT pt.id, pt.track_id, t.popularity
FROM (SELECT DISTINCT * FROM playlist_tracks) pt JOIN (SELECT DISTINCT * FROM tracks) t ON t.id = pt.track_id
