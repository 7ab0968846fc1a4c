-- Rows of each archive table written by one collection run.
-- from: response_records
SELECT 'genre' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM genre_cat
UNION ALL SELECT 'album', count(*) FROM (SELECT DISTINCT id, name, tracks, popularity FROM albums_sel)
UNION ALL SELECT 'artist', count(*) FROM (SELECT DISTINCT id, name, popularity, followers FROM artists_sel)
UNION ALL SELECT 'playlist', count(*) FROM (SELECT DISTINCT id, name, description, owner_id, public, followers,
                                                  total_tracks FROM kept_x)
UNION ALL SELECT 'track', count(*) FROM (SELECT DISTINCT id, name, album_id, added, duration_ms, track_number,
                                               explicit, popularity FROM merged_x)
UNION ALL SELECT 'owner', count(*) FROM (SELECT DISTINCT owner_id, owner_name FROM kept_x)
UNION ALL SELECT 'playlist_tracks', count(*) FROM (SELECT DISTINCT playlist_id, id FROM ptracks_sel)
UNION ALL SELECT 'album_tracks', count(*) FROM (SELECT DISTINCT album_id, id FROM merged_x)
UNION ALL SELECT 'album_artists', count(*) FROM (SELECT DISTINCT id, unnest(artist_ids) FROM albums_sel)
UNION ALL SELECT 'track_artists', count(*) FROM (SELECT DISTINCT id, unnest(artist_ids) FROM merged_x)
UNION ALL SELECT 'artist_genres', count(*) FROM (
  SELECT DISTINCT a.id, g.id FROM (SELECT id, unnest(genres) AS name FROM artists_sel) a JOIN genre_cat g
  ON g.name = a.name)
UNION ALL SELECT 'user_password', count(*) FROM (
  SELECT DISTINCT owner_id FROM kept_x WHERE owner_id <> 'admin' UNION ALL SELECT 'admin')
