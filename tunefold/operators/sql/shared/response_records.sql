-- Typed records of the landed responses and the catalogue made from them, for statements to select from.
WITH latest AS (
  SELECT kind, parent_id, page_no, status, body, fetched_at, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, parent_id, page_no
                                 ORDER BY fetched_at DESC, landed_at DESC, status DESC, body DESC) AS rn
    FROM api_responses) WHERE rn = 1),
parsed AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body)
                      AND left(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), 1) = '{'
                 THEN json_extract(body, '$.error') IS NULL ELSE false END AS good
  FROM latest),
pages AS (
  SELECT kind, parent_id, page_no, fetched_at, body,
         good AND coalesce(json_type(CASE WHEN good THEN body END, '$.items') = 'ARRAY', false) AS gp
  FROM parsed WHERE kind IN ('user_playlists', 'playlist_tracks', 'album_tracks')),
ends AS (
  SELECT *, gp AND coalesce(json_type(CASE WHEN gp THEN body END, '$.next') IS NULL
                           OR json_type(CASE WHEN gp THEN body END, '$.next') = 'NULL', false) AS is_end
  FROM pages),
lasts AS (
  SELECT *, min(page_no) FILTER (WHERE is_end) OVER (PARTITION BY kind, parent_id) AS last_page FROM ends),
stat AS (
  SELECT *, coalesce(count(*) FILTER (WHERE gp AND page_no BETWEEN 0 AND last_page)
                     OVER (PARTITION BY kind, parent_id) = last_page + 1, false) AS complete
  FROM lasts),
page_pos AS (
  SELECT kind, parent_id, page_no, fetched_at, NOT complete AS incomplete, body,
         unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos
  FROM stat WHERE gp AND (NOT complete OR page_no <= last_page)),
batch_pos AS (
  SELECT kind, parent_id, page_no, fetched_at, false AS incomplete, body,
         CASE kind WHEN 'albums' THEN '$.albums' WHEN 'artists' THEN '$.artists' ELSE '$.genres' END AS member,
         unnest(range(CASE WHEN json_type(body, CASE kind WHEN 'albums' THEN '$.albums'
                                                       WHEN 'artists' THEN '$.artists' ELSE '$.genres' END) = 'ARRAY'
                           THEN CAST(json_array_length(body, CASE kind WHEN 'albums' THEN '$.albums'
                                                       WHEN 'artists' THEN '$.artists' ELSE '$.genres' END) AS BIGINT)
                           ELSE 0 END)) AS pos
  FROM (SELECT * FROM parsed WHERE good AND kind IN ('albums', 'artists', 'genre_seeds'))),
items AS (
  SELECT kind, parent_id, page_no, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$.items[' || pos || ']') AS item, fetched_at, incomplete FROM page_pos
  UNION ALL
  SELECT kind, parent_id, page_no, CAST(pos AS INTEGER), json_extract(body, member || '[' || pos || ']'),
         fetched_at, incomplete FROM batch_pos
  UNION ALL
  SELECT kind, parent_id, page_no, 0, json(body), fetched_at, false FROM parsed WHERE good AND kind = 'playlist'),
playlist_recs AS (
  SELECT parent_id, page_no, pos, fetched_at, translate(regexp_replace(coalesce(json_extract_string(item, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS id, translate(regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name, translate(regexp_replace(coalesce(json_extract_string(item, '$.description'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS description, translate(regexp_replace(coalesce(json_extract_string(item, '$.owner.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS owner_id, translate(regexp_replace(coalesce(json_extract_string(item, '$.owner.display_name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS owner_name, json_extract(item, '$.public')::BOOLEAN AS public, CAST(trunc(json_extract(item, '$.followers.total')::DOUBLE) AS INTEGER) AS followers, CAST(trunc(json_extract(item, '$.tracks.total')::DOUBLE) AS INTEGER) AS total_tracks
  FROM items WHERE kind = 'playlist' AND NOT incomplete AND json_type(item) = 'OBJECT' AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR' AND json_type(item, '$.description') = 'VARCHAR' AND json_type(item, '$.owner.id') = 'VARCHAR' AND json_type(item, '$.owner.display_name') = 'VARCHAR' AND json_type(item, '$.public') = 'BOOLEAN' AND (json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.tracks.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.tracks.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647)),
playlists_x AS (
  SELECT id, name, description, owner_id, owner_name, public, followers, total_tracks FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, parent_id DESC, page_no DESC,
                                                     pos DESC) AS rn
    FROM playlist_recs) WHERE rn = 1),
ptracks_x AS (
  SELECT translate(regexp_replace(coalesce(parent_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS playlist_id, page_no, pos, translate(regexp_replace(coalesce(json_extract_string(item, '$.track.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS id, translate(regexp_replace(coalesce(json_extract_string(item, '$.track.name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name,
         CASE WHEN json_type(item, '$.track.album.id') = 'VARCHAR' THEN translate(regexp_replace(coalesce(json_extract_string(item, '$.track.album.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') ELSE '' END AS album_id,
         timezone('UTC', TRY_CAST(translate(regexp_replace(coalesce(json_extract_string(item, '$.added_at'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS TIMESTAMPTZ)) AS added,
         CAST(trunc(json_extract(item, '$.track.duration_ms')::DOUBLE) AS INTEGER) AS duration_ms, CAST(trunc(json_extract(item, '$.track.track_number')::DOUBLE) AS INTEGER) AS track_number,
         json_extract(item, '$.track.explicit')::BOOLEAN AS explicit, CAST(trunc(json_extract(item, '$.track.popularity')::DOUBLE) AS INTEGER) AS popularity,
         coalesce(list_sort(list_distinct(list_transform(json_extract(item, '$.track.artists[*]'), lambda x: CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN translate(regexp_replace(coalesce(json_extract_string(x, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') END))), []::VARCHAR[]) AS artist_ids
  FROM items WHERE kind = 'playlist_tracks' AND NOT incomplete AND json_type(item) = 'OBJECT' AND json_type(item, '$.added_at') = 'VARCHAR' AND json_type(item, '$.track') = 'OBJECT' AND json_type(item, '$.track.id') = 'VARCHAR' AND json_type(item, '$.track.name') = 'VARCHAR' AND (json_type(item, '$.track.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.track.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.track.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND json_type(item, '$.track.explicit') = 'BOOLEAN' AND json_type(item, '$.track.artists') IN ('NULL', 'ARRAY') AND (json_type(item, '$.track.album') = 'NULL' OR (json_type(item, '$.track.album') = 'OBJECT' AND json_type(item, '$.track.album.id') IN ('NULL', 'VARCHAR')))),
atracks_x AS (
  SELECT translate(regexp_replace(coalesce(parent_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS album_id, page_no, pos, translate(regexp_replace(coalesce(json_extract_string(item, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS id, translate(regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name,
         CAST(NULL AS TIMESTAMP) AS added, CAST(trunc(json_extract(item, '$.duration_ms')::DOUBLE) AS INTEGER) AS duration_ms,
         CAST(trunc(json_extract(item, '$.track_number')::DOUBLE) AS INTEGER) AS track_number, json_extract(item, '$.explicit')::BOOLEAN AS explicit,
         CAST(NULL AS INTEGER) AS popularity, coalesce(list_sort(list_distinct(list_transform(json_extract(item, '$.artists[*]'), lambda x: CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN translate(regexp_replace(coalesce(json_extract_string(x, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') END))), []::VARCHAR[]) AS artist_ids
  FROM items WHERE kind = 'album_tracks' AND NOT incomplete AND json_type(item) = 'OBJECT' AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR' AND json_type(item, '$.artists') = 'ARRAY' AND (json_type(item, '$.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND json_type(item, '$.explicit') = 'BOOLEAN'),
albums_x AS (
  SELECT page_no, pos, translate(regexp_replace(coalesce(json_extract_string(item, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS id, translate(regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name, CAST(trunc(json_extract(item, '$.total_tracks')::DOUBLE) AS INTEGER) AS tracks,
         CAST(trunc(json_extract(item, '$.popularity')::DOUBLE) AS INTEGER) AS popularity, coalesce(list_sort(list_distinct(list_transform(json_extract(item, '$.artists[*]'), lambda x: CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN translate(regexp_replace(coalesce(json_extract_string(x, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') END))), []::VARCHAR[]) AS artist_ids
  FROM items WHERE kind = 'albums' AND json_type(item) = 'OBJECT' AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR' AND (json_type(item, '$.total_tracks') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.total_tracks')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND json_type(item, '$.artists') IN ('NULL', 'ARRAY')),
artists_x AS (
  SELECT page_no, pos, translate(regexp_replace(coalesce(json_extract_string(item, '$.id'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS id, translate(regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name, CAST(trunc(json_extract(item, '$.popularity')::DOUBLE) AS INTEGER) AS popularity,
         CAST(trunc(json_extract(item, '$.followers.total')::DOUBLE) AS INTEGER) AS followers, coalesce(list_sort(list_distinct(list_transform(json_extract(item, '$.genres[*]'), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN translate(regexp_replace(coalesce(json_extract_string(x, '$'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') END))), []::VARCHAR[]) AS genres
  FROM items WHERE kind = 'artists' AND json_type(item) = 'OBJECT' AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR' AND json_type(item, '$.genres') = 'ARRAY' AND (json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647) AND (json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647)),
owned_x AS (
  SELECT parent_id AS user_id, page_no, pos, regexp_replace(json_extract_string(item, '$.id'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS playlist_id,
         coalesce(CASE WHEN (json_type(item, '$.tracks.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.tracks.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(trunc(json_extract(item, '$.tracks.total')::DOUBLE) AS INTEGER) END, 0) AS total
  FROM items
  WHERE kind = 'user_playlists' AND NOT incomplete AND json_type(item) = 'OBJECT'
    AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.owner.id') = 'VARCHAR'
    AND regexp_replace(json_extract_string(item, '$.id'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND regexp_replace(json_extract_string(item, '$.owner.id'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = parent_id),
seeds_x AS (
  SELECT translate(regexp_replace(coalesce(json_extract_string(item, '$'), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"|', ''':') AS name FROM items
  WHERE kind = 'genre_seeds' AND json_type(item) = 'VARCHAR'),
owned_min AS (SELECT * FROM owned_x WHERE total >= 5),
candidates AS (
  SELECT o.user_id, o.playlist_id, min(o.page_no * 1000000 + o.pos) AS first_at
  FROM owned_min o JOIN playlists_x p ON p.id = o.playlist_id AND p.total_tracks BETWEEN 5 AND 50
  GROUP BY o.user_id, o.playlist_id),
selected_x AS (
  SELECT user_id, playlist_id, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_at) AS rk FROM candidates) WHERE rk <= 12),
kept_x AS (
  SELECT * FROM playlists_x WHERE id IN (SELECT playlist_id FROM selected_x)
    AND id IN (SELECT playlist_id FROM ptracks_x)),
ptracks_sel AS (SELECT * FROM ptracks_x WHERE playlist_id IN (SELECT id FROM kept_x)),
album_ids AS (SELECT DISTINCT album_id AS id FROM ptracks_sel WHERE album_id <> ''),
albums_sel AS (
  SELECT id, name, tracks, popularity, artist_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page_no, pos) AS rn FROM albums_x) 
  WHERE rn = 1 AND id IN (SELECT id FROM album_ids)),
atracks_sel AS (SELECT * FROM atracks_x WHERE album_id IN (SELECT id FROM album_ids)),
copies AS (
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids,
         0 AS src, playlist_id AS parent, page_no, pos FROM ptracks_sel
  UNION ALL
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids,
         1, album_id, page_no, pos FROM atracks_sel),
merged_x AS (
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, added IS NULL, added, parent, page_no, pos) AS rn
    FROM copies) WHERE rn = 1),
artist_ids AS (SELECT DISTINCT unnest(artist_ids) AS id FROM ptracks_sel),
artists_sel AS (
  SELECT id, name, popularity, followers, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page_no, pos) AS rn FROM artists_x)
  WHERE rn = 1 AND id IN (SELECT id FROM artist_ids)),
genre_names AS (
  SELECT DISTINCT name FROM (SELECT name FROM seeds_x UNION ALL SELECT unnest(genres) FROM artists_sel)
  WHERE name <> ''),
genre_cat AS (SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name FROM genre_names),
copies_all AS (
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids,
         0 AS src, playlist_id AS parent, page_no, pos FROM ptracks_x
  UNION ALL
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids,
         1, album_id, page_no, pos FROM atracks_x),
merged_all AS (
  SELECT id, name, album_id, added, duration_ms, track_number, explicit, popularity, artist_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, added IS NULL, added, parent, page_no, pos) AS rn
    FROM copies_all) WHERE rn = 1)
