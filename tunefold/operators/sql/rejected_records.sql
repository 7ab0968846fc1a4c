-- Quarantine: failed responses, items of incomplete parents, dropped records with reasons.
-- from: response_records
SELECT * FROM (
  SELECT kind, parent_id, page_no, pos,
         CASE WHEN item IS NULL OR json_type(item) = 'NULL' THEN 'bad: item'
              WHEN concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.description') = 'VARCHAR', false) THEN 'description' END, CASE WHEN NOT coalesce(json_type(item, '$.owner.id') = 'VARCHAR', false) THEN 'owner.id' END, CASE WHEN NOT coalesce(json_type(item, '$.owner.display_name') = 'VARCHAR', false) THEN 'owner.display_name' END, CASE WHEN NOT coalesce(json_type(item, '$.public') = 'BOOLEAN', false) THEN 'public' END, CASE WHEN NOT coalesce((json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'followers.total' END, CASE WHEN NOT coalesce((json_type(item, '$.tracks.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.tracks.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'tracks.total' END) <> '' THEN 'bad: ' || concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.description') = 'VARCHAR', false) THEN 'description' END, CASE WHEN NOT coalesce(json_type(item, '$.owner.id') = 'VARCHAR', false) THEN 'owner.id' END, CASE WHEN NOT coalesce(json_type(item, '$.owner.display_name') = 'VARCHAR', false) THEN 'owner.display_name' END, CASE WHEN NOT coalesce(json_type(item, '$.public') = 'BOOLEAN', false) THEN 'public' END, CASE WHEN NOT coalesce((json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'followers.total' END, CASE WHEN NOT coalesce((json_type(item, '$.tracks.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.tracks.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'tracks.total' END) END AS reason
  FROM items WHERE kind = 'playlist' AND NOT incomplete
  UNION ALL
  SELECT kind, parent_id, page_no, pos,
         CASE WHEN item IS NULL OR json_type(item) = 'NULL' THEN 'bad: item'
              WHEN concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.added_at') = 'VARCHAR', false) THEN 'added_at' END, CASE WHEN NOT coalesce(json_type(item, '$.track') = 'OBJECT', false) THEN 'track' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.id') = 'VARCHAR', false) THEN 'track.id' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.name') = 'VARCHAR', false) THEN 'track.name' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.duration_ms' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.track_number' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.popularity' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.explicit') = 'BOOLEAN', false) THEN 'track.explicit' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.artists') IN ('NULL', 'ARRAY'), false) THEN 'track.artists' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.album') = 'NULL' OR (json_type(item, '$.track.album') = 'OBJECT' AND json_type(item, '$.track.album.id') IN ('NULL', 'VARCHAR'))), false) THEN 'track.album' END) <> '' THEN 'bad: ' || concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.added_at') = 'VARCHAR', false) THEN 'added_at' END, CASE WHEN NOT coalesce(json_type(item, '$.track') = 'OBJECT', false) THEN 'track' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.id') = 'VARCHAR', false) THEN 'track.id' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.name') = 'VARCHAR', false) THEN 'track.name' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.duration_ms' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.track_number' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track.popularity' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.explicit') = 'BOOLEAN', false) THEN 'track.explicit' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce(json_type(item, '$.track.artists') IN ('NULL', 'ARRAY'), false) THEN 'track.artists' END, CASE WHEN coalesce(json_type(item, '$.track') = 'OBJECT', false) AND NOT coalesce((json_type(item, '$.track.album') = 'NULL' OR (json_type(item, '$.track.album') = 'OBJECT' AND json_type(item, '$.track.album.id') IN ('NULL', 'VARCHAR'))), false) THEN 'track.album' END) END AS reason
  FROM items WHERE kind = 'playlist_tracks' AND NOT incomplete
  UNION ALL
  SELECT kind, parent_id, page_no, pos,
         CASE WHEN item IS NULL OR json_type(item) = 'NULL' THEN 'bad: item'
              WHEN concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.artists') = 'ARRAY', false) THEN 'artists' END, CASE WHEN NOT coalesce((json_type(item, '$.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'duration_ms' END, CASE WHEN NOT coalesce((json_type(item, '$.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track_number' END, CASE WHEN NOT coalesce(json_type(item, '$.explicit') = 'BOOLEAN', false) THEN 'explicit' END) <> '' THEN 'bad: ' || concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.artists') = 'ARRAY', false) THEN 'artists' END, CASE WHEN NOT coalesce((json_type(item, '$.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.duration_ms')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'duration_ms' END, CASE WHEN NOT coalesce((json_type(item, '$.track_number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.track_number')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'track_number' END, CASE WHEN NOT coalesce(json_type(item, '$.explicit') = 'BOOLEAN', false) THEN 'explicit' END) END AS reason
  FROM items WHERE kind = 'album_tracks' AND NOT incomplete
  UNION ALL
  SELECT kind, parent_id, page_no, pos,
         CASE WHEN item IS NULL OR json_type(item) = 'NULL' THEN 'bad: item'
              WHEN concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce((json_type(item, '$.total_tracks') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.total_tracks')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'total_tracks' END, CASE WHEN NOT coalesce((json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'popularity' END, CASE WHEN NOT coalesce(json_type(item, '$.artists') IN ('NULL', 'ARRAY'), false) THEN 'artists' END) <> '' THEN 'bad: ' || concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce((json_type(item, '$.total_tracks') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.total_tracks')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'total_tracks' END, CASE WHEN NOT coalesce((json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'popularity' END, CASE WHEN NOT coalesce(json_type(item, '$.artists') IN ('NULL', 'ARRAY'), false) THEN 'artists' END) END AS reason
  FROM items WHERE kind = 'albums' AND NOT incomplete
  UNION ALL
  SELECT kind, parent_id, page_no, pos,
         CASE WHEN item IS NULL OR json_type(item) = 'NULL' THEN 'bad: item'
              WHEN concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.genres') = 'ARRAY', false) THEN 'genres' END, CASE WHEN NOT coalesce((json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'popularity' END, CASE WHEN NOT coalesce((json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'followers.total' END) <> '' THEN 'bad: ' || concat_ws(',', CASE WHEN NOT coalesce(json_type(item, '$.id') = 'VARCHAR', false) THEN 'id' END, CASE WHEN NOT coalesce(json_type(item, '$.name') = 'VARCHAR', false) THEN 'name' END, CASE WHEN NOT coalesce(json_type(item, '$.genres') = 'ARRAY', false) THEN 'genres' END, CASE WHEN NOT coalesce((json_type(item, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.popularity')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'popularity' END, CASE WHEN NOT coalesce((json_type(item, '$.followers.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND trunc(json_extract(item, '$.followers.total')::DOUBLE) BETWEEN -2147483648 AND 2147483647), false) THEN 'followers.total' END) END AS reason
  FROM items WHERE kind = 'artists' AND NOT incomplete
) WHERE reason IS NOT NULL
UNION ALL
SELECT kind, parent_id, page_no, pos, 'incomplete parent' FROM items WHERE incomplete
UNION ALL
SELECT kind, parent_id, page_no, CAST(NULL AS INTEGER), 'status ' || CAST(status AS VARCHAR)
FROM parsed WHERE NOT good
