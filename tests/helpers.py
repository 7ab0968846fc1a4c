"""Small builders for hand-made test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tunefold.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def responses(spark, rows):
    """rows: (kind, parent_id, page_no, status, body, minutes_after_t0); body may be a dict or raw text."""
    out = []
    for kind, parent, page, status, body, minutes in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        at = T0 + timedelta(minutes=minutes)
        out.append((kind, parent, page, status, text, at, at + timedelta(seconds=30)))
    return spark.createDataFrame(out, SCHEMAS["api_responses"])


def track_item(tid, **over):
    """A playlist-page item; ``over`` replaces fields of the nested track (None deletes the key)."""
    track = {"id": tid, "name": f"Song {tid}", "artists": [{"id": "a1"}], "album": {"id": "al1"},
             "duration_ms": 200000, "track_number": 1, "explicit": False, "popularity": 50}
    for k, v in over.items():
        if v is _DROP:
            track.pop(k, None)
        else:
            track[k] = v
    return {"added_at": "2025-05-01T10:00:00Z", "track": track}


_DROP = object()
DROP = _DROP


def rows(df, order=None):
    cols = order or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
