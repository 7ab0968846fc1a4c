"""Adding sessions equal a plain loop over each listener's entries, in one batch or many."""

import os
import shutil
import tempfile
from collections import defaultdict
from datetime import timedelta

from tests.helpers import responses, track_item
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.sources.tables import read_table
from tunefold.streaming import jobs as SJ


def _expected(landed):
    items = RS.all_items(RS.latest_responses(landed))
    owners = {r["id"]: r["owner_id"] for r in X.extract_playlists(items).collect()}
    added = defaultdict(list)
    for r in X.extract_playlist_tracks(items).where("added is not null").collect():
        if r["playlist_id"] in owners:
            added[owners[r["playlist_id"]]].append((r["added"], r["playlist_id"]))
    sessions = []
    for owner, entries in added.items():
        last = None
        for at, playlist in sorted(entries):
            if last is None or at - last > timedelta(hours=6):
                sessions.append([owner, at, at, 0, set()])
            last = sessions[-1][2] = at
            sessions[-1][3] += 1
            sessions[-1][4].add(playlist)
    return sorted((*s[:4], len(s[4])) for s in sessions)


def _found(df):
    return sorted(tuple(r) for r in df.select("owner_id", "session_start", "session_end", "entries", "playlists").collect())


def test_sessions_equal_a_plain_loop(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    found = _found(SJ.stream_adding_sessions(spark, f"{sf001}/api_responses.parquet", out))
    assert found and found == _expected(read_table(spark, sf001, "api_responses"))


def _playlist(pid, owner):
    return {"id": pid, "name": "n", "description": "", "owner": {"id": owner, "display_name": owner}, "public": True,
            "followers": {"total": 0}, "tracks": {"total": 5}}


def _page(*hours):
    return {"items": [track_item(f"t{h}") | {"added_at": f"2025-05-{1 + h // 24:02d}T{h % 24:02d}:00:00Z"} for h in hours], "next": None}


def test_late_and_failed_pages_change_sessions(spark):
    """All ids are made up. A late page joins two sessions, a failed copy parts them, and a playlist changes hands."""
    base = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{base}/now")
    steps = [
        [("playlist", "p", 0, 200, _playlist("p", "ann"), 0), ("playlist_tracks", "p", 0, 200, _page(20, 20, 30), 0), ("playlist_tracks", "q", 0, 200, _page(25), 0)],
        [("playlist", "q", 0, 200, _playlist("q", "ann"), 5)],
        [("playlist_tracks", "q", 0, 500, "broken", 9)],
        [("playlist_tracks", "q", 0, 200, _page(25, 60), 12), ("playlist", "p", 0, 200, _playlist("p", "bob"), 12)],
    ]
    landed, sizes = [], []
    for n, rows in enumerate(steps):
        landed += rows
        responses(spark, rows).coalesce(1).write.parquet(f"{base}/{n}")
        (file,) = [f for f in os.listdir(f"{base}/{n}") if f.endswith(".parquet")]
        shutil.copy(f"{base}/{n}/{file}", f"{base}/now/{n}.parquet")
        found = _found(SJ.stream_adding_sessions(spark, f"{base}/now", f"{base}/out"))
        assert found == _expected(responses(spark, landed))
        sizes.append([(s[0], s[3]) for s in found])
    assert sizes == [[("ann", 2), ("ann", 1)], [("ann", 4)], [("ann", 2), ("ann", 1)], [("ann", 1), ("ann", 1), ("bob", 2), ("bob", 1)]]
