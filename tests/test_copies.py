"""Copied playlists against SQL and brute force. All playlists are made up for the tests."""

import random

import pytest

from tests.oracle import assert_same
from tunefold import jobs
from tunefold.operators.copies import playlist_copies
from tunefold.sql import statement


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_copies_match_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(jobs.playlist_copies(spark, root), root, statement("playlist_copies"))


def test_copies_equal_brute_force(spark):
    rng = random.Random(6)
    base = [rng.sample(range(60), rng.randint(1, 14)) for _ in range(12)]
    lists = {f"p{i}": {"hit", *map(str, rng.choice(base))} for i in range(150)}
    for tracks in lists.values():  # some copies lose or gain a track
        tracks -= {rng.choice(sorted(tracks))} if rng.random() < 0.4 and len(tracks) > 1 else set()
        tracks |= {f"x{rng.randrange(5)}"} if rng.random() < 0.4 else set()
    expected = {"empty": (0, None, None)}
    for a, s in lists.items():
        near = sorted((-len(s & t) / len(s | t), b) for b, t in lists.items() if b != a and 5 * len(s & t) >= 4 * len(s | t))
        expected[a] = (len(near), near[0][1], -near[0][0]) if near else (0, None, None)
    playlists = spark.createDataFrame([(p,) for p in [*lists, "empty", "p1"]], "id string")
    entries = spark.createDataFrame([(p, t) for p, tracks in (lists | {"unknown": lists["p1"]}).items() for t in sorted(tracks)], "id string, track_id string")
    found = playlist_copies(playlists, entries.union(entries.limit(9))).collect()
    assert len(found) == len(expected) and {r["id"]: tuple(r)[1:] for r in found} == expected
