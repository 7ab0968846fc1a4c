"""Taste groups against the definition, recomputed from their members. All profiles are made up for the tests."""

import math
import random
from collections import defaultdict

import pytest

from tunefold import jobs
from tunefold.operators.tastes import taste_groups
from tunefold.plans import reports
from tunefold.sources.tables import Catalogue


def _check(profiles, found, k):
    """``profiles``: owner -> genre -> occurrences."""
    assert len(found) == len(profiles) and {r["owner_id"] for r in found} == set(profiles)
    unit = {o: {g: n / math.sqrt(sum(m * m for m in p.values())) for g, n in p.items()} for o, p in profiles.items()}
    members = defaultdict(list)
    for r in found:
        members[r["group_no"]].append(r)
    assert sorted(members) == list(range(1, k + 1))
    assert [len(members[i]) for i in sorted(members)] == sorted(map(len, members.values()), reverse=True)
    centres = {}
    for i, rows in members.items():
        mean = defaultdict(float)
        for r in rows:
            for g, v in unit[r["owner_id"]].items():
                mean[g] += v / len(rows)
        size = math.sqrt(sum(v * v for v in mean.values()))
        centres[i] = {g: v / size for g, v in mean.items()}
        top = min((g for g, v in mean.items() if v >= max(mean.values()) - 1e-12), key=lambda g: (g is None, g))
        assert {r["top_genre"] for r in rows} == {top}
    nearer = 0
    for r in found:
        cosines = {i: sum(v * c.get(g, 0) for g, v in unit[r["owner_id"]].items()) for i, c in centres.items()}
        assert abs(cosines[r["group_no"]] - r["similarity"]) < 1e-9
        nearer += max(cosines.values()) > r["similarity"] + 1e-6
    assert 100 * nearer <= len(found)


def _frame(spark, profiles):
    return spark.createDataFrame([(o, g, n) for o, p in profiles.items() for g, n in p.items()], "owner_id string, genre_name string, occurrences long")


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_keep_the_definition(spark, seed):
    rng = random.Random(seed)
    genres = [None, "", *(f"g{i}" for i in range(20))]
    profiles = {f"u{i}": {g: rng.randint(1, 30) for g in rng.sample(genres, rng.randint(1, 6))} for i in range(250)}
    profiles |= {f"same{i}": {"g1": 2 * i + 2, "g2": i + 1} for i in range(150)}
    _check(profiles, taste_groups(_frame(spark, profiles)).collect(), 8)


def test_few_tastes_have_a_group_each(spark):
    profiles = {f"u{i}": [{"a": i + 1, "b": 3 * i + 3}, {"a": 1_000_000, "b": 1}, {"a": 1_000_001, "b": 1}][i % 3] for i in range(30)}
    found = taste_groups(_frame(spark, profiles)).collect()
    groups = {r["owner_id"]: r["group_no"] for r in found}
    assert all((groups[f"u{i}"] == groups[f"u{j}"]) == (i % 3 == j % 3) for i in range(30) for j in range(30))
    _check(profiles, found, 3)


def test_nearly_equal_tastes_leave_no_group_empty(spark):
    profiles = {f"u{i}": {"a": 1_000_000 + i, "b": 1} for i in range(20)}
    found = taste_groups(_frame(spark, profiles), 8).collect()
    assert len(found) == 20 and {r["group_no"] for r in found} == set(range(1, 9))


def test_no_profiles_no_groups(spark):
    assert taste_groups(_frame(spark, {"u": {"a": 1}}).where("false")).collect() == []


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_listeners_are_grouped(spark, request, data):
    root = request.getfixturevalue(data)
    profiles = defaultdict(dict)
    for r in reports._owner_genres(Catalogue(spark, root), False).where("owner_id is not null").collect():
        profiles[r["owner_id"]][r["genre_name"]] = r["occurrences"]
    _check(profiles, jobs.taste_groups(spark, root).collect(), 8)
