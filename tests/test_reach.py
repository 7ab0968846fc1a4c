"""Whom a crawl reaches, against a plain breadth-first search. Listeners are made up for the tests."""

import json
import random
from collections import Counter, defaultdict

from tests.helpers import responses
from tunefold import jobs
from tunefold.operators import reach


def _search(links, start):
    follows = defaultdict(set)
    for a, b in links:
        follows[a].add(b)
    steps, last = {start: 0}, [start]
    while last:
        last = sorted({b for a in last for b in follows[a]} - set(steps))
        steps.update({b: max(steps.values()) + 1 for b in last} if last else {})
    return steps


def test_reach_equals_breadth_first_search(spark):
    rng = random.Random(4)
    links = sorted({(f"u{a}", f"u{b}") for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(200)) if a != b})
    found = reach.reached_from(spark.createDataFrame(links, "user_id string, follows string"), "u1").collect()
    assert len(found) > 10 and {r["user_id"]: r["steps"] for r in found} == _search(links, "u1") and len(found) == len({r[0] for r in found})


def test_circles_end_and_odd_owners_are_ignored(spark):
    def page(*owners):
        return {"items": [{"id": "p", "owner": {"id": owner}} for owner in owners], "next": None}

    table = responses(spark, [
        ("user_playlists", "a", 0, 200, page(" b ", "b", "a", "", 7, None, "c"), 0), ("user_playlists", "b", 0, 200, page("a"), 0),
        ("user_playlists", "c", 0, 500, "broken", 0), ("user_playlists", None, 0, 200, page("z"), 0), ("playlist", "d", 0, 200, {}, 0)])
    links = reach.follows(reach.RS.all_items(reach.RS.latest_responses(table)))
    assert reach.most_following(links) == "a"
    assert sorted(map(tuple, reach.crawl_reach(table, links, "a").collect())) == [("a", 0, 1, True), ("b", 1, 1, True), ("c", 1, 1, True)]
    assert reach.most_following(links.where("false")) is None and reach.crawl_reach(table, links, None).count() == 0


def test_stored_responses(spark, odd):
    items = [(r["parent_id"], json.loads(r["item"])) for r in jobs.flatten_pages(spark, odd).where("kind = 'user_playlists'").collect()]
    owners = [(a, item["owner"]["id"].strip()) for a, item in items if a is not None and isinstance((item.get("owner") or {}).get("id"), str)]
    links = {(a, b) for a, b in owners if b and a != b}
    counts = Counter(a for a, _ in links)
    start = min(counts, key=lambda a: (-counts[a], a.encode()))
    steps = _search(links, start)
    found = {r["user_id"]: (r["steps"], r["followers"]) for r in jobs.crawl_reach(spark, odd).collect()}
    assert found == {u: (n, sum(b == u and a in steps for a, b in links)) for u, n in steps.items()}
