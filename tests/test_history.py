"""The catalogue of past days equals what a collection on that day would have found."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import responses, track_item
from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.plans import history as H
from tunefold.session import written
from tunefold.sources.tables import read_table


def _history(landed):
    items = written(H.dated_items(landed), "items")
    tracks = written(H.dated_tracks(items), "tracks")
    return {r["day"]: r for r in H.daily_counts(landed, items, tracks).collect()}, tracks


def _collected_by(landed, day):
    items = written(RS.all_items(RS.latest_responses(landed.where(F.col("landed_at") < F.lit(day + datetime.timedelta(1)).cast("timestamp")))), "items")
    tracks = C.merge_tracks(X.extract_playlist_tracks(items), X.extract_album_tracks(items))
    return tracks, [X.extract_playlists(items).count(), tracks.count(), *(f(items).select("id").distinct().count() for f in (X.extract_albums, X.extract_artists))]


def test_past_days_equal_a_collection_of_that_day(spark, sf001):
    landed = read_table(spark, sf001, "api_responses")
    found, tracks = _history(landed)
    days = sorted(found)
    assert days == [days[0] + datetime.timedelta(i) for i in range(len(days))]
    for day in {days[0], days[len(days) // 2], days[-1]}:
        want, counts = _collected_by(landed, day)
        assert [found[day][c] for c in ("playlists", "tracks", "albums", "artists")] == counts
        kept = H.tracks_on(tracks, day).select(*want.columns)
        assert kept.exceptAll(want).isEmpty() and want.exceptAll(kept).isEmpty()
    for before, day in zip(days, days[1:]):
        assert found[day]["tracks"] == found[before]["tracks"] + found[day]["tracks_added"] - found[day]["tracks_lost"]


def _page(*ids, last=True):
    return {"items": [track_item(t) for t in ids], "next": None if last else "more"}


def test_tracks_come_and_go_with_the_pages_that_list_them(spark):
    """All ids are made up. The last number is the minute of fetching and landing."""
    day = 24 * 60
    landed = responses(spark, [
        ("playlist_tracks", "p", 0, 200, _page("a", "b", last=False), 0),
        ("playlist_tracks", "p", 1, 200, _page("c"), day),
        ("playlist_tracks", "q", 0, 200, _page("a"), day),
        ("playlist_tracks", "p", 1, 500, "broken", 3 * day),
        ("playlist_tracks", "p", 1, 200, _page("d"), 4 * day),
        ("playlist_tracks", "p", 0, 200, _page("a"), 5 * day),
    ])
    found, _ = _history(landed)
    assert [(r["tracks"], r["tracks_added"], r["tracks_lost"]) for _, r in sorted(found.items())] == [
        (0, 0, 0), (3, 3, 0), (3, 0, 0), (1, 0, 2), (3, 2, 0), (1, 0, 2)]


def test_no_responses_make_no_days(spark):
    assert _history(responses(spark, []))[0] == {}
