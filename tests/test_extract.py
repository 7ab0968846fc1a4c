"""Extraction of typed records from landed responses, on hand-made responses with odd cases.

Every response here is made up for the test.
"""

import pytest

from tests.helpers import DROP, responses, track_item
from tunefold.functions.text import trim_control
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.session import written


@pytest.fixture(scope="module")
def landed(spark):
    return responses(spark, [
        # playlist p1: two good pages, the last with next null; page 0 landed twice (older copy failed)
        ("playlist_tracks", "p1", 0, 500, {"error": {"status": 500, "message": "x"}}, 0),
        ("playlist_tracks", "p1", 0, 200, {"items": [track_item("t1"), track_item("t2", popularity="5")],
                                           "next": "more"}, 5),
        ("playlist_tracks", "p1", 1, 200, {"items": [
            track_item("t3", duration_ms=2.9, artists=None, album={"id": None}),
            track_item("t4", artists=DROP),
            None,
            {"added_at": "2025-05-01T10:00:00Z", "track": None},
            track_item("t5", track_number=3000000000),
            track_item("t6", artists=[{"id": "b"}, {"id": "a"}, {"id": "b"}, {"id": None}, None]),
        ], "next": None}, 6),
        # playlist p2: page 1 missing -> incomplete
        ("playlist_tracks", "p2", 0, 200, {"items": [track_item("t7")], "next": "more"}, 7),
        ("playlist_tracks", "p2", 2, 200, {"items": [track_item("t8")], "next": None}, 8),
        # playlist p3: truncated body on page 0
        ("playlist_tracks", "p3", 0, 200, '{"items": [', 9),
        # albums batch with a null member and a mistyped total
        ("albums", None, 0, 200, {"albums": [
            {"id": "al1", "name": "A|\"one\"", "artists": [{"id": "a1"}], "total_tracks": 10, "popularity": 5},
            None,
            {"id": "al2", "name": "Two", "artists": None, "total_tracks": "10", "popularity": 5},
            {"id": "al3", "name": "Three", "total_tracks": 7, "popularity": 1},
        ]}, 10),
        ("artists", None, 0, 200, {"artists": [
            {"id": "a1", "name": " Ann ", "genres": ["rock", " rock", "ROCK", "pop"], "popularity": 7,
             "followers": {"total": 12}},
            {"id": "a2", "name": "Bo", "genres": [], "popularity": -1.5, "followers": {"total": None}},
        ]}, 11),
        ("artists", None, 1, 502, "<html>Bad Gateway</html>", 12),
        ("genre_seeds", None, 0, 200, {"genres": ["rock", "jazz", 5]}, 1),
        ("playlist", "p1", 0, 200, {"id": "p1", "name": "Mix", "description": "", "owner": {
            "id": "u1", "display_name": "U"}, "public": True, "followers": {"total": 3},
            "tracks": {"total": 7}}, 2),
        ("playlist", "p9", 0, 200, {"id": "p9", "name": "No desc", "description": None, "owner": {
            "id": "u1", "display_name": "U"}, "public": True, "followers": {"total": 3},
            "tracks": {"total": 7}}, 2),
    ])


@pytest.fixture(scope="module")
def items(landed):
    return RS.all_items(RS.latest_responses(landed))


def test_latest_keeps_the_newest_copy(landed):
    latest = RS.latest_responses(landed).filter("kind = 'playlist_tracks' AND parent_id = 'p1' AND page_no = 0")
    assert [r.status for r in latest.collect()] == [200]


def test_only_complete_parents_are_flattened(items):
    parents = {r.parent_id for r in RS.page_items(items).select("parent_id").distinct().collect()}
    assert parents == {"p1"}


def test_playlist_tracks_typed_and_filtered(items):
    got = {r.id: r for r in X.extract_playlist_tracks(items).collect()}
    # t2: popularity given as a string; t4: no artists key; t5: number out of INT range
    assert set(got) == {"t1", "t3", "t6"}
    assert got["t3"].duration_ms == 2 and got["t3"].artist_ids == [] and got["t3"].album_id == ""
    assert got["t6"].artist_ids == ["a", "b"]
    assert got["t1"].added.isoformat().startswith("2025-05-01T10:00:00")


def test_rejections_name_the_offending_fields(landed, items):
    rej = {(r.kind, r.parent_id, r.page_no, r.pos): r.reason
           for r in X.rejected_records(RS.latest_responses(landed), items).collect()}
    assert rej[("playlist_tracks", "p1", 0, 1)] == "bad: track.popularity"
    assert rej[("playlist_tracks", "p1", 1, 1)] == "bad: track.artists"
    assert rej[("playlist_tracks", "p1", 1, 2)] == "bad: item"
    assert rej[("playlist_tracks", "p1", 1, 3)] == "bad: track"
    assert rej[("playlist_tracks", "p1", 1, 4)] == "bad: track.track_number"
    assert rej[("playlist_tracks", "p2", 0, 0)] == "incomplete parent"
    assert rej[("playlist_tracks", "p3", 0, None)] == "status 200"
    assert rej[("artists", None, 1, None)] == "status 502"
    assert rej[("albums", None, 0, 1)] == "bad: item"
    assert rej[("albums", None, 0, 2)] == "bad: total_tracks"
    assert rej[("albums", None, 0, 3)] == "bad: artists"
    assert rej[("playlist", "p9", 0, 0)] == "bad: description"


def test_every_item_is_extracted_or_rejected_never_both(landed, items):
    rejected = {(r.kind, r.parent_id, r.page_no, r.pos) for r in
                X.rejected_records(RS.latest_responses(landed), items).collect() if r.pos is not None}
    kept = {("playlist_tracks", r.playlist_id, r.page_no, r.pos) for r in X.extract_playlist_tracks(items).collect()}
    kept |= {("albums", None, r.page_no, r.pos) for r in X.extract_albums(items).collect()}
    kept |= {("artists", None, r.page_no, r.pos) for r in X.extract_artists(items).collect()}
    kept |= {("playlist", r.id, 0, 0) for r in X.extract_playlists(items).collect()}
    judged = {(r.kind, r.parent_id, r.page_no, r.pos) for r in items.collect()
              if r.kind in ("playlist_tracks", "albums", "artists", "playlist")}
    assert not kept & rejected
    assert kept | rejected == judged


def test_albums_and_artists_are_cleaned(items):
    albums = {r.id: r for r in X.extract_albums(items).collect()}
    assert albums["al1"].name == "A:'one'" and albums["al1"].artist_ids == ["a1"]
    artists = {r.id: r for r in X.extract_artists(items).collect()}
    assert artists["a1"].name == "Ann" and artists["a1"].genres == ["ROCK", "pop", "rock"]
    assert "a2" not in artists  # followers.total is null


def test_owned_playlist_ids(spark):
    landed = responses(spark, [
        ("user_playlists", "u1", 0, 200, {"items": [
            {"id": " p1 ", "owner": {"id": "u1"}, "tracks": {"total": 5.9}},
            {"id": "p2", "owner": {"id": "U1"}, "tracks": {"total": 9}},
            {"id": "p3", "owner": {"id": "u1 "}, "tracks": {"total": None}},
            {"id": "   ", "owner": {"id": "u1"}, "tracks": {"total": 9}},
            {"id": "p4", "owner": {"id": "u1"}, "tracks": {"total": 4}},
        ], "next": None}, 0),
    ])
    got = [(r.playlist_id, r.total) for r in X.owned_playlist_ids(RS.all_items(RS.latest_responses(landed)))
           .orderBy("pos").collect()]
    assert got == [("p1", 5)]
    got = [(r.playlist_id, r.total) for r in X.owned_playlist_ids(RS.all_items(RS.latest_responses(landed)), 0)
           .orderBy("pos").collect()]
    assert got == [("p1", 5), ("p3", 0), ("p4", 4)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_and_records_are_taken_apart_once(spark, landed):
    """However many conditions and columns read from them."""
    latest = RS.latest_responses(landed)
    assert _plan(RS.failed_responses(latest)).lower().count("parsejson") == 1
    items = written(RS.all_items(latest), "items", RS.ITEM_FOLDERS)
    assert _plan(X.extract_playlist_tracks(items)).count("try_variant_get(item#") == 1


def test_each_record_type_reads_its_own_items(spark, landed):
    items = written(RS.all_items(RS.latest_responses(landed)), "items", RS.ITEM_FOLDERS)
    plan = X.extract_albums(items)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan
    assert items.columns == RS.all_items(RS.latest_responses(landed)).columns


def test_outer_control_characters_are_trimmed_without_a_pattern_search(spark):
    texts = spark.createDataFrame([("\x00 a\x1f\n b \r\n\t",), (" x\x7f",), (" \n",), (None,)], "s string")
    trimmed = texts.select(trim_control("s").alias("s"))
    assert [r.s for r in trimmed.collect()] == ["a\x1f\n b", " x\x7f", "", None]
    assert "regexp" not in _plan(trimmed)
