"""Selection, merging, de-duplication, numbering and batching, with brute-force checks."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import responses
from tunefold.functions.text import instant
from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS


def test_dense_index_matches_a_global_sort(spark):
    rnd = random.Random(7)
    ids = sorted({"".join(rnd.choice("aAbB09é") for _ in range(rnd.randint(1, 6))) for _ in range(500)})
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id string").repartition(5)
    got = [r.id for r in C.dense_index(df, "id", partitions=4).orderBy("idx").collect()]
    idx = [r.idx for r in C.dense_index(df, "id", partitions=4).orderBy("idx").collect()]
    assert got == sorted(ids, key=lambda s: s.encode("utf-8"))
    assert idx == list(range(len(ids)))


def test_batches_hold_every_pending_id_once(spark):
    ids = [(e, f"{e[:2]}{i:03d}") for e in ("album", "artist") for i in range(47)]
    pending = spark.createDataFrame(ids, "entity string, id string")
    batches = C.batch_ids(pending, size=20).collect()
    seen = [(b.entity, x) for b in batches for x in b.ids.split(",")]
    assert sorted(seen) == sorted(ids)
    for entity in ("album", "artist"):
        sizes = [b.n_ids for b in sorted((b for b in batches if b.entity == entity), key=lambda b: b.batch_no)]
        assert sizes == [20, 20, 7]


def test_genre_numbering_is_by_code_point_and_needs_seeds(spark):
    landed = responses(spark, [("genre_seeds", None, 0, 200, {"genres": ["b", "B", " a", "", 3]}, 0)])
    items = RS.all_items(RS.latest_responses(landed))
    got = [(r.id, r.name) for r in C.genre_dictionary(items).orderBy("id").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]
    empty = responses(spark, [("genre_seeds", None, 0, 200, {"genres": []}, 0)])
    with pytest.raises(C.EmptySeedList):
        C.genre_dictionary(RS.all_items(RS.latest_responses(empty)))


def _track(pid, page, pos, tid, added, pop, album="al"):
    return (pid, page, pos, tid, f"n{tid}", album, added, 1000, 1, False, pop, ["a"])


TRACK_DDL = ("playlist_id string, page_no int, pos int, id string, name string, album_id string, "
             "added timestamp, duration_ms int, track_number int, explicit boolean, popularity int, "
             "artist_ids array<string>")


def test_merge_prefers_playlist_copies_and_earliest_added(spark):
    d1, d2 = datetime(2024, 1, 1), datetime(2024, 6, 1)
    pl = spark.createDataFrame([
        _track("p2", 0, 0, "t1", d2, 10), _track("p1", 0, 3, "t1", d1, 20), _track("p0", 0, 0, "t1", None, 30),
        _track("p1", 0, 0, "t2", None, 5), _track("p0", 1, 0, "t2", None, 6),
    ], TRACK_DDL)
    al = spark.createDataFrame([
        ("alb", 0, 0, "t1", "x", None, 1, 1, True, None, ["z"]),
        ("alb", 0, 1, "t3", "y", None, 1, 1, True, None, ["z"]),
        ("ala", 0, 5, "t3", "y2", None, 1, 1, True, None, ["z"]),
    ], "album_id string, page_no int, pos int, id string, name string, added timestamp, duration_ms int, "
       "track_number int, explicit boolean, popularity int, artist_ids array<string>")
    got = {r.id: r for r in C.merge_tracks(pl, al).collect()}
    assert got["t1"].popularity == 20
    assert got["t2"].popularity == 6
    assert got["t3"].name == "y2" and got["t3"].album_id == "ala" and got["t3"].popularity is None


def test_dedup_is_idempotent_and_keeps_held_rows(spark):
    held = spark.createDataFrame([("a1", "Held", 1, 1)], "id string, name string, popularity int, followers int")
    new = spark.createDataFrame([(0, 1, "a1", "New", 9, 9), (0, 2, "a2", "Second", 2, 2), (0, 0, "a2", "First", 1, 1)],
                                "page_no int, pos int, id string, name string, popularity int, followers int")
    cols = ("id", "name", "popularity", "followers")
    once = C.dedup_entities(held, new, cols)
    twice = C.dedup_entities(once, new, cols)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.name for r in once.collect()} == {"a1": "Held", "a2": "First"}
    assert sorted(C.dedup_entities(held, new.limit(0), cols).collect()) == sorted(held.collect())


def test_select_playlists_first_n_in_listing_order(spark):
    owned = spark.createDataFrame(
        [("u1", 0, i, f"p{i}", 10) for i in range(6)] + [("u1", 1, 0, "p0", 10), ("u1", 1, 1, "px", 10)],
        "user_id string, page_no int, pos int, playlist_id string, total int")
    playlists = spark.createDataFrame(
        [(f"p{i}", "n", "", "u1", "U", True, 0, t) for i, t in enumerate([10, 60, 10, 4, 10, 10])],
        "id string, name string, description string, owner_id string, owner_name string, public boolean, "
        "followers int, total_tracks int")
    got = [(r.playlist_id, r.rank) for r in C.select_playlists(owned, playlists, n=3).orderBy("rank").collect()]
    assert got == [("p0", 1), ("p2", 2), ("p4", 3)]


def test_upsert_keeps_stored_rows_and_marks_unknown_popularity(spark):
    stored = spark.createDataFrame([("t1", "old", "", None, 1, 1, False, 3)],
                                   "id string, name string, album_id string, added timestamp, duration_ms int, "
                                   "track_number int, explicit boolean, popularity int")
    merged = spark.createDataFrame([("t1", "new", "", None, 1, 1, False, 9, []), ("t2", "n2", "x", None, 1, 1, True,
                                                                                    None, ["a"])],
                                   "id string, name string, album_id string, added timestamp, duration_ms int, "
                                   "track_number int, explicit boolean, popularity int, artist_ids array<string>")
    once = C.upsert_tracks(stored, merged)
    assert {r.id: (r.name, r.popularity) for r in once.collect()} == {"t1": ("old", 3), "t2": ("n2", -1)}
    assert sorted(C.upsert_tracks(once, merged).collect()) == sorted(once.collect())
    assert sorted(C.upsert_tracks(stored, merged.limit(0)).collect()) == sorted(stored.collect())


def test_pending_ids_skip_empty_album_and_are_case_sensitive(spark):
    tracks = spark.createDataFrame([("t1", "", ), ("t2", "AL"), ("t3", "al")], "id string, album_id string")
    albums = spark.createDataFrame([("al",)], "id string")
    ta = spark.createDataFrame([("t1", "A"), ("t1", "a")], "id string, artist_id string")
    aa = spark.createDataFrame([("al", "b")], "id string, artist_id string")
    artists = spark.createDataFrame([("a",)], "id string")
    got = sorted(tuple(r) for r in C.pending_ids(tracks, albums, ta, aa, artists).collect())
    assert got == [("album", "AL"), ("artist", "A"), ("artist", "b")]


def test_extracted_playlists_keep_the_later_fetch(spark):
    body = {"id": "p1", "name": "old", "description": "", "owner": {"id": "u", "display_name": "U"},
            "public": True, "followers": {"total": 1}, "tracks": {"total": 5}}
    newer = dict(body, name="new")
    landed = responses(spark, [("playlist", "p1", 0, 200, newer, 9), ("playlist", "p1x", 0, 200, body, 3)])
    got = X.extract_playlists(RS.all_items(RS.latest_responses(landed))).select("name").collect()
    assert [r.name for r in got] == ["new"]
    assert F is not None


def test_numbering_stays_dense_over_many_files_and_ranges(spark, tmp_path):
    path = str(tmp_path / "pending")
    spark.range(50_003).select(F.lit("album").alias("entity"), F.md5(F.col("id").cast("string")).alias("id")).repartition(7).write.parquet(path)
    pending = spark.read.parquet(path)
    sizes = C.batch_ids(pending).groupBy("n_ids").count().collect()
    assert {r["n_ids"]: r["count"] for r in sizes} == {20: 2500, 3: 1}
    genres = C.number_genres(pending.select(F.col("id").alias("name")))
    assert genres.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()[:] == (1, 50_003, 50_003)


def test_added_times_must_be_full_instants(spark):
    given = ["2025-05-01T10:00:00Z", "2025-05-01T10:00:00.5+02:00", "2019", "12:30:00", "2025-05-01", "", None]
    rows = spark.createDataFrame([(t,) for t in given], "t string").select(instant(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == ["2025-05-01 10:00:00", "2025-05-01 08:00:00.5", None, None, None, None, None]
