"""Continuous jobs end equal to their batch counterparts, across restarts and late pages."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import responses, track_item
from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.sources.tables import read_table
from tunefold.sources.versions import Versions
from tunefold.streaming import jobs as SJ
from tunefold.streaming.changes import FAN, Changes, Table, newest

N_FILES = 4


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The responses split into files in landing order, the first half landed so far."""
    base = tempfile.mkdtemp(prefix="landing-")
    full, now = os.path.join(base, "all"), os.path.join(base, "now")
    df = read_table(spark, sf001, "api_responses")
    order = Window.orderBy("landed_at", "kind", "parent_id", "page_no")
    ranked = df.withColumn("_part", F.ntile(N_FILES).over(order))
    for i in range(N_FILES):
        ranked.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(os.path.join(full, f"p{i}"))
    os.makedirs(now)
    files = []
    for i in range(N_FILES):
        src = os.path.join(full, f"p{i}")
        files += [os.path.join(src, f) for f in sorted(os.listdir(src)) if f.endswith(".parquet")]
    for j, f in enumerate(files[: len(files) // 2]):
        shutil.copy(f, os.path.join(now, f"{j:03d}.parquet"))
    return {"now": now, "rest": files[len(files) // 2:], "table": df}


def _land_rest(landing):
    for j, f in enumerate(landing["rest"]):
        target = os.path.join(landing["now"], f"{100 + j:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_jobs_resume_and_end_equal_to_batch(spark, landing):
    out = tempfile.mkdtemp(prefix="stream-")
    SJ.stream_track_catalogue(spark, landing["now"], out, files_per_batch=1)
    SJ.stream_rejections(spark, landing["now"], out, files_per_batch=1)
    SJ.stream_crawl_health(spark, landing["now"], out, files_per_batch=1)
    _land_rest(landing)  # the rest lands; the jobs restart from their checkpoints
    tracks = SJ.stream_track_catalogue(spark, landing["now"], out, files_per_batch=1)
    rejections = SJ.stream_rejections(spark, landing["now"], out, files_per_batch=1)
    health = SJ.stream_crawl_health(spark, landing["now"], out, files_per_batch=1)

    latest = RS.latest_responses(landing["table"])
    items = RS.all_items(latest)
    want_tracks = C.merge_tracks(X.extract_playlist_tracks(items), X.extract_album_tracks(items))
    assert _rows(tracks.select(*want_tracks.columns)) == _rows(want_tracks)
    assert _rows(rejections) == _rows(X.rejected_records(latest, items))
    want_health = (landing["table"].groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "kind", "status")
                   .agg(F.count(F.lit(1)).alias("responses")))
    assert _rows(health.select(*want_health.columns)) == _rows(want_health)

    again = SJ.stream_track_catalogue(spark, landing["now"], out, files_per_batch=1)
    assert _rows(again) == _rows(tracks)


def _land(spark, landing, name, rows):
    responses(spark, rows).coalesce(1).write.parquet(os.path.join(landing, "drafts", name))
    (file,) = [f for f in os.listdir(os.path.join(landing, "drafts", name)) if f.endswith(".parquet")]
    os.makedirs(os.path.join(landing, "now"), exist_ok=True)
    shutil.copy(os.path.join(landing, "drafts", name, file), os.path.join(landing, "now", f"{name}.parquet"))


def _page(*ids, last=True):
    return {"items": [track_item(t) for t in ids], "next": None if last else "more"}


def test_a_parent_loses_and_regains_its_tracks(spark):
    """The parent's id holds an entity that cleaning changes. All ids are made up."""
    landing, parent = tempfile.mkdtemp(prefix="landing-"), "P&amp;Q |1"

    def tracks():
        return {r["id"] for r in SJ.stream_track_catalogue(spark, f"{landing}/now", f"{landing}/out").collect()}

    _land(spark, landing, "a", [("playlist_tracks", parent, 0, 200, _page("t1", "t2", last=False), 0), ("playlist_tracks", parent, 1, 200, _page("t3"), 0),
                                ("playlist_tracks", "other", 0, 200, _page("t1"), 0)])
    assert tracks() == {"t1", "t2", "t3"}
    _land(spark, landing, "b", [("playlist_tracks", parent, 1, 500, "broken", 5)])
    assert tracks() == {"t1"}
    _land(spark, landing, "c", [("playlist_tracks", parent, 1, 200, _page("t4"), 9), ("playlist_tracks", parent, 0, 404, "{}", -5)])
    assert tracks() == {"t1", "t2", "t4"} == tracks()


def test_a_small_batch_over_a_large_state_writes_little(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(spark, landing, "a", [("playlist_tracks", f"p{p}", 0, 200, _page(*[f"t{p}-{i}" for i in range(50)]), 0) for p in range(200)])
    SJ.stream_track_catalogue(spark, f"{landing}/now", f"{landing}/out")
    _land(spark, landing, "b", [("playlist_tracks", "p7", 0, 200, _page(*[f"t7-{i}" for i in range(49)], "new"), 5), ("playlist_tracks", "p8", 0, 200, _page(*[f"t8-{i}" for i in range(50)]), 5)])
    assert SJ.stream_track_catalogue(spark, f"{landing}/now", f"{landing}/out").count() == 10_000
    state = Versions(spark, f"{landing}/out/catalogue").read()
    sizes = {name: [spark.read.parquet(folder).count() for _, folder in state[name]] for name in ("responses", "copies", "tracks")}
    assert sizes == {"responses": [200, 2], "copies": [10_000, 2], "tracks": [10_000, 2]}


def test_folders_of_equal_standing_are_merged(spark, tmp_path):
    table = Table("id STRING, n INT, batch LONG", "id", newest("id"))
    changes = Changes(spark, str(tmp_path), {"t": table})
    for batch in range(FAN + 1):
        changes.append(batch, {"t": spark.createDataFrame([("same", batch, batch), (f"own{batch}", batch, batch)], table.schema)})
    assert [level for level, _ in Versions(spark, str(tmp_path)).read()["t"]] == [1, 0]
    assert {tuple(r) for r in changes.read("t").select("id", "n").collect()} == {("same", FAN), *((f"own{b}", b) for b in range(FAN + 1))}
    assert changes.read("t", spark.createDataFrame([("own3",)], "id string")).count() == 1 and changes.last_batch() == FAN


def test_landed_rows_are_not_collected_for_a_broadcast(spark, tmp_path):
    """Alike rows make tiny files, which would pass for a table small enough to broadcast."""
    track = {name: F.lit(None).cast(kind).alias(name) for name, kind in spark.createDataFrame([], SJ.COPIES.schema).drop("batch").dtypes}
    track |= {"id": F.col("id").cast("string").alias("id"), "kind": F.lit("album_tracks").alias("kind"), "parent_id": F.lit("a").alias("parent_id")}
    spark.range(1000).select(*track.values()).write.parquet(f"{tmp_path}/now")
    now = spark.read.parquet(f"{tmp_path}/now")
    changed = SJ._changed_copies(now.where("id < 10"), now)
    assert "Broadcast" not in changed._jdf.queryExecution().executedPlan().toString()
    assert changed.count() == 990

    table = Table("id STRING, batch LONG", "id", newest("id"))
    changes = Changes(spark, f"{tmp_path}/state", {"rows": table})
    changes.append(0, {"rows": now.select("id", F.lit(0).cast("long").alias("batch"))})
    held = changes.read("rows", now.where("id < 10").select("id"))
    assert "Broadcast" not in held._jdf.queryExecution().executedPlan().toString()
    assert held.count() == 10
