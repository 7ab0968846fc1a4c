"""Continuous versions of the crawl-health, quarantine and track-catalogue jobs.

Responses are read as a file stream. Results are kept as changes (see
``changes``): a micro-batch writes what it changed, and all of it comes into
force in one step under the batch's number. A batch that Spark repeats after a
failure is either skipped or computed from the same earlier state, so a restart
from the checkpoint neither loses nor duplicates rows; nothing is ever deleted.

Lateness never drops data: there is no watermark. Quarantine and track
catalogue are maintained per parent: a micro-batch recomputes only the parents
it touched, from their current pages, which is exactly what the batch job
computes for them; a parent becomes complete when its missing page lands and
loses its items again if a later copy fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.text import clean_text
from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.operators import sessions as S
from tunefold.session import written
from tunefold.sources.tables import SCHEMAS
from tunefold.sources.versions import Versions
from tunefold.streaming.changes import Changes, Table, newest


RESPONSE_DDL = ("kind STRING, parent_id STRING, page_no INT, status INT, body STRING, "
                "fetched_at TIMESTAMP, landed_at TIMESTAMP")


def unit_of(kind: str = "kind", parent_id: str = "parent_id", page_no: str = "page_no") -> Column:
    """Stands for the responses that only count together: all pages of a parent, or a single batch of objects.

    Parents are told apart by their cleaned id, as they are in the records taken from their pages.
    """
    page = F.when(~F.col(kind).isin(*RS.PAGED_KINDS), F.col(page_no).cast("string"))
    return F.concat_ws("\n", F.col(kind), F.coalesce(clean_text(parent_id), F.lit("")), page)


def response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses as a file stream.

    ``path`` is the landing folder (new files are picked up as they arrive) or
    a single landed file, which is streamed from its folder through a file-name
    filter.
    """
    reader = spark.readStream.schema(SCHEMAS["api_responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- responses by unit

RESPONSES = Table(f"{RESPONSE_DDL}, unit STRING", "unit", lambda rows: RS.latest_responses(rows).withColumn("unit", unit_of()))


def _landed(changes: Changes, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The latest responses of a batch, and those of all its units before and after it."""
    landed = written(RS.latest_responses(batch).withColumn("unit", unit_of()), "landed")
    before = written(changes.read("responses", landed), "before")
    return landed, before, RS.latest_responses(before.unionByName(landed)).withColumn("unit", unit_of())


# ---------------------------------------------------------------- crawl health

def stream_crawl_health(spark: SparkSession, responses_path: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Hourly (fetch hour, kind, status) response counts, kept current as responses land."""
    counts = (response_stream(spark, responses_path, files_per_batch)
              .groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "kind", "status")
              .agg(F.count(F.lit(1)).alias("responses")))
    versions = Versions(spark, f"{out}/crawl_health")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # complete mode: each batch carries the whole, current aggregate of a row per hour, kind and status
        batch.write.parquet(folder := versions.new_folder("counts"))
        versions.publish({"counts": folder})

    q = (counts.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", f"{out}/_checkpoints/crawl_health")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema, state = "window_start TIMESTAMP, kind STRING, status INT, responses BIGINT", versions.read()
    return spark.read.schema(schema).parquet(state["counts"]) if state else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- quarantine

REJECTIONS = Table("kind STRING, parent_id STRING, page_no INT, pos INT, reason STRING, unit STRING, batch LONG", "unit", newest("unit"))


def stream_rejections(spark: SparkSession, responses_path: str, out: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The quarantine (``rejected_records``) kept current as responses land."""
    changes = Changes(spark, f"{out}/rejections", {"responses": RESPONSES, "rejections": REJECTIONS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= changes.last_batch():
            return  # its changes were in force before the stream noted that it was done
        landed, _, now = _landed(changes, batch)
        found = X.rejected_records(written(now, "current")).withColumn("unit", unit_of())
        units = landed.select("unit").distinct()  # one whose last rejection is gone keeps a row without a reason
        changes.append(batch_id, {"responses": landed, "rejections": units.join(found.hint("merge"), "unit", "left").select(
            "kind", "parent_id", "page_no", "pos", "reason", "unit", F.lit(batch_id).cast("long").alias("batch"))})

    _run(response_stream(spark, responses_path, files_per_batch), f"{out}/_checkpoints/rejections", handle)
    return changes.read("rejections").where("reason is not null").select("kind", "parent_id", "page_no", "pos", "reason")


# ---------------------------------------------------------------- track catalogue

_TRACK_DDL = ("id STRING, name STRING, album_id STRING, added TIMESTAMP, duration_ms INT, track_number INT, "
              "explicit BOOLEAN, popularity INT, artist_ids ARRAY<STRING>")
# A track that a parent no longer lists keeps a row there without a place, one that no parent lists a row without a name.
COPIES = Table(f"{_TRACK_DDL}, kind STRING, parent_id STRING, page_no INT, pos INT, batch LONG", "id", newest("id", "kind", "parent_id"))
TRACKS = Table(f"{_TRACK_DDL}, batch LONG", "id", newest("id"))


def _track_copies(current: DataFrame) -> DataFrame:
    """Every playlist and album track copy of the given responses, tagged with its parent."""
    items = written(RS.all_items(current), "items")
    pt = X.extract_playlist_tracks(items).select(
        *C.TRACK_COLUMNS, "artist_ids", F.lit("playlist_tracks").alias("kind"), F.col("playlist_id").alias("parent_id"), "page_no", "pos")
    at = X.extract_album_tracks(items).select(
        *C.TRACK_COLUMNS, "artist_ids", F.lit("album_tracks").alias("kind"), F.col("album_id").alias("parent_id"), "page_no", "pos")
    return pt.unionByName(at)


def _merge_copies(copies: DataFrame) -> DataFrame:
    p = copies.filter(F.col("kind") == "playlist_tracks").withColumnRenamed("parent_id", "playlist_id")
    a = copies.filter(F.col("kind") == "album_tracks").drop("album_id").withColumnRenamed("parent_id", "album_id")
    return C.merge_tracks(p.drop("kind"), a.drop("kind"))


def _place() -> Column:
    """Stands for a track at a parent, also one without an id."""
    return F.concat_ws("\n", "kind", F.coalesce("parent_id", F.lit("")), "id").alias("place")


def _changed_copies(before: DataFrame, now: DataFrame) -> DataFrame:
    """The copies ``now`` of tracks whose copies at a parent are not the same as ``before``; a row without a place if there are none."""
    both = before.withColumn("side", F.lit(-1)).unionByName(now.withColumn("side", F.lit(1)))
    moved = both.groupBy(*before.columns).agg(F.sum("side").alias("side")).where("side != 0").select("id", "kind", "parent_id").distinct()
    listed = now.select(_place(), F.struct(*before.columns).alias("copy")).hint("merge")
    known = [F.col(c) if c in ("id", "kind", "parent_id") else F.lit(None).cast(kind).alias(c) for c, kind in before.dtypes]
    both_sides = moved.select(_place(), F.struct(*known).alias("gone")).join(listed, "place", "left")
    return both_sides.select(F.coalesce("copy", "gone").alias("copy")).select("copy.*").distinct()


def stream_track_catalogue(spark: SparkSession, responses_path: str, out: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """The merged track catalogue (``merge_tracks``) kept current as responses land.

    A batch writes its responses, the copies of tracks that it changed, and
    these tracks merged anew, however many are stored.
    """
    changes = Changes(spark, f"{out}/catalogue", {"responses": RESPONSES, "copies": COPIES, "tracks": TRACKS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= changes.last_batch():
            return  # its changes were in force before the stream noted that it was done
        number = F.lit(batch_id).cast("long").alias("batch")
        landed, before, now = _landed(changes, batch.where(F.col("kind").isin("playlist_tracks", "album_tracks")))
        changed = written(_changed_copies(_track_copies(before), _track_copies(written(now, "current"))).select("*", number), "copies")
        others = changes.read("copies", changed).withColumn("place", _place()).join(changed.select(_place()).hint("merge"), "place", "left_anti").drop("place")
        merged = _merge_copies(others.unionByName(changed).where("page_no is not null").drop("batch"))
        tracks = changed.select("id").distinct().join(merged.hint("merge"), "id", "left").select(*merged.columns, number)
        changes.append(batch_id, {"responses": landed, "copies": changed, "tracks": tracks})

    _run(response_stream(spark, responses_path, files_per_batch), f"{out}/_checkpoints/tracks", handle)
    return changes.read("tracks").where("duration_ms is not null").drop("batch")


# ---------------------------------------------------------------- adding sessions

# A response that no longer holds a playlist keeps a row there without an owner, a playlist without entries
# one without a time, and an owner without sessions one without a start.
OWNED = Table("playlist_id STRING, owner_id STRING, fetched_at TIMESTAMP, parent_id STRING, page_no INT, pos INT, unit STRING, batch LONG",
              "playlist_id", newest("playlist_id", "unit"))
ENTRIES = Table("playlist_id STRING, added TIMESTAMP, n LONG, batch LONG", "playlist_id", newest("playlist_id"))
SESSIONS = Table("owner_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, entries LONG, playlists LONG, batch LONG", "owner_id", newest("owner_id"))


def _owned(items: DataFrame) -> DataFrame:
    return X.playlist_records(items).withColumn("kind", F.lit("playlist")).select(
        F.col("id").alias("playlist_id"), "owner_id", "fetched_at", "parent_id", "page_no", "pos", unit_of().alias("unit"))


def _owners(owned: DataFrame) -> DataFrame:
    """The owner of every playlist by its latest record."""
    latest = F.max_by("owner_id", F.struct("fetched_at", "parent_id", "page_no", "pos"))
    return owned.where("owner_id is not null").groupBy("playlist_id").agg(latest.alias("owner_id"))


def stream_adding_sessions(spark: SparkSession, responses_path: str, out: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """When listeners add tracks to their playlists (``adding_sessions``), kept current as responses land.

    A batch works out the sessions of the listeners whose playlists it changed
    anew, so a late page can join two sessions and a failed copy take entries away.
    """
    changes = Changes(spark, f"{out}/sessions", {"responses": RESPONSES, "owned": OWNED, "entries": ENTRIES, "sessions": SESSIONS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= changes.last_batch():
            return  # its changes were in force before the stream noted that it was done
        number = F.lit(batch_id).cast("long").alias("batch")
        landed, before, now = _landed(changes, batch.where(F.col("kind").isin("playlist", "playlist_tracks")))
        items = written(RS.all_items(written(now, "current")), "items")

        found = _owned(items)
        gone = _owned(RS.all_items(before)).join(found.hint("merge"), ["playlist_id", "unit"], "left_anti").withColumn("owner_id", F.lit(None).cast("string"))
        owned = written(found.unionByName(gone).select("*", number), "owned")
        listed = landed.where("kind = 'playlist_tracks'").select(clean_text("parent_id").alias("playlist_id")).distinct()
        entries = written(listed.join(S.playlist_entries(X.extract_playlist_tracks(items)).hint("merge"), "playlist_id", "left").select("*", number), "entries")

        held = changes.read("owned")
        owners = written(_owners(held.join(owned.hint("merge"), ["playlist_id", "unit"], "left_anti").unionByName(owned)), "owners")
        touched = owned.select("playlist_id").union(entries.select("playlist_id")).distinct()
        listeners = written(_owners(held).union(owners).join(touched.hint("merge"), "playlist_id", "left_semi").select("owner_id").distinct(), "listeners")
        theirs = owners.join(listeners.hint("merge"), "owner_id", "left_semi")
        others = changes.read("entries", theirs).join(entries.hint("merge"), "playlist_id", "left_anti")
        sessions = S.adding_sessions(others.unionByName(entries).where("added is not null").join(theirs.hint("merge"), "playlist_id"))
        changes.append(batch_id, {"responses": landed, "owned": owned, "entries": entries,
                                  "sessions": listeners.join(sessions.hint("merge"), "owner_id", "left").select("*", number)})

    _run(response_stream(spark, responses_path, files_per_batch), f"{out}/_checkpoints/sessions", handle)
    return changes.read("sessions").where("session_start is not null").drop("batch")
