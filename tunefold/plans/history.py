"""The collected catalogue as it stood at the end of any past day.

Every response counts from the day it landed until a later copy takes its
place, and a paged parent's items only while all of its pages are there. So
each record holds from one day to another (``since``, and ``until`` without
that day itself), and a past day's catalogue is a filter away. Bodies are
parsed once however many days they count. Days are those of UTC.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.session import written

# The end of what still holds.
OPEN = datetime.date(9999, 12, 31)


def _day(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def dated_responses(responses: DataFrame) -> DataFrame:
    """The copies of every page that were the latest at the end of some day, with ``since`` and ``until``."""
    page = ["kind", "parent_id", "page_no"]
    daily = responses.groupBy(*page, _day("landed_at").alias("since")).agg(F.max(F.struct("fetched_at", "landed_at", "status", "body")).alias("copy"))
    days = Window.partitionBy(*page).orderBy("since")
    before = F.max("copy").over(days.rowsBetween(Window.unboundedPreceding, -1))
    newer = daily.withColumn("before", before).where("before is null or copy > before")
    return newer.withColumn("until", F.coalesce(F.lead("since").over(days), F.lit(OPEN))).select(
        *page, "copy.status", "copy.body", "copy.fetched_at", "since", "until")


def _complete_parents(pages: DataFrame) -> DataFrame:
    """``last_page`` of every parent from the day when all of its pages up to that one were there until one was not."""
    narrow = pages.select("kind", "parent_id", "page_no", "good", "ends", "since", "until")
    changes = narrow.select(F.col("kind").alias("_kind"), F.col("parent_id").alias("_parent"), F.col("since").alias("day")).distinct()
    held = narrow.join(changes, (F.col("kind") == F.col("_kind")) & F.col("parent_id").eqNullSafe(F.col("_parent")) & (F.col("since") <= F.col("day")) & (F.col("day") < F.col("until")))
    on_day = Window.partitionBy("kind", "parent_id", "day")
    held = held.withColumn("last_page", F.min(F.when(F.col("ends"), F.col("page_no"))).over(on_day))
    good = F.count(F.when(F.col("good") & F.col("page_no").between(F.lit(0), F.col("last_page")), 1))
    state = held.groupBy("kind", "parent_id", "day", "last_page").agg(good.alias("n_good")).withColumn(
        "last_page", F.when(F.col("n_good") == F.col("last_page") + 1, F.col("last_page")))
    days = Window.partitionBy("kind", "parent_id").orderBy("day")
    changed = state.withColumn("before", F.lag("last_page").over(days)).where(~F.col("last_page").eqNullSafe(F.col("before")))
    return changed.withColumn("end", F.coalesce(F.lead("day").over(days), F.lit(OPEN))).where("last_page is not null").select(
        F.col("kind").alias("_kind"), F.col("parent_id").alias("_parent"), "last_page", F.col("day").alias("start"), "end")


def dated_items(responses: DataFrame) -> DataFrame:
    """The items of ``responses.all_items`` without incomplete parents, each with the days it holds."""
    copies = RS.spread(written(dated_responses(responses), "dated-responses"))
    pages = written(RS.parsed_pages(copies).select("kind", "parent_id", "page_no", "fetched_at", "good", "ends", "items", "since", "until"), "dated-pages")
    whole = _complete_parents(pages)
    paged = pages.where("good").join(
        whole, (F.col("kind") == F.col("_kind")) & F.col("parent_id").eqNullSafe(F.col("_parent")) & (F.col("page_no") <= F.col("last_page"))
        & (F.col("since") < F.col("end")) & (F.col("start") < F.col("until")))
    paged = paged.withColumns({"since": F.greatest("since", "start"), "until": F.least("until", "end")})
    columns = ["kind", "parent_id", "page_no", "fetched_at", "since", "until", F.lit(False).alias("incomplete"), F.posexplode("items").alias("pos", "item")]
    return paged.select(*columns).unionByName(RS.parsed_batches(copies).select(*columns))


def dated_tracks(items: DataFrame) -> DataFrame:
    """Every copy of a track that a playlist or album listed (``kind``, ``parent_id``), with the days it did."""
    columns = [*C.TRACK_COLUMNS, "artist_ids", "page_no", "pos", "since", "until"]
    listed = X.extract_playlist_tracks(items).select(*columns, F.lit("playlist_tracks").alias("kind"), F.col("playlist_id").alias("parent_id"))
    return listed.unionByName(X.extract_album_tracks(items).select(*columns, F.lit("album_tracks").alias("kind"), F.col("album_id").alias("parent_id")))


def tracks_on(tracks: DataFrame, day: datetime.date) -> DataFrame:
    """The merged track catalogue at the end of ``day``, from the copies of ``dated_tracks``."""
    held = tracks.where((F.col("since") <= F.lit(day)) & (F.lit(day) < F.col("until")))
    playlists = held.where("kind = 'playlist_tracks'").withColumnRenamed("parent_id", "playlist_id")
    return C.merge_tracks(playlists, held.where("kind = 'album_tracks'"))


def _comings_and_goings(held: DataFrame) -> DataFrame:
    """How many ids of each ``entity`` came (``came``) and went (``went``) on a ``day``.

    An id is there as long as any of its rows holds. Rows are first reduced to
    one per id and first day, so an id in very many rows is no larger than others.
    """
    spans = held.groupBy("entity", "id", "since").agg(F.max("until").alias("until"))
    days = Window.partitionBy("entity", "id").orderBy("since")
    spans = spans.select(
        "entity", "since", F.lead("since").over(days).alias("next"),
        F.max("until").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("until").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("until"))
    came = spans.where("before is null or since > before").select("entity", F.col("since").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went"))
    went = spans.where("next is null or next > until").select("entity", F.col("until").alias("day"), F.lit(0), F.lit(1))
    return came.union(went).groupBy("entity", "day").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))


def daily_counts(responses: DataFrame, items: DataFrame, tracks: DataFrame) -> DataFrame:
    """Playlists, tracks, albums and artists at the end of every day since the first response landed.

    ``tracks_added`` and ``tracks_lost`` compare a day with the one before.
    Days on which nothing landed repeat the last counts; without responses
    there are no days.
    """
    entities = {"playlists": X.playlist_records(items), "tracks": tracks, "albums": X.extract_albums(items), "artists": X.extract_artists(items)}
    held = None
    for name, records in entities.items():
        one = records.select(F.lit(name).alias("entity"), "id", "since", "until")
        held = one if held is None else held.union(one)
    moves = _comings_and_goings(held).groupBy("day").pivot("entity", list(entities)).agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    days = responses.agg(F.min(_day("landed_at")).alias("first"), F.max(_day("landed_at")).alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    per_day = days.join(moves, "day", "left").na.fill(0)
    return per_day.select(
        "day", *[F.sum(F.col(f"{name}_came") - F.col(f"{name}_went")).over(so_far).alias(name) for name in entities],
        F.col("tracks_came").alias("tracks_added"), F.col("tracks_went").alias("tracks_lost"))
