"""The genre chart, kept up to date by what changed.

A genre's count is that of the joined rows of playlists, entries, track
artists, artist genres and genres. When tables change, the difference is
carried through the joins as signed counts: changed rows of one side meet the
new rows of the other, and the old rows of the first side the changed rows of
the other. Tracks and artists that nothing touched are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.session import written
from tunefold.sources.tables import Catalogue


def _change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that are only in one of two tables of distinct rows, with ``w``: 1 if new, -1 if gone."""
    both = before.withColumn("w", F.lit(-1).cast("long")).unionByName(after.withColumn("w", F.lit(1).cast("long")))
    return both.groupBy(*before.columns).agg(F.sum("w").alias("w")).where("w != 0")


def _carried(old: DataFrame, change: DataFrame, links: tuple[DataFrame, DataFrame], key: str, to: str) -> tuple[DataFrame, DataFrame]:
    """Weights ``w`` per ``key`` and their change, taken over links from ``key`` to ``to``: the same for ``to``.

    ``old`` must hold the old weights of the keys that changed links have.
    """
    before, after = links
    old = written(old, "weights")  # or each later step would join all earlier ones again
    moved = written(_change(before, after), "changed-links")
    difference = change.join(after, key).select(to, "w").union(
        old.join(moved.withColumnRenamed("w", "sign"), key).select(to, (F.col("w") * F.col("sign")).alias("w")))
    weights = old.join(before, key).groupBy(to).agg(F.sum("w").alias("w"))
    return weights, written(difference.groupBy(to).agg(F.sum("w").alias("w")).where("w != 0"), "changed-weights")


def chart_change(before: Catalogue, after: Catalogue) -> DataFrame:
    """``genre_name`` and ``w``, by how much its count differs between two archives."""
    def links(name: str, *columns) -> tuple[DataFrame, DataFrame]:
        return tuple(getattr(cat, name).select(*columns) for cat in (before, after))  # whole rows, of which a catalogue has each once

    lists = tuple(cat.playlists.groupBy("id").agg(F.count("*").alias("w")) for cat in (before, after))
    changed_lists = lists[0].select("id", (-F.col("w")).alias("w")).union(lists[1]).groupBy("id").agg(F.sum("w").alias("w")).where("w != 0")
    steps = (
        ("id", "track_id", links("playlist_tracks", "id", "track_id")),
        ("track_id", "artist_id", links("track_artists", F.col("id").alias("track_id"), "artist_id")),
        ("artist_id", "genre_id", links("artist_genres", F.col("id").alias("artist_id"), "genre_id")),
        ("genre_id", "genre_name", links("genres", F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))),
    )
    weights, change = lists[0], changed_lists
    for key, to, pair in steps:
        weights, change = _carried(weights, change, pair, key, to)
    return change


def updated_chart(chart: DataFrame, change: DataFrame) -> DataFrame:
    """``genre_name``, ``before``, ``after`` and both ranks from a chart (``genre_name``, ``occurrences``) and its change."""
    rows = chart.select("genre_name", F.col("occurrences").alias("before"), F.lit(0).cast("long").alias("w")).union(
        change.select("genre_name", F.lit(0).cast("long"), "w"))
    counts = rows.groupBy("genre_name").agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("w")).alias("after")).where("before > 0 or after > 0")

    def rank(column: str):
        return F.when(F.col(column) > 0, F.rank().over(Window.orderBy(F.desc(column))).cast("long")).alias(f"rank_{column}")  # a row per genre name

    return counts.select("genre_name", "before", "after", rank("before"), rank("after"))
