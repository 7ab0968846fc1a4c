"""When listeners sit down to add tracks to their playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = "6 hours"


def playlist_entries(tracks: DataFrame) -> DataFrame:
    """How many tracks (``n``) each playlist got at each time, from ``extract_playlist_tracks``; entries without a time are left out."""
    return tracks.where("added is not null").groupBy("playlist_id", "added").agg(F.count("*").alias("n"))


def adding_sessions(entries: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of every ``owner_id``: entries (``playlist_id``, ``added``, ``n``) at most ``gap`` after the one before.

    Entries are ordered within a day, and only one row per day is ordered over
    an owner's whole time, so an owner of very many playlists is no bottleneck.
    """
    dated = entries.withColumn("day", F.floor(F.unix_seconds("added") / 86400))
    within, over = Window.partitionBy("owner_id", "day").orderBy("added"), Window.partitionBy("owner_id").orderBy("day")
    last = dated.groupBy("owner_id", "day").agg(F.max("added").alias("last")).select("owner_id", "day", F.lag("last").over(over).alias("last_before"))
    before = F.coalesce(F.lag("added").over(within), "last_before")
    marked = dated.join(last, ["owner_id", "day"]).withColumn("before", before).withColumn(
        "start", F.when(F.col("before").isNull() | (F.col("added") > F.col("before") + F.expr(f"interval {gap}")), F.col("added")))
    carried = marked.groupBy("owner_id", "day").agg(F.max("start").alias("start")).select(
        "owner_id", "day", F.max("start").over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    placed = marked.join(carried, ["owner_id", "day"]).withColumn("session_start", F.coalesce(F.max("start").over(within), "carried"))
    per_playlist = placed.groupBy("owner_id", "session_start", "playlist_id").agg(F.max("added").alias("end"), F.sum("n").alias("n"))
    return per_playlist.groupBy("owner_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("entries"), F.count("*").alias("playlists"))
