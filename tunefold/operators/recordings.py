"""Track ids that are one recording released several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.text import clean_text
from tunefold.operators.components import connected_components
from tunefold.session import written

MAX_GAP_MS = 2000


def recording_groups(tracks: DataFrame, track_artists: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """``track_id``, ``recording_id`` and ``releases`` of every row of ``tracks``.

    Two tracks match if their cleaned names are equal but for the case of A to
    Z, they share an artist, and their lengths differ by ``max_gap_ms`` at
    most; matches chain.  The group is named by its smallest track id.

    Lengths are cut into cells so wide that all tracks of one name and artist
    in a cell match, and only neighbouring cells can match besides.  So each
    track is linked to its cell's first track and each cell to the next, and
    no pairs of tracks are formed however often a song was released.
    """
    name = F.translate(clean_text("name"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    named = tracks.select(F.col("id").alias("track_id"), name.alias("name"), "duration_ms").where("name != '' and duration_ms is not null")
    artists = track_artists.select(F.col("id").alias("track_id"), "artist_id").where("artist_id is not null").distinct()
    width = max_gap_ms + 1
    credited = written(named.join(artists, "track_id").withColumn("cell", F.floor(F.col("duration_ms") / width)), "credited-tracks")

    key = ["name", "artist_id"]
    cells = written(credited.groupBy(*key, "cell").agg(
        F.min("track_id").alias("first"), F.min("duration_ms").alias("shortest"), F.max("duration_ms").alias("longest")), "length-cells")
    following = cells.select(*key, (F.col("cell") - 1).alias("cell"), F.col("first").alias("next"), F.col("shortest").alias("next_shortest"))
    chained = cells.join(following, [*key, "cell"]).where(F.col("next_shortest") - F.col("longest") <= max_gap_ms)
    members = credited.join(cells.select(*key, "cell", "first"), [*key, "cell"])
    links = members.select(F.col("track_id").alias("a"), F.col("first").alias("b")).union(chained.select("first", "next"))

    groups = written(connected_components(links), "recordings")
    sizes = groups.groupBy("component").agg(F.count("*").alias("releases"))
    found = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "releases")
    return tracks.select("id").join(found, "id", "left").select(
        F.col("id").alias("track_id"), F.coalesce("component", "id").alias("recording_id"), F.coalesce("releases", F.lit(1)).cast("long").alias("releases"))
