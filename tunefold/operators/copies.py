"""Find playlists that hold nearly the same tracks as another one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.operators.companions import numbered, similar_sets, sized_rows
from tunefold.session import written

MIN_SIMILARITY = 0.8


def playlist_copies(playlists: DataFrame, entries: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``id``, ``copies``, ``closest_id`` and ``similarity`` for every distinct playlist id.

    Two playlists are copies if the tracks in both are at least ``least`` of
    those in either. Playlists with the very same tracks are compared with
    others once, however many there are. A playlist without tracks has no copies.
    """
    ids = playlists.select("id").distinct()
    held = written(entries.select("id", "track_id").distinct().join(ids, "id", "left_semi"), "held")
    same = ["lists", "one", "two"]
    signed = written(held.groupBy("id").agg(
        F.count("*").alias("lists"), F.bit_xor(F.xxhash64("track_id")).alias("one"), F.bit_xor(F.xxhash64(F.lit("two"), "track_id")).alias("two")), "signed")
    sets = numbered(signed.groupBy(*same).agg(F.min("id").alias("first_id"), F.count("*").alias("members")), "numbers")
    members = written(signed.join(sets, same).select("id", "first_id", F.col("number").alias("set_id"), "lists", "members"), "members")
    firsts = members.where("id = first_id")
    second = members.where("id != first_id").groupBy("set_id").agg(F.min("id").alias("second"))

    rows = sized_rows(held.join(firsts, "id").select(F.col("track_id").alias("id"), "set_id", "lists"))
    near = similar_sets(rows, firsts.select("set_id"), least).withColumn("similarity", F.col("both") / F.col("either")).where(F.col("similarity") >= least)
    others = near.join(firsts.select(F.col("set_id").alias("other_id"), F.col("id").alias("copy_id"), F.col("members").alias("n")), "other_id").groupBy("set_id").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("similarity")).alias("less"), "copy_id")).alias("best"))

    twin = F.when(F.col("id") == F.col("first_id"), F.col("second")).when(F.col("members") > 1, F.col("first_id"))  # the first other one with the same tracks
    found = members.join(second, "set_id", "left").join(others, "set_id", "left").select(
        "id", (F.col("members") - 1 + F.coalesce("n", F.lit(0))).alias("copies"), F.coalesce(twin, "best.copy_id").alias("closest_id"),
        F.when(twin.isNotNull(), F.lit(1.0)).otherwise(-F.col("best.less")).alias("similarity"))
    return ids.join(found, "id", "left").select("id", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"), "closest_id", "similarity")
