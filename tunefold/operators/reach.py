"""Whom a crawl reaches by going on from listeners to the owners of the playlists they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions import json as J
from tunefold.functions.text import trim_control
from tunefold.operators import responses as RS
from tunefold.session import written


def follows(items: DataFrame) -> DataFrame:
    """``user_id`` and ``follows``: distinct pairs of a listener and another one who owns a playlist they list."""
    listed = RS.page_items(items).where("kind = 'user_playlists'")
    owner = F.when(J.is_string(J.get(F.col("item"), "$.owner.id")), trim_control(F.try_variant_get("item", "$.owner.id", "string")))
    return listed.select(F.col("parent_id").alias("user_id"), owner.alias("follows")).where("follows != '' and follows != user_id").distinct()


def most_following(links: DataFrame) -> str | None:
    """The listener who follows most others (ties: the smallest id); None without any."""
    row = links.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return row and row["user_id"]


def reached_from(links: DataFrame, user_id: str | None) -> DataFrame:
    """``user_id`` and ``steps`` of everyone reached by any number of follows, the start included.

    Every step goes on only from those met last and leaves out all met before,
    so circles end and each link is followed once. Steps are written as they are found.
    """
    spark = links.sparkSession
    start = spark.createDataFrame([] if user_id is None else [(user_id, 0)], "user_id string, steps int")
    reached = last = written(start, "reached")
    steps = 0
    while not last.isEmpty():
        steps += 1
        met = last.select("user_id").join(links, "user_id").select(F.col("follows").alias("user_id")).distinct()
        last = written(met.join(reached.select("user_id"), "user_id", "left_anti").withColumn("steps", F.lit(steps)), "reached")
        reached = reached.union(last)
    return reached


def crawl_reach(responses: DataFrame, links: DataFrame, user_id: str | None) -> DataFrame:
    """Everyone reached from ``user_id``, with how many of them follow each, and whether their playlists were ever asked for."""
    reached = written(reached_from(links, user_id), "reached")
    followers = links.join(reached.select("user_id"), "user_id").groupBy(F.col("follows").alias("user_id")).agg(F.count("*").alias("followers"))
    asked = responses.where("kind = 'user_playlists'").select(F.col("parent_id").alias("user_id"), F.lit(True).alias("asked")).distinct()
    return reached.join(followers, "user_id", "left").join(asked, "user_id", "left").select(
        "user_id", "steps", F.coalesce("followers", F.lit(0)).cast("long").alias("followers"), F.coalesce("asked", F.lit(False)).alias("crawled"))
