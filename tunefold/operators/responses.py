"""Landed API responses: current copies, paged and batched bodies, crawl health.

Responses may be landed twice, re-fetched many times (one very large playlist
was fetched over and over) and landed out of order.  Every step here is a
grouped aggregate with a map-side partial stage, never a sort of one key's
copies in one task, so a page with thousands of copies costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import json as J

PAGED_KINDS = ("user_playlists", "playlist_tracks", "album_tracks")
BATCH_KINDS = ("genre_seeds", "playlist", "albums", "artists")
BATCH_MEMBER = {"albums": "$.albums", "artists": "$.artists", "genre_seeds": "$.genres"}
# Items are stored by kind: each record type then reads its own, dealt evenly over the tasks.
ITEM_FOLDERS = ("kind",)
RESPONSE_COLUMNS = ("kind", "parent_id", "page_no", "status", "body", "fetched_at", "landed_at")


def latest_responses(responses: DataFrame) -> DataFrame:
    """One copy per (kind, parent_id, page_no): latest fetched_at, then landed_at, status, body.

    A NULL parent_id is a key value of its own (grouping keeps NULLs together).
    """
    pick = F.max(F.struct("fetched_at", "landed_at", "status", "body")).alias("c")
    return (responses.groupBy("kind", "parent_id", "page_no").agg(pick)
            .select("kind", "parent_id", "page_no", "c.status", "c.body", "c.fetched_at", "c.landed_at"))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed once per row.

    A plain column would be computed anew in every later condition that reads
    it: Spark moves conditions down to the source and copies the expression
    into them. It does not look through an array's elements.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_parsed_body(df: DataFrame) -> DataFrame:
    """Add ``v`` (parsed body) and ``good``: status 200, a JSON object, no top-level error key."""
    v = F.col("v")
    good = ((F.col("status") == 200) & v.isNotNull() & J.looks_like_object(F.col("body"))
            & J.get(v, "$.error").isNull())
    return computed_once(df, "v", J.parse(F.col("body"))).withColumn("good", F.coalesce(good, F.lit(False)))


def spread(latest: DataFrame) -> DataFrame:
    """Current responses hash-partitioned for parsing: pages by parent, batches by batch.

    Parsing and typing JSON costs CPU per row, not per byte, so a byte-sized
    partitioning would put a few megabytes of bodies (many thousands of
    pages) in one task.  An explicit partition count (the session's shuffle
    partitions) keeps the work spread over the cluster.  Pages of one parent
    share a partition, which the completeness window needs; batch responses
    carry no parent, so they are spread by batch number instead of landing
    in a single partition.
    """
    n = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pkey = F.when(F.col("kind").isin(*PAGED_KINDS), F.col("parent_id")).otherwise(
        F.concat_ws("#", F.col("parent_id"), F.col("page_no").cast("string")))
    return latest.withColumn("_pkey", pkey).repartition(n, "kind", "_pkey")


def parsed_pages(responses: DataFrame) -> DataFrame:
    """Paged responses with ``items``, whether they are ``good``, and whether one ``ends`` its parent's pages."""
    pages = with_parsed_body(responses.filter(F.col("kind").isin(*PAGED_KINDS)))
    items = F.try_variant_get(F.col("v"), "$.items", "array<variant>")
    nxt = J.get(F.col("v"), "$.next")
    return (computed_once(pages, "items", F.when(F.col("good"), items))
            .withColumn("good", F.col("good") & F.col("items").isNotNull())
            .withColumn("ends", F.col("good") & (nxt.isNull() | J.is_json_null(nxt))))


def parsed_batches(responses: DataFrame) -> DataFrame:
    """Good single-object and batch responses with their objects as ``items``."""
    good = with_parsed_body(responses.filter(F.col("kind").isin(*BATCH_KINDS))).filter("good")
    members: Column = F.lit(None).cast("array<variant>")
    for kind, path in BATCH_MEMBER.items():
        members = F.when(F.col("kind") == kind, F.try_variant_get(F.col("v"), path, "array<variant>")) \
            .otherwise(members)
    return good.withColumn("items", F.when(F.col("kind") == "playlist", F.array(F.col("v"))).otherwise(members))


def page_status(latest: DataFrame) -> DataFrame:
    """Paged responses with parse results and their parent's completeness.

    Columns: kind, parent_id, page_no, status, fetched_at, good, items, last_page,
    complete.  A page is good when the body is a good object with an ``items``
    array.  A parent's last page is its lowest good page whose ``next`` is null
    or absent; the parent is complete when pages 0..last are all present and
    good.  Both are window aggregates over the parent's pages: one shuffle by
    parent, after the copies have been collapsed by ``latest_responses``.
    """
    pages = parsed_pages(spread(latest))
    parent = Window.partitionBy("kind", "_pkey")  # the parent, for paged kinds
    pages = pages.withColumn("last_page", F.min(F.when(F.col("ends"), F.col("page_no"))).over(parent))
    in_range = F.col("good") & F.col("page_no").between(F.lit(0), F.col("last_page"))
    pages = pages.withColumn("n_good", F.count(F.when(in_range, 1)).over(parent))
    complete = F.coalesce(F.col("n_good") == F.col("last_page") + 1, F.lit(False))
    return pages.select("kind", "parent_id", "page_no", "status", "fetched_at", "good", "items", "last_page",
                        complete.alias("complete"))


def all_items(latest: DataFrame) -> DataFrame:
    """Every item of every good page or batch, flattened once.

    Columns: kind, parent_id, page_no, pos, item (VARIANT), fetched_at,
    incomplete.  Paged items of complete parents (pages 0..last) have
    ``incomplete`` false; items of good pages of incomplete parents have it
    true; pages after a complete parent's last page are ignored.  A playlist
    response is one item (the body); album, artist and genre-seed batches give
    one item per element of their member array.
    """
    pages = page_status(latest).filter(
        F.col("good") & (~F.col("complete") | (F.col("page_no") <= F.col("last_page"))))
    paged = pages.select("kind", "parent_id", "page_no", "fetched_at", (~F.col("complete")).alias("incomplete"),
                         F.posexplode("items").alias("pos", "item"))
    batched = parsed_batches(spread(latest)).select(
        "kind", "parent_id", "page_no", "fetched_at", F.lit(False).alias("incomplete"), F.posexplode("items").alias("pos", "item"))
    cols = ("kind", "parent_id", "page_no", F.col("pos").cast("int").alias("pos"), "item", "fetched_at",
            "incomplete")
    return paged.select(*cols).unionByName(batched.select(*cols))


def page_items(items: DataFrame) -> DataFrame:
    """Items of complete parents of the paged kinds."""
    return items.filter(F.col("kind").isin(*PAGED_KINDS) & ~F.col("incomplete"))


def batch_items(items: DataFrame) -> DataFrame:
    """Objects of good single-object and batch responses."""
    return items.filter(F.col("kind").isin(*BATCH_KINDS))


def as_text_items(items: DataFrame) -> DataFrame:
    """Public form of flattened items: the item as canonical JSON text (NULL for JSON null)."""
    return items.select("kind", "parent_id", "page_no", "pos", J.to_text(F.col("item")).alias("item"))


def failed_responses(latest: DataFrame) -> DataFrame:
    """Responses that are not good: (kind, parent_id, page_no, pos NULL, reason 'status N')."""
    parsed = with_parsed_body(spread(latest)).filter(~F.col("good"))
    return parsed.select("kind", "parent_id", "page_no", F.lit(None).cast("int").alias("pos"),
                         F.concat(F.lit("status "), F.col("status").cast("string")).alias("reason"))


def crawl_health(responses: DataFrame) -> DataFrame:
    """Per (kind, status): responses, distinct parents and repeated copies, over all rows."""
    per_page = (responses.groupBy("kind", "status", "parent_id", "page_no")
                .agg(F.count(F.lit(1)).alias("copies")))
    return per_page.groupBy("kind", "status").agg(
        F.sum("copies").cast("long").alias("responses"),
        F.count_distinct("parent_id").alias("parents"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
    )
