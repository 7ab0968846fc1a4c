"""Mix sources to target weights by Pareto order sampling.

Each source is given a number of words to supply. If that is more than it
holds, every document is first taken whole as often as that fits. The rest is
a sample of fixed size in which a document's chance grows with its number of
words: documents are ranked by the odds of a random number divided by the odds
of their inclusion, and taken in that order until the words are reached. One
whose chance would exceed 1 is certain and comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.common import written

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# The order is cut after so many ranges of 1024 * 1024, then document by document among the next few.
_RANGES, _LAST = 1024, 200


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``typical`` (mean size of a word's document) and ``target`` from ``source`` and ``size``.

    The sources in order, null last, get the weights in turn and share the
    total size by them, but none more than ``most`` times its own size; what is
    cut off goes to the others by weight. Works on one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    squares = F.sum(F.col("size").cast("double") * F.col("size"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.try_divide(squares, F.sum("size")).alias("typical")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1))
    # Sources reach their limit in the order of limit over weight. Were all before a source at theirs, the
    # others would get `level` per weight; the highest of these levels is the one at which all adds up.
    limit, everything = F.col("source_size") * F.lit(float(most)), Window.partitionBy()
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return totals.withColumn("level", left / heavy).select(
        "source", "source_size", "typical", F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target"))


def inclusion(size: Column, share: Column, typical: Column) -> Column:
    """A document's chance to be in the sample: ``share`` at the ``typical`` size, in proportion to the size, 1 at most.

    With the mean size of a word's document as typical size, the sample is expected to have the missing words.
    """
    return F.least(F.lit(1.0), F.try_divide(share * size, typical))


def _place(doc_id: Column, size: Column, seed: int) -> Column:
    """The place in Pareto order, 0 to under 1, in units of 2**-20; needs the source's ``share`` and ``typical`` size."""
    share = inclusion(size, F.col("share"), F.col("typical"))
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11).cast("double") + 0.5) / F.lit(2.0**53)
    ratio = F.try_divide(random / (1 - random) * (1 - share), share)
    return F.floor(ratio / (1 + ratio) * (_RANGES * _RANGES))


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """One row per source of how its documents are taken, from ``doc_id``, ``source`` and ``size``.

    Every document is taken ``copies`` times; one more time if its place in
    Pareto order lies before ``cut`` or it is listed in ``extra``: the next
    documents in order that still fit, and one more if that ends nearer the target.
    """
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("long")
    sources = written(
        targets.withColumn("copies", whole)
        .withColumn("missing", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("share", F.try_divide("missing", "source_size")), "sources")
    ranked = _join_source(sizes.where("size > 0"), sources.where("missing > 0").select("source", "missing", "share", "typical")).select(
        "doc_id", "source", "size", "missing", _place(F.col("doc_id"), F.col("size"), seed).alias("place"))

    coarse_range = F.shiftright("place", 10)
    coarse = written(_running_out(ranked, coarse_range), "cut")
    inside = _join_source(ranked.drop("missing"), coarse).where(coarse_range == F.col("range"))
    fine = written(_running_out(inside, F.col("place")), "cut")

    after = _join_source(ranked.drop("missing"), fine).where(F.col("place") >= F.col("range"))
    order = Window.partitionBy("source").orderBy("place", "doc_id", "size")
    nearest = after.withColumn("n", F.row_number().over(order)).where(F.col("n") <= _LAST)
    kind = sizes.schema["doc_id"].dataType.simpleString()
    start = F.struct(F.col("missing").alias("left"), F.array().cast(f"array<{kind}>").alias("taken"))

    def fit(so_far: Column, doc: Column) -> Column:
        more = F.struct((so_far["left"] - doc["size"]).alias("left"), F.array_append(so_far["taken"], doc["doc_id"]).alias("taken"))
        return F.when(doc["size"] <= so_far["left"], more).otherwise(so_far)

    filled = nearest.groupBy("source").agg(
        F.first("missing").alias("missing"), F.first("range").alias("cut"), F.array_sort(F.collect_list(F.struct("n", "doc_id", "size"))).alias("next"),
    ).select("source", "cut", "next", F.aggregate("next", start, fit).alias("fitted"))
    left, taken = F.col("fitted.left"), F.col("fitted.taken")
    others = F.filter("next", lambda doc: ~F.array_contains(taken, doc["doc_id"]))
    nearest_end = F.array_min(F.transform(others, lambda doc: F.struct(F.abs(doc["size"] - left).alias("off"), doc["n"].alias("n"), doc["doc_id"].alias("doc_id"))))
    filled = filled.withColumn("end", nearest_end).select(
        "source", "cut", F.when(F.col("end.off") < left, F.array_append(taken, F.col("end.doc_id"))).otherwise(taken).alias("extra"))
    return written(_join_source(sources, filled, "left"), "mix")


def _join_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null included."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _running_out(rows: DataFrame, part: Column) -> DataFrame:
    """Per source the first ``range`` of places in which the missing words are reached, and those ``missing`` when it begins."""
    order = Window.partitionBy("source").orderBy("range")
    sums = rows.groupBy("source", part.alias("range")).agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    left = sums.withColumn("missing", F.col("missing") - F.sum("words").over(order) + F.col("words"))
    found = left.where("missing < words").groupBy("source").agg(F.min(F.struct("range", "missing")).alias("first"))
    return found.select("source", "first.range", "first.missing")


def _copies(doc_id: Column, size: Column, seed: int) -> Column:
    """How often a document is taken, from the columns of ``plan_mix``."""
    again = (size > 0) & ((_place(doc_id, size, seed) < F.col("cut")) | F.array_contains("extra", doc_id))
    return F.col("copies") + F.coalesce(again, F.lit(False)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mixed_sizes(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every row of ``docs``.

    Documents without words supply none. Rows with the same ``doc_id`` and
    source are taken alike. The same rows give the same mix on every run.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, source_targets(sizes), seed)
    taken = F.col("size") * _copies(F.col("doc_id"), F.col("size"), seed)
    return _join_source(sizes, plan).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it."""
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, source_targets(sizes), seed)
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"], docs["source"], word_count(docs["text"]).alias("size"))
    times = _join_source(row, plan).select("row", F.explode(F.array_repeat(F.lit(1), _copies(F.col("doc_id"), F.col("size"), seed).cast("int"))).alias("time"))
    return times.select("row.*")
