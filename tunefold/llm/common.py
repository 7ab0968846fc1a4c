"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.session import written

# White space that separates words: the ASCII space and U+0009 to U+000D, as bytes.split() has it.
SPACES = b" \t\n\v\f\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learning_rows(labelled: DataFrame, label: str, limit: int) -> DataFrame:
    """At most about ``limit`` rows of every label, picked by a hash of doc_id.

    Only one counted row per distinct label reaches the driver.
    """
    counts = labelled.groupBy(label).count().collect()
    spread = 1 << 20
    share = {r[label]: min(spread, -(-limit * spread // r["count"])) for r in counts}
    if not share:
        return labelled
    bound = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    return labelled.where(F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(spread)) < bound[F.col(label)])


def slices(batches: Iterator[pa.RecordBatch], column: str, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` rows and about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


# Bits of a filter per key, and its least and greatest size in powers of two: 2 MB to 128 MB.
_FILTER_RATE, _FILTER_LEAST, _FILTER_MOST, _FILTER_ROW = 1024, 24, 30, 15


def filter_of(keys: DataFrame) -> np.ndarray:
    """A packed bit per slot of the 64-bit ``key`` values: Spark sets the bits, the driver gets them.

    Its size follows the number of keys up to a fixed most. A full filter lets
    more through, so whatever passes has to be looked at again.
    """
    bits = min(_FILTER_MOST, max(_FILTER_LEAST, (_FILTER_RATE * keys.count()).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits)
    rows = keys.groupBy(F.shiftright(slot, _FILTER_ROW).alias("row")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << _FILTER_ROW) - 1))).alias("bits"))
    found = np.zeros((1 << bits - _FILTER_ROW, 1 << _FILTER_ROW - 3), np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the slots of the ``keys`` are set."""
    slots = (keys.view(np.uint64) >> np.uint64(64 - (len(bits) * 8 - 1).bit_length())).astype(np.int64)
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [t or "" for t in batch.column(column).to_pylist()]


def in_blocks(members: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Deal each group of two or more ``members`` with equal ``keys`` out to blocks of bounded size.

    A group is cut into parts of about ``size`` rows by a hash of ``member``.
    Every two parts, and each part with itself, form a block, numbered ``i``,
    ``j`` in columns added to the rows; ``part`` tells the row's own part. So
    all pairs of a group meet, but no task holds more than two parts at once.
    """
    sizes = written(members.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(size)).alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n"), "groups")
    dealt = members.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), member), F.col("parts")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    return other.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("parts", "other")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys`` of a sorted partition, one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for at in range(batch.num_rows + 1):
            if at == batch.num_rows or (values[at] != last):
                if at > start:
                    held.append(batch.slice(start, at - start))
                if at < batch.num_rows:
                    if held:
                        yield pa.Table.from_batches(held)
                    held, last, start = [], values[at], at
    if held:
        yield pa.Table.from_batches(held)
