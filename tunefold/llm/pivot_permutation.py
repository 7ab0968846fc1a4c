"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points, in order. Vectors
that point the same way have mostly the same nearest ones, as long as the
reference points lie apart: within a group of near copies there is one at most,
however large the group. Each reference
point has a list of the vectors it is near to; two vectors that share enough
lists are compared by cosine, once, in the list of the first point they share.
The number of reference points grows with the root of the number of vectors, so
that lists stay short. Only vectors that all point nearly one way have few
reference points, and are compared with most others.
"""

from __future__ import annotations

from math import isqrt
from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import groups_of, in_blocks, written
from tunefold.operators.components import connected_components

MIN_COSINE = 0.93
NEAREST, SHARED = 8, 2
# Least and greatest number of reference points, and how many there are for the root of the number of vectors.
LEAST_PIVOTS, MOST_PIVOTS, _PIVOT_RATE = 256, 16384, 4
# Reference points are chosen among about so many vectors each and have cosines below this with each other.
_SAMPLE, _APART = 4, 0.8
_BLOCK = 1024
# Cosines with reference points that are held at once.
_CELLS = 1 << 22


def _usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array, dims: int) -> np.ndarray:
    rows = np.asarray(pc.list_flatten(column), np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _reference_points(vectors: DataFrame) -> np.ndarray:
    """Unit vectors of the most common length that lie apart, the same on every run."""
    place, places, n = F.shiftrightunsigned(F.xxhash64("embedding"), 1), (1 << 63) - 1, max(1, vectors.count())
    most = min(MOST_PIVOTS, max(LEAST_PIVOTS, _PIVOT_RATE * isqrt(n)))
    bound = min(places, places * _SAMPLE * most // n)
    sample = [r["embedding"] for r in sorted(vectors.where(place <= bound).select(place.alias("place"), "embedding").collect())]
    if not sample:
        return np.zeros((0, 0))
    dims = mode(map(len, sample))
    units = _units(pa.array([v for v in sample if len(v) == dims]), dims)
    free, chosen = np.ones(len(units), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= units @ units[chosen[-1]] < _APART
        free[chosen[-1]] = False
    return units[chosen]


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id``, ``n_near`` and ``joined`` from distinct ``vectors`` (``id``, ``label``, ``embedding``, ``copies``).

    ``n_near`` is the number of other vectors within reach, copies counted;
    the pairs ``id``, ``joined`` connect all that are linked. A vector comes up
    once per block that holds a link of it, with that block's share.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    pivots = _reference_points(vectors)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], f"id {kind}, n_near long, joined {kind}")
    dims, nearest = pivots.shape[1], min(NEAREST, len(pivots))
    shared_least = min(SHARED, nearest)

    def describe(batches):
        rows = _CELLS // len(pivots)
        for whole in batches:
            for batch in (whole.slice(start, rows) for start in range(0, whole.num_rows, rows)):
                away = -(_units(batch.column("embedding"), dims) @ pivots.T)
                some = np.argpartition(away, nearest - 1, axis=1)[:, :nearest]
                order = np.take_along_axis(some, np.argsort(np.take_along_axis(away, some, 1), axis=1), 1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, order.size + 1, nearest, dtype=np.int32), pa.array(order.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "nearest"])

    def compare(batches):
        for group in groups_of(batches, ["label", "pivot", "i", "j"]):
            units, pivot = _units(group.column("embedding"), dims), group.column("pivot")[0].as_py()
            linked = units @ units.T >= min_cosine
            if group.column("i")[0] != group.column("j")[0]:
                part = group.column("part").to_numpy()
                linked &= part[:, None] != part
            np.fill_diagonal(linked, False)
            at = np.flatnonzero(linked.any(1))
            if not len(at):
                continue
            group, linked = group.take(at), linked[np.ix_(at, at)]
            points, places = np.unique(np.array(group.column("nearest").to_pylist()), return_inverse=True)
            near = np.zeros((len(at), len(points)), np.float32)
            np.put_along_axis(near, places.reshape(len(at), -1), 1, 1)
            before = near[:, points < pivot]
            linked &= (near @ near.T >= shared_least) & (before @ before.T == 0)
            label, size = np.arange(len(at)), len(at)
            while True:  # everything linked in this block takes the lowest row number
                lower = np.minimum(label, np.where(linked, label, size).min(1))
                if (lower == label).all():
                    break
                label = lower
            found, ids = np.flatnonzero(linked.any(1)), group.column("id").combine_chunks()
            weights = linked[found] @ group.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), pa.array(weights), ids.take(pa.array(label[found]))], ["id", "n_near", "joined"])

    described = written(
        vectors.where(F.size("embedding") == dims).select("id", "label", "embedding", "copies")
        .mapInArrow(describe, f"id {kind}, label {vectors.schema['label'].dataType.simpleString()}, embedding {vectors.schema['embedding'].dataType.simpleString()}, copies long, nearest array<int>"), "permutations")
    listed = described.withColumn("pivot", F.explode("nearest"))
    blocks = in_blocks(listed, ["label", "pivot"], "id", _BLOCK)
    return blocks.repartition("label", "pivot", "i", "j").sortWithinPartitions("label", "pivot", "i", "j").mapInArrow(
        compare, f"id {kind}, n_near long, joined {kind}")


def linked_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings``.

    Vectors of equal label are linked from the given cosine on. Those without
    a label, that are null or zero, or hold null or non-finite components link
    with nothing; those of another length than most link only with equal ones.
    Equal vectors are compared with others once for all. ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks the row that has it.
    """
    rows = embeddings.select("vec_id", F.when(_usable(F.col("embedding")), F.col("label")).alias("label"), "embedding")
    usable = rows.where("label is not null")
    distinct = written(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    near = written(near_vectors(distinct, min_cosine), "near-vectors")
    links = near.groupBy("id").agg(F.sum("n_near").alias("n_near"))
    groups = connected_components(near.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    found = written(
        distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                (F.coalesce("n_near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector-groups")
    joined = rows.join(found, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
