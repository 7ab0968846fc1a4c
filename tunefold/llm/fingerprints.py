"""Near-duplicate documents by SimHash, found with pivot distance tables.

Each text gets a 64-bit fingerprint; near copies differ in few bits. Every
distinct fingerprint is described by its Hamming distances to reference
fingerprints. The bits are cut into six parts, each reference covers one part,
six references share a part, and distances are taken within it. Two
fingerprints that differ in at most two bits agree in four parts at least, so
they have the same distances there: these form the key under which they meet.
Four parts tell so much that unrelated fingerprints hardly ever meet, however
many there are. Pairs whose distances to any reference differ by more than two
are discarded, and the rest are compared bit by bit.
"""

from __future__ import annotations

from itertools import chain, combinations, pairwise, repeat
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tunefold.llm.common import slices, texts, written
from tunefold.operators.components import connected_components

SHINGLE, SEED, MAX_BITS = 3, 42, 2
# Where the parts begin and end, and how many references each has.
_BOUNDS, _PIVOTS = (0, 11, 22, 33, 44, 54, 64), 6
# Only a large group of near copies fills a key with more fingerprints than this. It is resolved without comparing pairs.
_CROWD = 64
_ROWS, _BYTES = 256, 1 << 20


def fingerprint(text: str, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """Signed 64-bit SimHash of a text's lower-cased (A to Z) word shingles, repeats included.

    A text of fewer words than a shingle counts as one shingle, one without words has 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    digests = np.frombuffer(b"".join(map(xxh64_digest, runs, repeat(seed))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[start : start + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs)).view(">i8")[0])


def document_fingerprints(docs: DataFrame, shingle: int = SHINGLE, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``bits`` of every row's whole text."""

    def sign(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            bits = pa.array([fingerprint(t, shingle, seed) for t in texts(part)], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), bits], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, bits long")


def _parts() -> list[tuple[int, list[int]]]:
    """The mask and the reference bit patterns of each part."""
    random = Random(SEED)
    return [
        (((1 << end - start) - 1) << start, [random.getrandbits(end - start) << start for _ in range(_PIVOTS)])
        for start, end in pairwise(_BOUNDS)
    ]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _distances(bits: Column) -> list[list[Column]]:
    """Hamming distances to the references of each part, within that part."""
    return [
        [F.bit_count(bits.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(_signed(mask)))) for p in pivots]
        for mask, pivots in _parts()
    ]


def _keys(bits: Column) -> Column:
    """For each choice of all parts but ``MAX_BITS``, a hash of their distances and of which parts they are."""
    chosen = combinations(_distances(bits), len(_BOUNDS) - 1 - MAX_BITS)
    return F.array(*[F.xxhash64(F.lit(n), *chain(*parts)) for n, parts in enumerate(chosen)])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``doc_id`` of fingerprints that differ in at most two bits.

    ``prints`` holds every distinct fingerprint once. The links connect all
    such fingerprints, but do not list every pair of a crowded key: there each
    fingerprint visits the 65 patterns within one bit of it. Two meet at such a
    pattern exactly if they differ in at most two bits, and no more than 65 can
    meet, so linking each to the first suffices.
    """
    keyed = written(prints.select("doc_id", "bits", F.explode(_keys(F.col("bits"))).alias("key")), "pivot-keys")
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    meeting = written(keyed.join(shared, "key"), "meeting")

    one, two = F.col("one"), F.col("two")
    table = zip(*(sum(_distances(x["bits"]), []) for x in (one, two)))
    pairs = (
        meeting.where(F.col("n") <= _CROWD).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("doc_id", "bits"))).alias("met"))
        .select("met", F.explode("met").alias("one")).select("one", F.explode("met").alias("two"))
        .where(one["doc_id"] < two["doc_id"])
        .where(F.greatest(*[F.abs(a - b) for a, b in table]) <= MAX_BITS)
        .where(F.bit_count(one["bits"].bitwiseXOR(two["bits"])) <= MAX_BITS)
        .select(one["doc_id"].alias("a"), two["doc_id"].alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    visits = meeting.where(F.col("n") > _CROWD).select("doc_id", "bits").distinct().select(
        "doc_id", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("pattern"))
    crowded = visits.groupBy("pattern").agg(F.collect_list("doc_id").alias("met")).where(F.size("met") > 1).select(
        F.array_min("met").alias("a"), F.explode("met").alias("b"))
    return pairs.union(crowded)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents belong together if a chain of fingerprints, each at most two bits
    from the next, leads from one to the other; ``component_id`` is the
    smallest ``doc_id`` among them. Null, empty and blank texts share
    fingerprint 0. Rows that repeat a ``doc_id`` are one document.
    """
    signed = written(document_fingerprints(docs), "fingerprints")
    prints = written(signed.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(prints))
    found = written(
        prints.join(groups, F.col("doc_id") == F.col("node"), "left").select("bits", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    return signed.join(found, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose document comes first in its near-duplicate group.

    Rows without a ``doc_id`` cannot be told apart or be first, so all of them stay.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
