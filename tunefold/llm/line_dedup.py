"""Remove lines that occurred before, exactly or within a few edits.

Equal lines of any length are found by their hash. Long lines are also compared
with similar ones: two lines within ``EDITS`` edits of each other agree in at
least one of ``EDITS + 1`` segments. Every long line is indexed by its segments,
under its length and the segment's number, and looks up those of its own
substrings that could be such a segment of a line as long or a little shorter.
Lines that meet are compared by edit distance. A line goes if an equal or
similar one stands before it, by document and line number; one that is only
similar to a later line stays.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from tunefold.llm.common import filter_of, groups_of, in_blocks, in_filter, slices, texts, written

EDITS = 2
# Shorter lines are only compared for equality: a few edits make them another line.
MIN_CHARS = 40
_BLOCK = 512
_ROWS, _BYTES = 256, 1 << 20
# Segments are hashed for about so many characters at a time.
_RUN = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def within(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether the edit distance is at most ``edits``, by a bit-parallel band around the diagonal.

    Bits stand for rows ``column - edits`` to ``column + edits`` of the
    distance table and say where it grows or falls from one row to the next.
    """
    start = _common(a, b)
    a, b = a[start:], b[start:]
    end = _common(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    ahead = len(a) - len(b)
    if abs(ahead) > edits:
        return False
    places: dict[str, int] = {}
    for i, character in enumerate(a[: len(b) + edits]):
        places[character] = places.get(character, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    up, down = band ^ ((1 << edits + 1) - 1), 0
    distance = max(ahead, 0)
    for column, character in enumerate(b):
        up, down = up >> 1 | 1 << 2 * edits, down >> 1
        same = places.get(character, 0) >> column & band
        level = ((same & up) + up ^ up | same | down) & band  # no more than the cell before on the diagonal
        right_up, right_down = (down | ~(level | up)) & band, up & level
        right_up = (right_up << 1 | 1) & band
        up, down = (right_down << 1 | ~(level | right_up)) & band, right_up & level
        distance += ~level >> edits + ahead & 1
        if distance > edits:
            return False
    return distance <= edits


def _common(a: str, b: str) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


def _long_lines(text: str) -> list[tuple[int, str]]:
    return [(n, line) for n, line in enumerate(text.split("\n")) if len(line) >= MIN_CHARS]


def _countable_lines(text: str) -> list[tuple[int, str]]:
    """All lines that can be repeats of others: the long ones and those that are not blank."""
    return [(n, line) for n, line in enumerate(text.split("\n")) if len(line) >= MIN_CHARS or line.strip()]


def _line_ids(lines: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(xxh3_64_digest(line.encode()) for line in lines), np.int64)


def segment_keys(lines: list[str], edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """A row per line of 64-bit keys it meets others under, and which columns are its own segments.

    For a line as long as this one or up to ``edits`` shorter, segment ``i``
    can only recur at a few starts: it moves by no more than the edits before
    it allow, nor by more than those after it can make up for.
    """
    runs = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines))) // _RUN
    cuts = [0, *np.flatnonzero(np.diff(runs)) + 1, len(lines)]
    keys, own = zip(*(_keys_of_run(lines[start:end], edits) for start, end in pairwise(cuts)))
    return np.concatenate(keys), own[0]


def _keys_of_run(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    room = 1 << max(17, len(codes).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * _powers(_BASE, room)[: len(codes)])])
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(lengths) - lengths
    keys, own = [], []
    for shorter in range(edits + 1):
        size, extra = np.divmod(lengths - shorter, edits + 1)
        for i in range(edits + 1):
            place = size * i + np.maximum(0, extra - (edits + 1 - i))
            length = size + (i >= edits + 1 - extra)
            for move in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                at = begins + place + move
                part = (sums[at + length] - sums[at]) * _powers(_INVERSE, room)[at]
                key = (part ^ part >> np.uint64(29)) * np.uint64(_BASE) + ((lengths - shorter) * (edits + 1) + i).astype(np.uint64)
                keys.append((key ^ key >> np.uint64(32)) * np.uint64(_BASE))
                own.append(shorter == 0 and move == 0)
    return np.stack(keys, 1).view(np.int64), np.array(own)


def _segments(docs: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``own`` of all long lines; a line repeated within a slice of documents counts once."""

    def emit(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            lines = list({line for text in texts(part) for _, line in _long_lines(text)})
            if lines:
                keys, own = segment_keys(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(_line_ids(lines), len(own))), pa.array(np.tile(own, len(lines)))], ["key", "line", "own"])

    return docs.select("text").mapInArrow(emit, "key long, line long, own boolean")


def _names(lines: list[str]) -> pa.Array:
    """128-bit hashes that stand for the lines: no two lines of any corpus share one."""
    return pa.array([xxh3_128_digest(line.encode()) for line in lines], pa.binary())


def lines_like_earlier_ones(docs: DataFrame) -> DataFrame:
    """``line``, the hash of every long line that differs from one first seen before it by at most ``EDITS`` edits."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    met = _segments(docs).groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.max("own").alias("own"))
    bits = docs.sparkSession.sparkContext.broadcast(filter_of(written(met.where("own and a != b").select("key"), "segments")))

    def members(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            first: dict[str, tuple] = {}
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts(part)):
                for n, line in _long_lines(text):
                    at = doc_id is not None, doc_id, n
                    first[line] = min(first.get(line, at), at)
            if not first:
                continue
            lines = list(first)
            rows, columns = np.nonzero(in_filter(bits.value, keys := segment_keys(lines)[0]))
            found = pa.RecordBatch.from_arrays(
                [_names(lines), pa.array([at[1] for at in first.values()], part.column("doc_id").type), pa.array([at[2] for at in first.values()], pa.int32()), pa.array(lines)],
                ["line", "doc_id", "n", "text"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(keys[rows, columns]), *found.columns], ["key", *found.schema.names])

    def compare(batches):
        for group in groups_of(batches, ["key", "i", "j"]):
            late = _like_earlier_ones(group.column("text").to_pylist(), group.column("part").to_numpy(), group.column("i")[0] != group.column("j")[0])
            if late:
                yield pa.RecordBatch.from_arrays([group.column("line").combine_chunks().take(pa.array(late))], ["line"])

    found = docs.select("doc_id", "text").mapInArrow(members, f"key long, line binary, doc_id {kind}, n int, text string")
    once = found.groupBy("key", "line").agg(F.min(F.struct("doc_id", "n")).alias("at"), F.first("text").alias("text"))
    blocks = in_blocks(written(once, "members"), ["key"], "line", _BLOCK)
    return blocks.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "at").drop("at").mapInArrow(compare, "line binary").distinct()


def _letters(lines: list[str]) -> np.ndarray:
    """How often characters of 32 classes occur in each line."""
    return np.stack([np.bincount(np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) & 31, minlength=32) for t in lines]).astype(np.int16)


def _like_earlier_ones(lines: list[str], parts: np.ndarray, across: bool) -> list[int]:
    """Which lines of a block in order are similar to one before them, in a block of two parts to one of the other part."""
    counts, late = _letters(lines), []
    for n in range(1, len(lines)):
        near = np.abs(counts[:n] - counts[n]).sum(1) <= 2 * EDITS  # an edit changes two counts at most
        if across:
            near &= parts[:n] != parts[n]
        if any(within(lines[m], lines[n]) for m in np.flatnonzero(near)):
            late.append(n)
    return late


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``, the numbers (from 0) of its lines that an earlier line of the corpus makes superfluous."""

    def number(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            found = [(row, n, line) for row, text in enumerate(texts(part)) for n, line in _countable_lines(text)]
            if found:
                rows, numbers, lines = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(numbers, pa.int32()), _names(lines)], ["doc_id", "n", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = written(docs.select("doc_id", "text").mapInArrow(number, f"doc_id {kind}, n int, line binary"), "lines")
    late = written(lines_like_earlier_ones(docs), "late-lines").withColumn("late", F.lit(True))
    at = F.struct("doc_id", "n")
    seen = lines.groupBy("line").agg(F.min(at).alias("first"), F.count("*").alias("times")).join(late, "line", "left").where("times > 1 or late")
    repeats = lines.join(written(seen.select("line", "first", "late"), "repeated-lines"), "line").where(F.col("late").isNotNull() | (at != F.col("first")))
    return repeats.groupBy("doc_id").agg(F.collect_set("n").alias("repeats"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, repeated lines cut from ``text``, and ``n_lines`` and ``n_removed`` added.

    Lines of under 40 characters go only if an earlier line is equal, and stay
    if they are blank. Null texts stay null with no lines; a
    text of nothing but repeats becomes empty. Rows that repeat a ``doc_id``
    are one document. Existing columns of the two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    repeats = repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("repeats").alias("_repeats"))
    split = docs.select(*names).join(repeats, F.col("doc_id") == F.col("_doc"), "left").withColumn("_lines", F.when(F.col("_repeats").isNotNull(), F.split("text", "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_repeats"))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda n: F.col("_lines")[n]), "\n"))
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return split.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in names],
        lines.cast("long").alias("n_lines"), F.coalesce(F.size("_repeats"), F.lit(0)).cast("long").alias("n_removed"))
