"""Mine phrases whose words belong together, with weighted acyclic automata.

A phrase occurs as often as some window of up to five words begins with it, so
the counts of all phrases are the weights of the states of a prefix automaton
over the windows. Every shard of texts sorts its windows and sums equal ones.
Spark brings the shards together by ranges of the order, and a task builds the
automaton of its range incrementally: only the path of the last window is open;
a state's weight is final once a window leaves it, and rare states are dropped
at once. Words and neighbours are counted first, then triples of frequent
neighbours in hashed slots. A window ends where its last three words fall into a
slot that is too rare, so few windows are made that no frequent phrase begins.
The parts of a phrase are then looked up among the kept states.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunefold.llm.common import filter_of, in_filter, slices, written

MOST_WORDS, MIN_COUNT, TOP = 5, 100, 2000
NO_LANGUAGE = "und"
_ENDS = b".,;:!?\n\v\f\r"
_TO_POINT = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_ROWS, _BYTES = 10_000, 4 << 20
# Rows that a task hands to Spark at once.
_OUT = 1 << 15
# Slots in which triples are counted, as a power of two, and how many a row of counts holds.
_SLOT_BITS, _SLOT_ROW = 24, 15
# Windows that a task holds to sum equal ones before it hands them on.
_HELD = 1 << 19


def split_words(text: str) -> list[bytes]:
    """Words in order, with a point for every end of a piece; only A to Z are lower-cased."""
    return text.encode().lower().translate(_TO_POINT).replace(b".", b" . ").split()


def _shards(batches):
    """``(lang, labels, words, codes)`` per language of a slice: ``labels[codes]`` are the words in order, 0 ends a piece.

    A label is a hash of language and word, so that languages never mix.
    """
    for part in slices(batches, "text", _ROWS, _BYTES):
        words: dict[str, list[bytes]] = defaultdict(list)
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            if text:
                words[NO_LANGUAGE if lang is None else lang] += split_words(text)
                words[NO_LANGUAGE if lang is None else lang].append(b".")
        for lang, many in words.items():
            coded = pa.array(many, pa.large_binary()).dictionary_encode()
            known, seed = coded.dictionary.to_pylist(), xxh3_64_intdigest(lang.encode())
            labels = np.fromiter((0 if w == b"." else xxh3_64_intdigest(w, seed) or 1 for w in known), np.uint64, len(known))
            yield lang, labels, known, coded.indices.to_numpy()


def _cut(columns: list[pa.Array], names: list[str]):
    """The columns as batches of bounded size."""
    batch = pa.RecordBatch.from_arrays(columns, names)
    return (batch.slice(start, _OUT) for start in range(0, batch.num_rows, _OUT))


def _neighbour_keys(labels: np.ndarray) -> np.ndarray:
    """A hash for every two words that follow each other, 0 where a piece ends between them."""
    first, second = labels[:-1], labels[1:]
    return np.where((first != 0) & (second != 0), first ^ second >> np.uint64(29) ^ second << np.uint64(35), np.uint64(0))


# The same hash of the columns `key` and `next`.
NEIGHBOUR_KEY = "key ^ shiftrightunsigned(next, 29) ^ shiftleft(next, 35)"


def _counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n``: of words (``lang``, ``word``, and their label as ``key``), of neighbours (labels ``key`` and ``next``), and of all words of a ``lang``."""

    def count(batches):
        for lang, labels, known, codes in _shards(batches):
            times, real = np.bincount(codes, minlength=len(known)), np.flatnonzero(labels)
            follow = (labels[codes[:-1]] != 0) & (labels[codes[1:]] != 0)
            both, pairs = np.unique(codes[:-1][follow].astype(np.int64) * len(known) + codes[1:][follow], return_counts=True)
            first, second = np.divmod(both, len(known))
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(real) + 1)
            words = pa.array([*(known[i] for i in real), None], pa.binary()).cast(pa.string())
            nothing, alone = pa.nulls(len(both), pa.string()), np.zeros(len(real) + 1, np.uint64)
            yield from _cut(
                [pa.concat_arrays([langs, nothing]), pa.concat_arrays([words, nothing]),
                 pa.array(np.concatenate([labels[real], alone[:1], labels[first]]).view(np.int64)), pa.array(np.concatenate([alone, labels[second]]).view(np.int64)),
                 pa.array(np.concatenate([times[real], [times[real].sum()], pairs]))], ["lang", "word", "key", "next", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, word string, key long, next long, n long")
    return found.groupBy("key", "next", "lang", "word").agg(F.sum("n").alias("n"))


def _triple_keys(labels: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """A hash for the three words from every place on, 0 where two of them are no frequent ``neighbours``."""
    keys = _neighbour_keys(labels)
    joined = (keys != 0) & in_filter(neighbours, keys)
    triple = (keys[:-1] ^ labels[2:] >> np.uint64(47) ^ labels[2:] << np.uint64(17)) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(joined[:-1] & joined[1:], triple | np.uint64(1), np.uint64(0))


def _triples(batches, neighbours: np.ndarray):
    """The labels of each language's places in a slice, and their triple keys."""
    for _, labels, _, codes in _shards(batches):
        places = labels[codes]
        yield places, _triple_keys(places, neighbours)


def _frequent_triples(docs: DataFrame, neighbours: Broadcast, least: int) -> np.ndarray:
    """A packed bit per slot: whether the triples that fall into it occur ``least`` times or more together.

    A task counts in one byte per slot and stops at the most that matters, so
    what it hands on does not grow with its texts.
    """
    enough = min(least, 255)

    def count(batches):
        slots = np.zeros(1 << _SLOT_BITS, np.uint8)
        for _, keys in _triples(batches, neighbours.value):
            found, times = np.unique(keys[keys != 0] >> np.uint64(64 - _SLOT_BITS), return_counts=True)
            slots[found] = np.minimum(slots[found] + times, enough)
        for row, counts in enumerate(slots.reshape(-1, 1 << _SLOT_ROW)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "counts": [counts.tobytes()]})

    def add(batches):
        sums = defaultdict(lambda: np.zeros(1 << _SLOT_ROW, np.int64))
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts").to_pylist()):
                sums[row] += np.frombuffer(counts, np.uint8)
        for row, total in sums.items():
            yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "bits": [np.packbits(total >= enough, bitorder="little").tobytes()]})

    counts = docs.select("lang", "text").mapInArrow(count, "row int, counts binary")
    frequent = np.zeros((1 << _SLOT_BITS - _SLOT_ROW, 1 << _SLOT_ROW - 3), np.uint8)
    for row in counts.repartition("row").mapInArrow(add, "row int, bits binary").toLocalIterator():
        frequent[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.ravel()


def windows_at(places: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Windows of three words or more, as rows of labels filled up with 0.

    ``frequent`` tells for every place whether the three words from there on may
    be a frequent phrase.
    """
    begins = np.flatnonzero(frequent)
    places, frequent = np.append(places, np.zeros(MOST_WORDS, np.uint64)), np.append(frequent, np.zeros(MOST_WORDS, bool))
    columns, goes_on = [places[begins + ahead] for ahead in range(3)], np.ones(len(begins), bool)
    for ahead in range(3, MOST_WORDS):
        goes_on = goes_on & frequent[begins + ahead - 2]
        columns.append(np.where(goes_on, places[begins + ahead], np.uint64(0)))
    return np.stack(columns, 1)


def summed(rows: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and the sum of ``times`` of each."""
    if not len(rows):
        return rows, times
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
    return rows[new], np.add.reduceat(times[order], new)


def _packed(rows: np.ndarray) -> pa.Array:
    """Rows of labels as binary values that sort like them."""
    data = np.ascontiguousarray(rows.astype(">u8"))
    ends = np.arange(0, data.nbytes + 1, 8 * rows.shape[1], dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def phrase_windows(docs: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``window`` and ``n`` of windows that a frequent phrase may begin, summed over the texts of a task as far as it can hold them.

    ``pairs`` are the neighbours (labels ``key`` and ``next``) that occur at least ``least`` times.
    """
    context = docs.sparkSession.sparkContext
    neighbours = context.broadcast(filter_of(pairs.select(F.expr(NEIGHBOUR_KEY).alias("key"))))
    slots = context.broadcast(_frequent_triples(docs, neighbours, least))

    def cut(batches):
        rows, times = np.zeros((0, MOST_WORDS), np.uint64), np.zeros(0, np.int64)
        for places, keys in _triples(batches, neighbours.value):
            more = windows_at(places, (keys != 0) & in_filter(slots.value, keys))
            rows, times = summed(np.concatenate([rows, more]), np.append(times, np.ones(len(more), np.int64)))
            if len(rows) > _HELD:
                yield from _cut([_packed(rows), pa.array(times)], ["window", "n"])
                rows, times = rows[:0], times[:0]
        yield from _cut([_packed(rows), pa.array(times)], ["window", "n"])

    return docs.select("lang", "text").mapInArrow(cut, "window binary, n long")


def close_states(rows: np.ndarray, times: np.ndarray, least: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Phrases of three words or more that sorted windows begin with, and their weights, one array each per length.

    States on the paths of the first and the last window may have more windows
    in what comes before or after, so they are kept with any weight.
    """
    phrases, weights = [], []
    differs = np.zeros(len(rows), bool)
    differs[0] = True
    differs[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    for size in range(3, MOST_WORDS + 1):
        differs[1:] |= rows[1:, size - 1] != rows[:-1, size - 1]
        begins = np.flatnonzero(differs)
        weight = np.add.reduceat(times, begins)
        kept = weight >= least
        kept[[0, -1]] = True
        kept &= rows[begins, size - 1] != 0
        phrases.append(rows[begins[kept], :size])
        weights.append(weight[kept])
    return phrases, weights


def _frequent_phrases(windows: DataFrame, least: int) -> DataFrame:
    """``phrase`` (its labels) and ``n`` of all phrases of three words or more that occur at least ``least`` times."""

    def build(batches):
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("window").to_pylist()), ">u8").astype(np.uint64).reshape(-1, MOST_WORDS)
                phrases, weights = close_states(rows, batch.column("n").to_numpy(), least)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([_packed(p) for p in phrases]), pa.array(np.concatenate(weights))], ["phrase", "n"])

    states = windows.repartitionByRange("window").sortWithinPartitions("window").mapInArrow(build, "phrase binary, n long")
    return states.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase`` with its ``lang`` and ``text``."""
    places = F.sequence(F.lit(0), (F.length("phrase") / 8 - 1).cast("int"))
    one = phrases.select("phrase", F.posexplode(F.transform(places, lambda i: F.substr("phrase", i * 8 + 1, F.lit(8)))).alias("place", "label"))
    return one.join(words, "label").groupBy("phrase").agg(
        F.min("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text"))


def _label(column: str) -> Column:
    """A label as it stands in a phrase."""
    return F.unhex(F.lpad(F.hex(column), 16, "0"))


# Thousandths of how much more often `a` is than the chance that its parts meet among `total` words; exact beyond 64 bits.
SCORE = "(1000 * cast(a as decimal(20, 0)) * cast(total as decimal(20, 0))) div (cast(l as decimal(20, 0)) * cast(r as decimal(20, 0)))"


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language whose words attract each other most.

    Columns are ``lang`` (``und`` for null), ``rank``, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of the two parts it falls into most
    easily, the language's number of words ``n``, and ``score``, how many
    thousandths as often the phrase occurs as it would by chance. Phrases that
    only occur within one longer phrase are left out. Null texts have no words.
    """
    counts = written(_counts(docs).where((F.col("n") >= least) | (F.col("key") == 0)), "frequent")
    words = counts.where("word is not null").select(_label("key").alias("label"), "lang", "word", "n")
    totals = counts.where("key = 0").select("lang", F.col("n").alias("total"))
    pairs = counts.where("next != 0")
    windows = written(phrase_windows(docs, pairs, least), "windows")
    phrases = written(pairs.select(F.concat(_label("key"), _label("next")).alias("phrase"), "n").union(_frequent_phrases(windows, least)), "phrases")

    within = phrases.where(F.length("phrase") > 16).select(
        F.explode(F.array(F.substr("phrase", F.lit(9)), F.substr("phrase", F.lit(1), (F.length("phrase") - 8)))).alias("phrase"), "n").distinct()
    alone = phrases.join(within, ["phrase", "n"], "left_anti")

    weights = phrases.union(words.select("label", "n"))
    cut = F.sequence(F.lit(1), (F.length("phrase") / 8 - 1).cast("int"))
    parts = alone.select("phrase", F.col("n").alias("a"), F.explode(cut).alias("k")).select(
        "phrase", "a", "k", F.substr("phrase", F.lit(1), F.col("k") * 8).alias("left"), F.substr("phrase", F.col("k") * 8 + 1).alias("right"))
    named = _spelled(alone.select("phrase"), words.drop("n")).join(totals, "lang")
    scored = parts.join(weights.toDF("left", "l"), "left").join(weights.toDF("right", "r"), "right").join(named, "phrase").withColumn("score", F.expr(SCORE))
    weakest = scored.groupBy("phrase").agg(F.min(F.struct("score", "k", "lang", "text", "a", "l", "r", "total")).alias("cut")).select("cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", F.col("total").alias("n"), "score")
