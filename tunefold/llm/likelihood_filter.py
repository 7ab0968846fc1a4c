"""Quality rules: how much more a text looks like trusted text than like the corpus.

Words and word pairs are hashed into a fixed number of buckets. The trusted
texts and the whole corpus each give a multinomial over the buckets, and a
text's score is its mean log-likelihood ratio per n-gram. Texts below a fixed
threshold are dropped, as are those that fail plain rules on length and
repetition; nothing is drawn at random, so equal texts get equal verdicts.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import SPACES, learning_rows, slices, texts

BUCKETS = 1 << 16
MIN_RATIO = -0.1
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 20, 8, 30
SYMBOLS = b"#*$%&|<>"
_ROWS, _BYTES = 256, 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _buckets(words: list[bytes]) -> np.ndarray:
    """The buckets of a text's words and pairs of neighbouring words, the same in every process."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words)) * _FACTOR
    pairs = (hashes[:-1] + (hashes[1:] >> np.uint64(7))) * _FACTOR
    return (np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64) % BUCKETS


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * _FACTOR + hashes[i : i + n]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(np.isin(runs, again))
    edges[at] += 1
    edges[at + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, log of its share in the trusted texts over its share in all ``docs``.

    All documents are counted. ``trusted`` holds the ``doc_id`` of the trusted
    ones and must be small enough to broadcast (see ``trusted_sample``).
    Tasks count into arrays; Spark adds those up bucket by bucket.
    """

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text", _ROWS, _BYTES):
            found = [_buckets(text.encode().split()) for text in texts(part)]
            chosen = [b for b, yes in zip(found, part.column("chosen").to_pylist()) if yes]
            for row, lists in enumerate((found, chosen)):
                if lists:
                    counts[row] += np.bincount(np.concatenate(lists), minlength=BUCKETS)
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "corpus": counts[0, at], "target": counts[1, at]})

    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id").distinct().withColumn("chosen", F.lit(True))), "doc_id", "left")
    sums = (
        flagged.select("text", "chosen").mapInArrow(count, "bucket int, corpus long, target long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    )
    shares = np.ones((2, BUCKETS))  # one more of each: no bucket is impossible
    shares[:, sums["bucket"].to_numpy(np.int64)] += sums[["corpus", "target"]].to_numpy(np.float64).T
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0]) if len(sums) and sums["target"].sum() else np.zeros(BUCKETS)


def trusted_sample(labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """``doc_id`` of about ``limit`` documents at most among those labelled as good."""
    return learning_rows(labels.where("quality = 1 and doc_id is not null"), "quality", limit).select("doc_id")


def judge_quality(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, rule outcome, score and verdict of every row of ``docs``.

    Words are runs of anything but ASCII white space. ``base_failed`` marks
    texts of under 20 words and those with over 30% of their words in repeated
    eight-word runs; ``kept`` needs that to be false and ``ratio``, the mean
    log-likelihood ratio, to reach ``min_ratio``. A null or empty text has no
    words, ratio 0, and fails. Repeated rows each get a row.
    """

    def judge(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            rows = []
            for text in texts(part):
                raw = text.encode()
                words = raw.split()
                again = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * len(words)
                ratio = float(ratios[_buckets(words)].mean()) if words else 0.0
                chars = len(text) - (len(raw) - len(raw.translate(None, SPACES)))
                symbols = len(raw) - len(raw.translate(None, SYMBOLS))
                rows.append((len(words), chars, symbols, repeated_lines(raw), again, failed, not failed and ratio >= min_ratio, ratio))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double",
    )
