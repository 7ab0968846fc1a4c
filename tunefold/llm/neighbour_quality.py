"""Quality classifier: similar labelled texts vote.

A text is described by how often each hashed three-byte sequence occurs in it
and how often a word just repeats the one before it, weighted by rarity and
reduced to a few latent dimensions. Its cosine with every labelled text is
computed, block by block, and the most similar ones vote with their
similarity for their own label.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import held_out, learning_rows, slices, texts

FEATURES, DIMENSIONS, NEIGHBOURS = 2048, 48, 15
PER_LABEL = 2000
_ROWS, _BYTES = 256, 1 << 20


@dataclass(frozen=True)
class LabelledSpace:
    """Feature weights, latent axes, and the labelled texts' unit vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def text_features(values: list[str], features: int = FEATURES) -> np.ndarray:
    """Square roots of the shares of the hashed byte trigrams; a zero row for an empty text.

    The last feature counts words equal to the word before, each for as much
    as the trigrams of a word.
    """
    raw = [b" " + v.encode() + b" " if v else b"" for v in values]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    counts = np.zeros((len(values), features), np.float32)
    if len(data) < 3:
        return counts
    owner = np.repeat(np.arange(len(values)), [len(r) for r in raw])
    grams = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)
    slots = (grams >> np.uint32(8)).astype(np.int64) % (features - 1)
    inside = owner[:-2] == owner[2:]
    counts += np.bincount((owner[:-2] * features + slots)[inside], minlength=counts.size).reshape(counts.shape)
    counts[:, -1] = [6 * sum(map(eq, words, words[1:])) for words in map(bytes.split, raw)]
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_space(labelled: DataFrame, per_label: int = PER_LABEL, dimensions: int = DIMENSIONS) -> LabelledSpace:
    """Fit on at most about ``per_label`` rows (``doc_id``, ``text``, ``quality``) of each label.

    Features are computed in the tasks; the driver gets them for the sample
    only, and finds the axes by subspace iteration.
    """

    def describe(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            found = text_features(texts(part)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.array([r.tobytes() for r in found], pa.binary())], ["doc_id", "quality", "found"])

    rows = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).mapInArrow(
        describe, f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, quality int, found binary"
    ).toPandas().sort_values(["doc_id", "quality", "found"])
    if rows.empty:
        return LabelledSpace(np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    found = np.stack([np.frombuffer(b, np.float32) for b in rows["found"]])
    weights = np.log((1 + len(found)) / (1 + (found > 0).sum(0))).astype(np.float32) + 1
    found = found * weights
    axes = np.random.default_rng(7).standard_normal((FEATURES, min(dimensions, len(found)))).astype(np.float32)
    for _ in range(8):
        axes = np.linalg.qr(found.T @ (found @ axes))[0]
    return LabelledSpace(weights, axes, _units(found @ axes), rows["quality"].to_numpy(np.float32))


def vote(vectors: np.ndarray, space: LabelledSpace, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the most similar labelled texts, weighted by similarity; one half without any."""
    k = min(neighbours, len(space.labels))
    if not k:
        return np.full(len(vectors), 0.5)
    cosines = vectors @ space.vectors.T
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    votes = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** 4
    total = votes.sum(1)
    return np.where(total > 0, (votes * space.labels[near]).sum(1) / np.maximum(total, 1e-12), 0.5).clip(0, 1)


def score_quality(docs: DataFrame, space: LabelledSpace, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``docs``.

    A null or empty text resembles nothing and scores 0; without labelled
    texts every other score is 0.5. Repeated rows each get a row.
    """

    def score(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            values = texts(part)
            votes = vote(_units(text_features(values) * space.weights @ space.axes), space)
            votes[[not v for v in values]] = 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(votes), pa.array((votes >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def predicted_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from labelled documents that are not held out and score all documents."""
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(learning_rows(known, "quality", PER_LABEL))
    space = learn_space(docs.select("doc_id", "text").where("text != ''").join(chosen, "doc_id"))
    return score_quality(docs, space).select("doc_id", held_out().alias("held_out"), "score", "predicted")
