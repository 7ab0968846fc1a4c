"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the
elementwise product of its letters' vectors, each rotated by its place, so
that ``abc`` and ``cab`` differ; word boundaries count as one more letter. A
text is the sum of its trigrams' vectors, a language the sum of its texts, and
a text gets the language whose vector has the highest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import held_out, learning_rows, slices, texts

DIMENSIONS = 512
UNKNOWN = "und"
# Below this cosine a text is hardly in any learned language; unrelated vectors reach about half of it.
MIN_SCORE = 0.08
# Texts of fewer letters have too few trigrams to be told from noise.
MIN_LETTERS = 40
_ROWS, _BYTES, _BLOCK = 32, 1 << 18, 4096


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4096)
def _letter(code: int, dims: int) -> np.ndarray:
    return np.random.default_rng([code, dims]).integers(0, 2, dims, np.int8) * 2 - 1


def text_vectors(values: list[str], dims: int = DIMENSIONS) -> np.ndarray:
    """The bundled trigram vectors of each text (whole numbers; zero for a text without letters)."""
    out = np.zeros((len(values), dims))
    lowered = [" " + v.lower() + " " for v in values]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0)
    owner = np.repeat(np.arange(len(values)), [len(v) for v in lowered])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    codes, owner = np.append(0, codes[keep]), np.append(0, owner[keep])  # the boundary before the first text
    middle = np.flatnonzero(codes[1:-1]) + 1
    if not len(middle):
        return out
    alphabet, codes = _numbered(codes)
    size = len(alphabet)
    grams = (codes[middle - 1] * size + codes[middle]) * size + codes[middle + 1]
    kinds, grams = _numbered(grams) if size**3 <= 1 << 24 else np.unique(grams, return_inverse=True)
    letters = np.stack([_letter(int(c), dims) for c in alphabet])
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    owner = owner[middle]
    order = np.argsort(grams, kind="stable") if len(kinds) > _BLOCK else None
    if order is not None:
        grams, owner = grams[order], owner[order]
    for start in range(0, len(kinds), _BLOCK):
        block = kinds[start : start + _BLOCK]
        low, high = np.searchsorted(grams, (start, start + len(block))) if order is not None else (0, len(grams))
        counts = np.bincount(owner[low:high] * len(block) + grams[low:high] - start, minlength=len(values) * len(block))
        bound = first[block // size**2] * second[block // size % size] * letters[block % size]
        out += counts.reshape(len(values), -1).astype(np.float32) @ bound.astype(np.float32)
    return out


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and each value's place among them; for values of a small range."""
    kinds = np.flatnonzero(np.bincount(values))
    place = np.zeros(int(kinds[-1]) + 1, np.int64)
    place[kinds] = np.arange(len(kinds))
    return kinds, place[values]


def learn_profiles(labelled: DataFrame, limit: int = 20_000, dims: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One vector per value of ``lang`` from at most about ``limit`` texts of each.

    The sums are formed in the tasks and added up by Spark; the driver gets
    ``dims`` numbers per language.
    """

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", _ROWS, _BYTES):
            langs = np.array(part.column("lang").to_pylist(), object)
            vectors = text_vectors(texts(part), dims)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * dims, "place": np.arange(dims, dtype=np.int32), "total": total})

    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    rows = (
        learning_rows(known, "lang", limit)
        .mapInArrow(bundle, "lang string, place int, total double")
        .groupBy("lang", "place").agg(F.sum("total").alias("total"))
        .collect()
    )
    profiles = {r["lang"]: np.zeros(dims) for r in sorted(rows, key=lambda r: r["lang"])}
    for r in rows:
        profiles[r["lang"]][r["place"]] = r["total"]
    return profiles


def _best(values: list[str], names: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name and cosine of the most similar language of each text; the last name and 0 for a text without letters."""
    vectors = text_vectors(values, units.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ units.T / np.maximum(norms, 1e-9)[:, None]
    known = (norms > 0) & (len(names) > 1)
    return names[np.where(known, cosines.argmax(1), len(names) - 1)], np.where(known, cosines.max(1).clip(0, 1), 0.0)


def _names_and_units(profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    units = [v / max(np.linalg.norm(v), 1e-9) for v in profiles.values()]
    return np.array([*profiles, UNKNOWN], object), np.stack(units or [np.zeros(DIMENSIONS)])


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) of every row of ``docs``.

    Null and empty texts, texts without a letter, and all texts when no
    profile was learned get ``und`` and 0. Equal cosines go to the language
    that sorts first. Repeated rows each get a row.
    """
    names, units = _names_and_units(profiles)

    def identify(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            langs, scores = _best(texts(part), names, units)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has letters and resembles a learned language at least a little.

    Texts of fewer than ``MIN_LETTERS`` letters stay, whatever their score.
    """
    names, units = _names_and_units(profiles)

    def keep(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            values = texts(part)
            langs, scores = _best(values, names, units)
            known = scores >= min_score
            for i in np.flatnonzero(~known):
                known[i] = len(values[i]) < MIN_LETTERS or sum(map(str.isalpha, values[i])) < MIN_LETTERS
            yield part.filter(pa.array((langs != UNKNOWN) & known))

    return docs.mapInArrow(keep, docs.schema)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and predict all of them."""
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
