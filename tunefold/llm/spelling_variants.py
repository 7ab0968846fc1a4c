"""Group spelling variants of words with permuterm rotations.

Every word is closed with a terminator and turned round to each of its letters.
Words that differ in one letter agree in a rotation that ends with it, up to
that letter; a word with a letter less is equal to such a rotation without its
last letter. So rotations are sorted under their text without the skipped
letter, and the words of one group are neighbours. A group holds one word per
letter of the alphabet at most, and one more that lacks the letter.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import slices, written

MIN_LETTERS, MIN_COUNT = 5, 3
# One word in so many gets a letter deleted, picked by its text and document: a source of known misspellings.
SLIP_EVERY = 97
_LETTERS = bytes(b if 97 <= b < 123 or b >= 0xC0 else 32 for b in range(256))
_ROWS, _BYTES = 4096, 8 << 20


def _words(text: str) -> list[bytes]:
    """The runs of Latin letters, A to Z lower-cased, as UTF-8; bytes above 127 stand for the letters from U+00C0 on."""
    return text.encode("latin-1", "replace").lower().translate(_LETTERS).decode("latin-1").encode().split()


def count_words(texts: list[tuple[object, str]], slip_every: int = SLIP_EVERY, min_letters: int = MIN_LETTERS) -> Counter:
    """Occurrences of the words of ``min_letters`` letters or more in texts given with their ``doc_id``."""
    total: Counter = Counter()
    for doc_id, text in texts:
        words = [w for w in _words(text) if len(w) >= min_letters]
        total.update(words)
        hashes = np.fromiter(map(crc32, words, repeat(crc32(f"{doc_id}:".encode()))), np.uint32, len(words))
        for at in np.flatnonzero(hashes % slip_every == 0):
            letters = words[at].decode()
            place = int(hashes[at]) % len(letters)
            total[words[at]] -= 1
            total[(letters[:place] + letters[place + 1 :]).encode()] += 1
    return Counter({word: n for w, n in total.items() if n and len(word := w.decode()) >= min_letters})


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of ``docs`` that occur at least ``min_count`` times; null texts have none."""

    def count(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            found = count_words([(i, t) for i, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) if t])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct ``words`` (``word``, ``n``) one letter apart, both ways round."""
    marked, length = F.concat("word", F.lit("$")), F.length("word")
    # skipping letter i leaves the rest of the word, the terminator and what stood before; of equal letters in a row only
    # the last one stands for a missing letter, as lacking any of them gives the same word
    skipped = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        F.concat(F.substr(marked, i + 1), F.substr(marked, F.lit(1), i - 1)).alias("rest"), F.lit(True).alias("longer"),
        (F.substr(marked, i, F.lit(1)) != F.substr(marked, i + 1, F.lit(1))).alias("last")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.concat(F.substr(marked, i + 1), F.substr(marked, F.lit(1), i)).alias("rest"), F.lit(False).alias("longer"), F.lit(True).alias("last")))
    rotations = words.where("word != ''").select("word", "n", F.explode(F.concat(skipped, whole)).alias("turn")).select("turn.*", "word", "n")
    met = rotations.groupBy("rest").agg(F.collect_list(F.struct("word", "n", "longer", "last")).alias("met")).where(F.size("met") > 1)
    one, two = F.col("one"), F.col("two")
    apart = (one["longer"] & two["longer"]) | (one["longer"] & one["last"]) | (two["longer"] & two["last"])
    return (
        met.select("met", F.explode("met").alias("one")).select("one", F.explode("met").alias("two"))
        .where((one["word"] != two["word"]) & apart)
        .select(one["word"].alias("word"), two["word"].alias("near"), two["n"].alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts at ``word``, from ``word`` and ``form``.

    Every step looks up twice as far, so the number of steps is the logarithm of the longest chain.
    """
    chains = written(forms.select("word", F.col("form").alias("root")), "chains")
    while True:
        ahead = chains.toDF("_word", "_next")
        chains = written(chains.join(ahead, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "chains")
        moved = not chains.where("moved").isEmpty()
        chains = chains.drop("moved")
        if not moved:
            return chains


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of distinct ``words`` (``word``, ``n``).

    A word's form is its most frequent neighbour (ties: the first in
    code-point order) if that is at least twice as frequent, else null. Chains
    of forms end, as every step doubles the count; ``root`` is their last word.
    """
    words = written(words, "words")
    near = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(near, "word", "left").withColumn("taken", -F.col("best.less") >= 2 * F.col("n"))
    found = written(judged.select(
        "word", F.when(F.col("taken"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("taken"), -F.col("best.less")).alias("form_n")), "forms")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The variants among all words of ``docs``; see ``group_variants``. Without words there are no rows."""
    return group_variants(word_counts(docs))
