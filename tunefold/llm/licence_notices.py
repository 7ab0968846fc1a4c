"""Find licence notices in texts and say how much they ask of whoever reuses them.

Two Aho-Corasick automata read every text once: one the words, for the phrases
of usual notices, one the text itself, for tags that a licence expression
follows, such as ``SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND CC0-1.0``.
A shunting-yard parser evaluates these expressions: of an ``or`` the reader
takes the side that asks less, an ``and`` binds to both, ``with`` grants an
exception.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import slices

# What a licence asks of those who reuse a text, from 0 (nothing) to 1 (not without permission).
DUTIES = {
    "cc0": 0.1, "unlicense": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "boost": 0.2, "apache": 0.3, "cc-by": 0.3, "mpl": 0.5, "epl": 0.5,
    "lgpl": 0.6, "cc-by-sa": 0.7, "gpl": 0.8, "agpl": 0.9, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0, "other": 1.0,
}
# The phrases that are always counted, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MORE_PHRASES = {
    "gnu affero general public license": "agpl", "gnu lesser general public license": "lgpl", "gnu library general public license": "lgpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "boost software license": "boost", "isc license": "isc", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0 1 0": "cc0", "creative commons zero": "cc0",
    "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa", "creative commons attribution noncommercial": "cc-by-nc",
    "free and unencumbered software released into the public domain": "unlicense", "all rights reserved": "reserved",
}
TAGS = ("spdx-license-identifier:", "license-expression:")
# Beginnings of the identifiers in expressions, longest first where one begins another.
IDENTIFIERS = {
    "cc0": "cc0", "unlicense": "unlicense", "mit": "mit", "isc": "isc", "0bsd": "bsd", "bsd": "bsd", "bsl": "boost", "apache": "apache",
    "cc-by-sa": "cc-by-sa", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by": "cc-by", "mpl": "mpl", "epl": "epl", "lgpl": "lgpl", "gpl": "gpl", "agpl": "agpl",
}
_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
_ROWS, _BYTES, _PIECE = 1024, 4 << 20, 1 << 20
_NOTICES = "array<struct<word: bigint, notice: string, labels: array<string>, duty: double>>"
_NOTICE_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("notice", pa.string()), ("labels", pa.list_(pa.string())), ("duty", pa.float64())]))


def _operand(identifier: str) -> tuple[float, frozenset[str]]:
    label = next((label for start, label in IDENTIFIERS.items() if identifier.startswith(start)), "other")
    return DUTIES[label], frozenset([label])


def _apply(operator: str, left: tuple, right: tuple) -> tuple[float, frozenset[str]]:
    if operator == "or":
        return min(left, right, key=lambda side: side[0])
    if operator == "and":
        return max(left[0], right[0]), left[1] | right[1]
    return left[0] / 2, left[1]  # an exception takes back part of what the licence asks


def evaluate(line: bytes) -> tuple[str, float, frozenset[str]]:
    """The licence expression that a lower-case line begins with: its text, duty and the licences to obey.

    It ends where the next word cannot belong to it, as in ``mit */``. One that
    breaks off within brackets or after an operator is of licence ``other``.
    """
    values, operators, at, open_brackets, awaits_operand = [], [], 0, 0, True

    def reduce_down_to(strength: int) -> None:
        while operators and operators[-1] != "(" and _STRENGTH[operators[-1]] >= strength:
            right = values.pop()
            values.append(_apply(operators.pop(), values.pop(), right))

    while found := _TOKEN.match(line, at):
        token = found[1].decode()
        if awaits_operand and token == "(":
            operators.append(token)
            open_brackets += 1
        elif awaits_operand and token != ")" and token not in _STRENGTH:
            values.append(_operand(token))
            awaits_operand = False
        elif not awaits_operand and token in _STRENGTH:
            reduce_down_to(_STRENGTH[token])
            operators.append(token)
            awaits_operand = True
        elif not awaits_operand and token == ")" and open_brackets:
            reduce_down_to(0)
            operators.pop()
            open_brackets -= 1
        else:
            break
        at = found.end()
    text = line[:at].decode().strip()
    if awaits_operand or open_brackets:
        return text, *_operand("")
    reduce_down_to(0)
    return text, *values[0]


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (phrase, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def _matches(automaton: ahocorasick.Automaton, text: bytes):
    """``(end, value)`` of every match; the text is fed piece by piece, so that its copy stays small."""
    search = automaton.iter("")
    for start in range(0, len(text), _PIECE):
        search.set(text[start : start + _PIECE].decode("latin-1"), start == 0)
        yield from search


def notices_in(text: bytes) -> tuple[int, list[tuple]]:
    """Number of words of a UTF-8 text, and its notices as ``(first word, text, labels, duty)`` in order."""
    phrases, tags = _automata()
    lowered = text.lower()
    words = lowered.translate(_WORD_BYTES)
    spaced = b" " + b" ".join(parts := words.split()) + b" "
    found, word, seen = [], 0, 0
    for end, (phrase, label) in _matches(phrases, spaced):
        word += spaced.count(b" ", seen, end + 1)  # spaces up to the one behind the phrase
        seen = end + 1
        found.append((word - 2 - phrase.count(" "), phrase, [label], DUTIES[label]))
    word, seen = 0, 0
    for end, tag in _matches(tags, lowered):
        start = end + 1 - len(tag)
        if start and words[start - 1 : start] != b" ":
            continue  # the tag is only the end of a longer word
        word += len(words[seen:start].split())
        seen = start
        line = lowered[end + 1 : stop if (stop := lowered.find(b"\n", end)) >= 0 else len(lowered)]
        expression, duty, labels = evaluate(line)
        found.append((word, f"{tag} {expression}", sorted(labels), duty))
    return len(parts), sorted(found, key=lambda notice: notice[:2])


def licence_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every row of ``docs``.

    A notice has the number of its first word (from 0), its text, the labels of
    the licences to obey and what they ask. Overlapping phrases all count. Null
    and empty texts have no words and no notices; repeated rows each get a row.
    """

    def scan(batches):
        for part in slices(batches, "text", _ROWS, _BYTES):
            found = [notices_in(text or b"") for text in part.column("text").cast(pa.binary()).to_pylist()]
            notices = [[dict(zip(("word", "notice", "labels", "duty"), one)) for one in many] for _, many in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(notices, _NOTICE_TYPE)], ["doc_id", "n_words", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scan, f"doc_id {kind}, n_words bigint, notices {_NOTICES}")


def licence_labels(docs: DataFrame) -> DataFrame:
    """One summary per row of ``docs``: counts and places of the base phrases, labels, and ``score``.

    ``score`` is the most that any notice asks, 0 without notices.
    """

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = F.filter("notices", lambda notice: notice["notice"].isin(*BASE_PHRASES))
    places = F.transform("base", lambda notice: notice["word"])
    return licence_notices(docs).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.flatten(F.transform("base", lambda notice: notice["labels"]))).alias("base_labels"),
        joined(F.flatten(F.transform("notices", lambda notice: notice["labels"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda notice: notice["duty"])), F.lit(0.0)).alias("score"))
