"""Licence notices, spelling variants and collocations against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import pytest

from tunefold.llm import collocations as CL
from tunefold.llm import licence_notices as LN
from tunefold.llm import spelling_variants as SV

SCHEMA = "doc_id long, text string, lang string, word string, n string, notices string"
ODD = ["", None, " \n\t ", "x", "word " * 30_000, "ümlaut   名前 🙂 × ÷ Ærø" * 3, "same text twice", "same text twice", "a\x00b \x85 . ,;. \x0b"]


def frame(spark, texts, langs=None):
    """Rows with further columns named like results."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "w", "n", None) for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- licences

def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = [(i, label) for i in range(len(words)) for phrase, label in LN.BASE_PHRASES.items() if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_base_phrases_are_found_where_a_plain_search_finds_them(spark):
    random.seed(5)
    bits = ["CC", "by", "MIT", "License", "apache", "gnu", "general", "public", "-", ".\n", "/", "É", "licence", "2", "\x7f", "名"]
    texts = ODD + ["".join(random.choice(bits) + random.choice([" ", "", "-"]) for _ in range(random.randint(1, 60))) for _ in range(300)]
    texts += ["CC BY CC BY-NC", "MIT License" + " x" * 2_000_000 + " mit license", "Apache\nLicense"]
    found = {r["doc_id"]: r for r in LN.licence_labels(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == plain_places(text), text
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == (row["labels"] != "")


@pytest.mark.parametrize("line, text, duty, labels", [
    (b" mit", "mit", 0.2, {"mit"}),
    (b" mit or gpl-2.0-only and apache-2.0 */", "mit or gpl-2.0-only and apache-2.0", 0.2, {"mit"}),
    (b"(mit or gpl-2.0+) and apache-2.0", "(mit or gpl-2.0+) and apache-2.0", 0.3, {"mit", "apache"}),
    (b"gpl-2.0-only with classpath-exception-2.0 text", "gpl-2.0-only with classpath-exception-2.0", 0.4, {"gpl"}),
    (b"gpl-3.0 or (lgpl-2.1 and mpl-2.0)", "gpl-3.0 or (lgpl-2.1 and mpl-2.0)", 0.6, {"lgpl", "mpl"}),
    (b"(mit or", "(mit or", 1.0, {"other"}),
    (b" -->", "", 1.0, {"other"}),
    (b"mit) and gpl", "mit", 0.2, {"mit"}),
    (b"licenseref-house-rules", "licenseref-house-rules", 1.0, {"other"}),
])
def test_licence_expressions(line, text, duty, labels):
    assert LN.evaluate(line) == (text, duty, labels)


def test_expressions_agree_with_python_precedence():
    random.seed(3)
    names = {"cc0-1.0": 0.1, "mit": 0.2, "apache-2.0": 0.3, "mpl-2.0": 0.5, "gpl-3.0": 0.8}

    def tree(depth):
        if not depth or random.random() < 0.3:
            name = random.choice(list(names))
            return name, names[name]
        (a, x), (b, y) = tree(depth - 1), tree(depth - 1)
        operator = random.choice(["and", "or"])
        return f"({a} {operator} {b})", max(x, y) if operator == "and" else min(x, y)

    for _ in range(300):
        text, duty = tree(5)
        assert LN.evaluate(text.encode())[:2] == (text, duty)


def test_tags_are_found_with_their_place():
    n, found = LN.notices_in(b"// SPDX-License-Identifier: MIT OR GPL-2.0\nxSPDX-License-Identifier: GPL-2.0\nAll rights reserved")
    assert n == 17 and found == [(0, "spdx-license-identifier: mit or gpl-2.0", ["mit"], 0.2), (14, "all rights reserved", ["reserved"], 1.0)]


# ---------------------------------------------------------------- spelling

def plain_counts(texts):
    count = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            count[run] += 1
    return {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(count):
    forms = {}
    for w, n in count.items():
        near = [v for v in count if one_apart(v, w)]
        best = min(near, key=lambda v: (-count[v], v), default=None)
        forms[w] = (best if best and count[best] >= 2 * n else None, len(near))
    rows = set()
    for w, (form, near) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        rows.add((w, form, root, count[w], near, count.get(form)))
    return rows


def test_variants_equal_brute_force(spark):
    random.seed(11)
    words = ["".join(p) for p in product("aé", repeat=5)] + ["aaaaaa", "aaaaaaa", "Letter", "LETTER", "lettre", "leter", "straße", "ÉTÉÉÉ", "étééé"]
    weights = [random.random() ** 4 for _ in words]
    texts = ODD + [" ".join(random.choices(words, weights, k=200)) + "×÷letter,名letter" for _ in range(40)]
    count = plain_counts(texts)
    assert {(r["word"], r["n"]) for r in SV.word_counts(frame(spark, texts)).collect()} == set(count.items())
    found = [tuple(r) for r in SV.spelling_variants(frame(spark, texts)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_variants(count)


def test_long_chains_end_at_their_root(spark):
    chain = ["bbbbb" + "c" * i for i in range(12)]
    rows = {r["word"]: r for r in SV.group_variants(spark.createDataFrame([(w, 3 * 2**i) for i, w in enumerate(chain)], "word string, n long")).collect()}
    assert {r["root"] for r in rows.values()} == {chain[-1]} and rows[chain[-1]]["form"] is None and rows[chain[3]]["form"] == chain[4]


def test_texts_without_words_have_no_variants(spark):
    assert SV.spelling_variants(frame(spark, ["", None, "a b"])).count() == 0


# ---------------------------------------------------------------- collocations

def plain_collocations(texts, langs, least, top):
    counts, totals = {}, Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        f = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = set()
    for lang, f in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == a}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return rows


@pytest.mark.parametrize("least, top", [(2, 10_000), (5, 25)])
def test_collocations_equal_brute_force(spark, least, top):
    random.seed(7)
    words = ["The", "the", "of", "new", "york", "city", "É", "名前", "a\x01", "x-y", "word"] + [f"w{i}" for i in range(30)]
    texts = ODD + ["".join(random.choice(words) + random.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(60)) + "new york city hall" for _ in range(120)]
    langs = [random.choice([None, "en", "de", ""]) for _ in texts]
    found = [tuple(r) for r in CL.collocations(frame(spark, texts, langs), least, top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(texts, langs, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    random.seed(2)
    rows = [(a := random.randint(100, 10**12), a + random.randint(0, 10**13), a + random.randint(0, 10**13), random.randint(10**13, 10**15)) for _ in range(200)]
    found = spark.createDataFrame(rows, "a long, l long, r long, total long").selectExpr("a", "l", "r", "total", f"{CL.SCORE} as score").collect()
    assert all(row["score"] == 1000 * row["a"] * row["total"] // (row["l"] * row["r"]) for row in found)


def test_windows_begin_only_where_three_words_are_often_together(spark):
    docs = frame(spark, 5 * ["a b. b c. x y z"] + ["a b c"]).coalesce(1)
    pairs = CL._counts(docs).where("n >= 5 and next != 0")
    assert pairs.count() == 4
    assert [r["n"] for r in CL.phrase_windows(docs, pairs, 5).collect()] == [5]


def test_no_texts_no_collocations(spark):
    assert CL.collocations(frame(spark, ["", None, ". . ."])).count() == 0
    assert CL.collocations(frame(spark, ["x"]).where("false")).count() == 0
