"""Operators on documents against brute force, round trips and held-out labels. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tunefold.llm import byte_bpe, fingerprints, language_profiles, likelihood_filter, line_dedup, neighbour_quality, source_mix
from tunefold.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label string, n_removed string"
ODD = ["", None, " \n\t ", "x", "word " * 30_000, "ümlaut   名前 🙂" * 3, "same text twice", "same text twice"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, null columns, and columns named like results."""
    return spark.createDataFrame([(i, t, None, None if i % 2 else "s", None, "l", "r") for i, t in enumerate(ODD)], SCHEMA).cache()


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def _changed(rng, text, times):
    text = list(text)
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "ü"])
    return "".join(text)


def test_banded_distance_and_segments_miss_no_pair():
    rng = random.Random(1)
    for _ in range(5000):
        a = "".join(rng.choices("ab c", k=rng.randint(0, 12)))
        b, edits = _changed(rng, a, rng.randint(0, 4)), rng.randint(0, 3)
        assert line_dedup.within(a, b, edits) == (_edits(a, b) <= edits)
    for _ in range(1000):
        a = "".join(rng.choices("abcdefgh ", k=rng.randint(8, 60)))
        long, short = sorted((a, _changed(rng, a, 2)), key=len, reverse=True)
        keys, own = line_dedup.segment_keys([long, short])
        assert set(keys[0]) & set(keys[1][own])


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    docs = spark.createDataFrame([
        (1, f"{line}\nshort"), (2, f"short\n{line}"), (3, line.replace("quick", "quack")), (4, line.replace("quick", "slow and old")), (5, None), (6, ""),
    ], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: (f"{line}\nshort", 2, 0), 2: ("", 2, 2), 3: ("", 1, 1), 4: (line.replace("quick", "slow and old"), 1, 0), 5: (None, 0, 0), 6: ("", 1, 0)}


def test_short_lines_go_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\na\n "), (2, "All rights reserved!\n\nb\n "), (3, "c\nAll rights reserved.\nc\n\na")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: ("All rights reserved.\n\na\n ", 0), 2: ("All rights reserved!\n\nb\n ", 0), 3: ("c\n", 3)}


def test_crowded_segments_are_compared_in_blocks(spark):
    """Hundreds of different lines share segments; neighbours in number are within two edits."""
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit("one long line that many pages have, number "), F.lpad("id", 4, "0")).alias("text"))
    assert line_dedup.without_repeated_lines(docs).where("n_removed = 0").count() == 1


def test_lines_stay_unless_an_earlier_one_is_equal_or_similar(spark):
    """On random corpora of few lines with many near copies, the result is that of comparing every line with all before it."""
    rng = random.Random(8)
    for _ in range(3):
        seeds = ["".join(rng.choices("abcdef ", k=rng.randint(38, 50))) for _ in range(4)] + ["short", "x", ""]
        texts = ["\n".join(_changed(rng, line := rng.choice(seeds), rng.randint(0, 5) if len(line) > 20 else 0) for _ in range(rng.randint(1, 6))) for _ in range(40)]
        before, expected = [], {}
        for i, text in enumerate(texts):
            kept = []
            for line in text.split("\n"):
                near = line in before and line.strip() or len(line) >= line_dedup.MIN_CHARS and any(
                    len(b) >= line_dedup.MIN_CHARS and _edits(line, b) <= line_dedup.EDITS for b in before)
                kept += [] if near else [line]
                before.append(line)
            expected[i] = "\n".join(kept)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
        assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()} == expected


def test_a_line_between_two_others_does_not_join_them(spark):
    first, middle, last = ("one line of the page that many have " + end for end in ("aaaa....", "aabb....", "bbbb...."))
    docs = spark.createDataFrame([(1, first), (2, last), (3, middle)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(docs).collect()} == {1: 0, 2: 0, 3: 1}


def _linked(bits):
    return np.bitwise_count(bits[:, None] ^ bits) <= 2


@pytest.mark.parametrize("crowded", [False, True])
def test_fingerprint_groups_match_brute_force(spark, crowded):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(1 if crowded else 60)]
    bits = sorted({b ^ sum(1 << i for i in rng.sample(range(24 if crowded else 64), rng.randint(0, 5))) for b in base for _ in range(400 if crowded else 8)})
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = fingerprints.near_fingerprints(spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long"))
    groups = {r["node"]: r["component"] for r in fingerprints.connected_components(links).collect()}
    near, label = _linked(np.array(bits, np.uint64)), np.arange(len(bits))
    while ((lower := np.where(near, label, len(bits)).min(1)) != label).any():
        label = lower
    assert [groups.get(i, i) for i in range(len(bits))] == label.tolist()


def test_fingerprints_of_odd_texts(odd_docs):
    found = {r["doc_id"]: r for r in fingerprints.near_duplicates(odd_docs).collect()}
    assert [found[i]["fingerprint"] for i in (0, 1, 2)] == ["0" * 16] * 3
    assert found[2]["component_id"] == 0 and found[7]["component_id"] == 6
    assert fingerprints.first_of_each_group(odd_docs).columns == odd_docs.columns


def test_encoding_equals_the_reference_encoder_and_decodes(spark, documents, odd_docs):
    ranks = vocabulary()
    bpe = byte_bpe.ByteBpe.from_ranks(ranks)
    pairs = {byte_bpe.base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
    rng, odd = random.Random(3), [*map(chr, range(0x20, 0x250)), *"\t\n\r\x85\xa0 　՘名前🙂", *"  '' st"]
    made = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in made + [r["text"] for r in documents.select("text").collect()]:
        assert bpe.encode(text) == reference.encode_ordinary(text)
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, ranks), ranks).collect():
        assert row["text"] == (ODD[row["doc_id"]] or "")
    smile = bpe.encode("🙂")
    assert len(smile) > 1 and "�" in bpe.decode_text(smile[:-1])
    assert bpe.token_spans("a🙂")[-1] == (1, 2)


def test_mix_reaches_targets_without_passing_three_copies(spark, documents):
    rows = source_mix.mixed_sizes(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    taken = rows.groupby("source").agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert taken["target"].sum() == pytest.approx(rows["size"].sum())
    assert (taken["target"] <= 3 * taken["size"] + 1e-6).all() and (rows["taken"] <= 3 * rows["size"]).all()
    assert ((taken["taken"] - taken["target"]).abs() <= 0.05 * taken["target"]).all()
    again = source_mix.mixed_sizes(documents.repartition(5)).groupBy().sum("taken").first()[0]
    assert again == rows["taken"].sum()


def test_documents_are_repeated_or_left_out_as_their_words_are(spark):
    docs = spark.range(370).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', 1 + id % 7)").alias("text"),
        F.expr("CASE WHEN id < 300 THEN 'a' WHEN id < 350 THEN 'b' END").alias("source"))
    sizes = {r["doc_id"]: r for r in source_mix.mixed_sizes(docs).collect()}
    assert {r["taken"] // r["size"] for r in sizes.values()} == {0, 1, 3}
    times = {r["doc_id"]: r["count"] for r in source_mix.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert times == {i: r["taken"] // r["size"] for i, r in sizes.items() if r["taken"]}


def test_sources_end_as_near_to_their_target_as_one_more_document_allows(spark):
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (n, s) in enumerate([(100, "a"), (30, "b"), (30, "b"), (40, "c"), (7, "c")] + [(5, "d")] * 50)], "doc_id long, text string, source string")
    rows = source_mix.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    for _, source in rows.groupby("source"):
        off, more = source["taken"].sum() - source["target"].iloc[0], source[source["taken"] < source["size"] * (source["taken"] // source["size"]).max() + 1]
        assert abs(off) <= min(abs(off + more["size"])) + 1e-6


def test_documents_are_included_as_often_as_their_odds_say(spark):
    """One source of which a third is wanted: over many seeds, inclusion grows with the number of words."""
    sizes = spark.range(400).selectExpr("id as doc_id", "'s' as source", "1 + id % 4 as size")
    targets = source_mix.source_targets(sizes).withColumn("target", F.col("source_size") / 3)
    times = np.zeros(5)
    for seed in range(12):
        plan = source_mix.plan_mix(sizes, targets, seed)
        taken = source_mix._join_source(sizes, plan).withColumn("taken", source_mix._copies(F.col("doc_id"), F.col("size"), seed))
        for row in taken.groupBy("size").agg(F.avg("taken").alias("rate")).collect():
            times[row["size"]] += row["rate"] / 12
    assert times[1:] == pytest.approx([size / 3 / 3 for size in (1, 2, 3, 4)], abs=0.05)


def test_excess_of_capped_sources_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 30)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 54.0, "b": 3.0, "c": 30.0, None: 54.0})


def test_quality_rules(spark, odd_docs, documents, sf001):
    assert likelihood_filter.repeated_words([b"a", b"b"] * 4 + [b"a"]) == 0
    assert likelihood_filter.repeated_words([b"a", b"b"] * 5) == 10
    trusted = likelihood_filter.trusted_sample(spark.read.parquet(f"{sf001}/labels.parquet"))
    ratios = likelihood_filter.learn_ratios(documents, trusted)
    judged = likelihood_filter.judge_quality(documents, ratios).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed")
    shares = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.2
    odd = {r["doc_id"]: r for r in likelihood_filter.judge_quality(odd_docs, ratios).collect()}
    assert all(odd[i]["n_words"] == 0 and not odd[i]["kept"] for i in (0, 1, 2)) and odd[4]["n_repeat_words"] == 30_000


def test_language_vectors_do_not_depend_on_the_other_texts_of_a_batch():
    values = ["the cat", "x", "", "été 2 l'eau!", "x", "a b"]
    together = language_profiles.text_vectors(values)
    for value, vector in zip(values, together):
        letters = "".join(c if c.isalpha() else " " for c in value)
        runs = [f" {w} " for w in letters.split()]
        plain = sum((np.roll(language_profiles._letter(ord(a) if a != " " else 0, 512), 2) * np.roll(language_profiles._letter(ord(b), 512), 1)
                     * language_profiles._letter(ord(c) if c != " " else 0, 512).astype(float)
                     for run in runs for a, b, c in zip(run, run[1:], run[2:])), np.zeros(512))
        assert (vector == plain).all() and (language_profiles.text_vectors([value])[0] == plain).all()


def test_held_out_quality_and_languages(spark, documents, odd_docs, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = neighbour_quality.predicted_quality(documents, labels).join(labels, "doc_id").where("held_out")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    languages = language_profiles.predicted_languages(documents).join(documents, "doc_id").where("held_out and lang is not null")
    assert languages.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = {r["doc_id"]: r for r in language_profiles.predicted_languages(odd_docs).collect()}
    assert odd[0]["lang_pred"] == "und" and len(odd) == len(ODD)


def test_empty_tables_give_empty_results(odd_docs):
    none = odd_docs.where("false")
    labels = none.selectExpr("doc_id", "1 quality")
    for result in (
        line_dedup.without_repeated_lines(none), fingerprints.near_duplicates(none), source_mix.mixed_sizes(none),
        language_profiles.predicted_languages(none), neighbour_quality.predicted_quality(none, labels),
        likelihood_filter.judge_quality(none, likelihood_filter.learn_ratios(none, labels)), byte_bpe.encode_documents(none, vocabulary()),
    ):
        assert result.count() == 0
