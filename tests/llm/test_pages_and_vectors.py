"""URL rules, archives and vectors. All pages and vectors are made up for the tests."""

import hashlib
import io
import random
import re

import numpy as np
import pytest
import zstandard

from tunefold.llm import pivot_permutation, url_rules, warc_zst


def test_globs_match_like_regular_expressions():
    globs = ["a*b", "**x**", "*.com/**", "ab", "**", "*", "a**/b*c", "ü*", "x" * 70 + "*y"]
    patterns = ["".join({"**": "(?:.|\n)*", "*": "[^/]*"}.get(t, re.escape(t)) for t in re.findall(r"\*\*|\*|[^*]", g)) for g in globs]
    rng = random.Random(4)
    urls = ["".join(rng.choices("ab/xc.omü", k=rng.randint(0, 9))) for _ in range(3000)] + ["x" * 70 + "aay", "a.com/"]
    found = url_rules.GlobMachine(globs).matches([u.encode() for u in urls])
    assert found.tolist() == [[re.fullmatch(p, u) is not None for p in patterns] for u in urls]


def test_longest_site_rule_decides(spark):
    urls = {
        "http://Example.COM/en/1?x=1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"),
        "http://casino-win.example.org/a": ("casino-win.example.org", "/a", None, "block"),
        "http://b.org/x.com/en": ("b.org", "/x.com/en", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = sorted(url_rules.judge_urls(pages).collect())
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(urls.values())
    assert url_rules.judge_urls(pages.where("false")).count() == 0


def test_archives_return_every_page(spark):
    html = [None, "", "short", "short", "é" * 60, "é" * 60, "long " * 200_000, "é" * 60]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc_zst.archived_pages(pages).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {5: 4, 7: 4}
    assert warc_zst.archived_pages(pages.where("false")).count() == 0


def test_pages_without_id_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "é" * 60), (1, None, "é" * 60), (None, None, "b")], "page_id long, url string, html string")
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc_zst.archived_pages(pages).collect()]
    assert sorted(found, key=str) == [(1, 120, "response", None), (None, 1, "response", None), (None, 120, "response", None)]


def test_damaged_archives_are_refused():
    headers = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:a>", "WARC-Date": "2026-01-01T00:00:00Z"}
    record = warc_zst.record_bytes(headers, b"payload")
    assert warc_zst.parse_record(record)[1] == b"payload"
    for bad in (record[:-1], record.replace(b"Length: 7", b"Length: 6"), record.replace(b"WARC-Date", b"Date"), b"HTTP/1.1 200\r\n\r\n"):
        with pytest.raises(warc_zst.WarcError):
            warc_zst.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(record)
    assert list(warc_zst.read_frames(io.BytesIO(frame * 3))) == [record] * 3
    with pytest.raises(warc_zst.WarcError):
        list(warc_zst.read_frames(io.BytesIO(frame + frame[:-5])))


def test_links_within_a_large_group_of_near_copies_are_found(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 64))
    vectors[:500] = vectors[0] + 0.2 * vectors[:500]
    found = pivot_permutation.linked_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - len(vectors)
    assert 0.98 * links <= found.agg({"n_links": "sum"}).first()[0] <= links


def test_links_are_found_with_many_reference_points(spark, monkeypatch):
    monkeypatch.setattr(pivot_permutation, "LEAST_PIVOTS", 2000)
    rng = np.random.default_rng(7)
    near = rng.normal(size=(1000, 64))
    vectors = np.concatenate([near, near + 0.25 * rng.normal(size=near.shape), rng.normal(size=(1000, 64))])
    found = pivot_permutation.linked_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - len(vectors)
    assert 0.95 * links <= found.agg({"n_links": "sum"}).first()[0] <= links


def test_vectors_that_all_point_one_way_keep_their_links(spark):
    rng = np.random.default_rng(8)
    vectors = 3 + rng.normal(size=(600, 32))
    vectors[300:] = vectors[:300] + 0.3 * rng.normal(size=(300, 32))
    found = pivot_permutation.linked_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - len(vectors)
    assert 0.95 * links <= found.agg({"n_links": "sum"}).first()[0] <= links


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.2)] + [centres[:1]] * 30).astype(np.float32)
    labels = [i % 60 % 2 for i in range(240)] + [0] * 30
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))] + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None), (2001, [1.0, 2.0], 0)]
    found = {r["vec_id"]: r for r in pivot_permutation.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.95 * near.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (1000, 1001, 1002, 1003, 2000, 2001))
