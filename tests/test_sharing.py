"""The archive copy to give away. Owners and playlists are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tunefold import jobs
from tunefold.plans import reports, sharing
from tunefold.session import fresh_dir
from tunefold.sources.archive import ARCHIVE_SCHEMAS, read_archive
from tunefold.sources.tables import CATALOGUE_TABLES, SCHEMAS, Catalogue
from tunefold.sql import statement


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_playlists_match_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(jobs.shareable_archive(spark, root), root, statement("shareable_archive"))


def test_reports_stay_and_no_listener_is_named(spark, odd):
    cat, folder = Catalogue(spark, odd), fresh_dir(spark, "shareable")
    copy = sharing.shareable_archive(cat, "s", folder)
    assert reports.archive_stats(copy).collect() == reports.archive_stats(cat).collect()
    user = reports.busiest_owner(cat.playlists)
    assert reports.user_top_genres(copy, hashlib.sha256(f"s:{user}".encode()).hexdigest()).collect() == reports.user_top_genres(cat, user).collect()

    old = {r[0] for r in cat.owners.select("id").union(cat.playlists.select("owner_id")).union(cat.playlists.select("id")).distinct().collect() if r[0]}
    for name in ARCHIVE_SCHEMAS:
        table = read_archive(spark, f"{folder}/{name}.txt", name)
        assert table.count() > 0, name
        if name in ("owner", "playlist", "playlist_tracks", "user_password"):
            text = [c for c, kind in table.dtypes if kind == "string" and c not in ("track_id", "password")]
            assert not old & {r[0] for c in text for r in table.select(F.col(c)).distinct().collect()}, name


def test_names_that_tell_the_owner_are_emptied(spark):
    names = ["Mix", " ANNA\t", "anna", "U1", "u1 ", None, "", "ÄNNA", "annas"]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in CATALOGUE_TABLES}
    tables["playlists"] = spark.createDataFrame([(f"p{i}", name, None, "u1", True, 1, 1) for i, name in enumerate(names)] + [("q", "Anna", "d", "u2", None, None, None), (None, "Anna", "d", None, None, None, None)], SCHEMAS["playlists"])
    tables["owners"] = spark.createDataFrame([("u1", "Anna"), ("u1", "änna"), ("u1", None), (None, "Anna")], SCHEMAS["owners"])
    copy = sharing.shareable_catalogue(Catalogue(spark, "", tables), "s")
    new = {hashlib.sha256(f"s:p{i}".encode()).hexdigest(): i for i in range(len(names))}
    found = {new.get(r["id"], r["id"]): r for r in copy.playlists.collect()}
    assert [found[i]["name"] for i in range(len(names))] == ["Mix", "", "", "", "", None, "", "ÄNNA", "annas"]
    assert found[None]["name"] == "Anna" and found[None]["owner_id"] is None and {r["description"] for r in found.values()} == {""}
    assert found[hashlib.sha256(b"s:q").hexdigest()]["name"] == "Anna"
    assert {tuple(r) for r in copy.owners.collect()} == {(i, i) for i in (hashlib.sha256(b"s:u1").hexdigest(), None)}
