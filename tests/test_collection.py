"""The collection job: resumable, publishes only complete archives, fails on empty main tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tunefold import jobs
from tunefold.plans import catalogue as K
from tunefold.plans import collection as CO
from tunefold.operators import responses as RS
from tunefold.sources import archive as A
from tunefold.sources.tables import read_table


def _counts(spark, archive):
    return sorted(tuple(r) for r in CO.archive_row_counts(spark, archive).collect())


def _lines(spark, archive):
    return {name: sorted(r.value for r in spark.read.text(f"{archive}/music_data/{name}.txt").collect())
            for name in CO.TABLE_NAMES}


def test_interrupted_run_resumes_to_the_same_archive(spark, sf001):
    resp = CO.read_responses(spark, os.path.join(sf001, "api_responses.parquet"))
    straight = CO.run_collection(spark, resp, tempfile.mkdtemp(prefix="col-"))
    work = tempfile.mkdtemp(prefix="col-")
    CO.stage_catalogue(spark, resp, work)  # stopped after the catalogue stage
    assert not os.path.exists(os.path.join(work, "archive"))
    resumed = CO.run_collection(spark, resp, work)
    assert _lines(spark, resumed) == _lines(spark, straight)
    mtime = os.path.getmtime(os.path.join(resumed, "manifest"))
    assert CO.run_collection(spark, resp, work) == resumed
    assert os.path.getmtime(os.path.join(resumed, "manifest")) == mtime


def test_archive_matches_the_catalogue(spark, sf001):
    resp = CO.read_responses(spark, os.path.join(sf001, "api_responses.parquet"))
    archive = CO.run_collection(spark, resp, tempfile.mkdtemp(prefix="col-"))
    tables = K.build_catalogue(RS.latest_responses(resp)).tables()
    want = sorted((name, tables[name].distinct().count()) for name in CO.TABLE_NAMES)
    assert _counts(spark, archive) == want
    manifest = CO.read_manifest(spark, archive).collect()[0]
    assert manifest.requests == resp.count()
    assert manifest.tracks == dict(want)["track"] and manifest.per_user == 12
    assert manifest.format_version.endswith(CO.layout_digest())


def test_empty_main_table_publishes_nothing(spark, sf001):
    resp = CO.read_responses(spark, os.path.join(sf001, "api_responses.parquet"))
    no_artists = resp.filter(F.col("kind") != "artists")
    work = tempfile.mkdtemp(prefix="col-")
    with pytest.raises(A.EmptyMainTable):
        CO.run_collection(spark, no_artists, work)
    assert not os.path.exists(os.path.join(work, "archive"))
    assert not os.path.exists(os.path.join(work, "stage", "archive"))


def test_resuming_notices_responses_landed_since(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "api_responses")
    path = str(tmp_path / "api_responses.parquet")
    stored.where("page_no = 0").write.parquet(path)
    before = jobs._resume_dir(spark, str(tmp_path))
    assert jobs._resume_dir(spark, str(tmp_path)) == before
    stored.where("page_no > 0").write.mode("append").parquet(path)
    assert jobs._resume_dir(spark, str(tmp_path)) != before
