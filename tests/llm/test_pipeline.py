"""The corpus pipeline on odd rows. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from tunefold.session import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def prose(spark, sf001):
    return [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' and n_chars > 500").select("doc_id", "text", "lang", "source", "n_chars").limit(60).collect()]


def test_stages_keep_what_they_cannot_judge(spark, prose):
    odd = [(None, "A first text that has no number at all.", None, None, None), (None, "A second text that has no number at all.", None, "s", 3),
           (9001, "Thon", "en", "s", 4), (9002, "\n \n\t", "en", "s", 4), (9003, None, "en", "s", None), (9004, "12 34", None, "s", 5), (9005, "the\x0bend\n\n", "en", None, 9)]
    docs = spark.createDataFrame(prose + odd, SCHEMA)
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = written(stage(spark, docs, ""), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["text"] for r in docs.collect()})
    assert all({odd[0][1], odd[1][1], "Thon", "the\x0bend\n\n"} <= texts for texts in left)
    assert not left[0] & {None, "12 34", "\n \n\t"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_documents_through_all_stages(spark, prose, tmp_path):
    rows = prose + [(None, "One more text without a number, long enough to count as English prose of the corpus.", None, prose[0][3], 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} <= {r[0] for r in rows} and found and all(r["tokens"] for r in found)
