"""Every stage from raw documents to tokens, on rows with null and repeated ids."""

import pytest

import corpus_pipeline
from tests.llm.frames import WORDS, no_documents, odd_documents

ITEM = "Seven wise owls sat in a row, and each one counted the moons of a distant planet."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "an owl")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_of_each_group_of_near_copies_stays(spark, tables):
    text, other = " ".join(WORDS), " ".join(reversed(WORDS))
    docs = _texts(spark, [(None, text, None, "a", 1), (5, text, "en", "b", 2), (4, text, "en", "c", 3),
                          (4, other, "en", "d", 4), (None, " ".join(WORDS[:12]), None, "e", 5)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r["n_chars"] for r in kept.collect()) == [3, 4, 5]


def test_only_rows_that_leak_go(spark, tables):
    docs = _texts(spark, [(None, f"so {ITEM}", None, "a", 1), (5, ITEM.upper(), "en", "b", 2), (5, "clean", "en", "c", 3),
                          (None, "an owl", None, "d", 4), (None, None, None, None, 5)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r["n_chars"] for r in kept.collect()) == [3, 4, 5]


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_on_odd_rows(spark, tables, make):
    docs = make(spark)
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        rows = [tuple(r) for r in kept.collect()]
        assert set(rows) <= before, name
        assert name == "mix" or len(rows) <= docs.count()
