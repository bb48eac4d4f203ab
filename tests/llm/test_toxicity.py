"""Compression distance: held-out accuracy on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from pricelake.llm import toxicity
from tests.llm.frames import no_documents, odd_documents


def made_up_texts(rng, n):
    """Half of the texts name one of a few made-up insults."""
    parts = ["ba", "lo", "mi", "tur", "sen", "da", "ko", "ril", "fe", "nu"]
    insults = ["grobnik", "schluzzo", "plivett", "wexkrudd"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(10, 120))]
        for _ in range(2 * (i % 2)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), i % 2))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labelled = spark.createDataFrame(made_up_texts(random.Random(1), 600), "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity_model(labelled.drop("toxic"), labelled.drop("text"))


def test_held_out_accuracy(model):
    scorer = toxicity.Scorer(model)
    right = sum((scorer.score(text) >= toxicity.TOXIC_FROM) == label for _, text, label in made_up_texts(random.Random(2), 300))
    assert right >= 285


def test_odd_texts(spark, model):
    scored = odd_documents(spark).select("doc_id", toxicity.toxicity_column(model, F.col("text")).alias("score")).collect()
    assert len(scored) == odd_documents(spark).count()
    assert all(0 <= r["score"] <= 1 for r in scored)
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert by_id[1] == by_id[2] and by_id[3] == by_id[4] == by_id[5]
    assert no_documents(spark).select(toxicity.toxicity_column(model, F.col("text"))).count() == 0


def test_no_model_without_both_kinds(spark):
    docs = odd_documents(spark).withColumn("toxic", F.lit(0))
    assert toxicity.fit_toxicity_model(docs, docs) is None
    assert toxicity.fit_toxicity_model(docs, docs.limit(0)) is None
    scores = docs.select(toxicity.toxicity_column(None, F.col("text")).alias("s")).collect()
    assert {r["s"] for r in scores} == {0.0}
