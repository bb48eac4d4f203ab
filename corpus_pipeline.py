"""Turns raw documents into training tokens.

``run`` applies the stages of ``STAGES`` in turn to the ``documents`` table of
a folder.  Each stage's result is written as Parquet and read again by the
next, so a stopped run loses one stage at most.  All stages but the last
return the columns of ``documents``.

The filtering stages number the rows and judge each by itself, so a row with a
null or repeated ``doc_id`` is treated like any other.  An empty table goes
through every stage and gives no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import decontamination, jobs, language, mixing, simhash
from pricelake.llm.staging import Staging
from pricelake.sources.tables import read_table

# A document whose best language has a smaller mean probability is rejected.
MIN_LANGUAGE_SCORE = 0.4
# Shorter benchmark items, in bytes, also occur by chance.
MIN_LEAK_STRENGTH = 20
ROW = "_row"


def number_rows(docs: DataFrame, staging: Staging) -> DataFrame:
    """``docs`` with a number for each row, written so that it stays the same."""
    return staging.keep(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a recognisable language."""
    model = language.fit_language_model(docs)
    told = docs.withColumn("_told", language.language_column(model, F.col("text")))
    return told.where((F.col("_told.lang") != language.UNKNOWN) &
                      (F.col("_told.score") >= MIN_LANGUAGE_SCORE)).drop("_told")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = number_rows(docs, Staging(spark, "near-copies"))
    groups = simhash.near_duplicates(rows, id_col=ROW, shingle_words=3, distance=2)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = (groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(place).alias("first"))
                   .select(F.col(f"first.{ROW}").alias(ROW)))
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, unless it is very short."""
    rows = number_rows(docs, Staging(spark, "leaking"))
    leaks = decontamination.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    strong = leaks.where(F.col("strength") >= MIN_LEAK_STRENGTH)
    return rows.join(strong.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target sizes."""
    return mixing.repeat_documents(docs, jobs.plan_of_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns each document's place in them."""
    return jobs.tokens_of(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's result."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir))
    return docs
