"""Corpus jobs: each reads its table from a folder of Parquet datasets and
applies one operator to all of it with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (clusters, decontamination, host_rules, language, licences, line_runs, mixing, page_text,
                           periodic_runs, simhash, token_files, toxicity)
from pricelake.session import fresh_dir
from pricelake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def judge_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its host's included."""
    return host_rules.judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", *[f"{r}_rate" for r in host_rules.RULES])


def write_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in newly written token files."""
    return tokens_of(spark, read_table(spark, base_dir, "documents"), tokenizer_dir)


def tokens_of(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    folder = f"{fresh_dir(spark, 'tokens')}/data"
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(docs, folder, file, END_ID)
    return token_files.read_token_files(spark, folder)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return plan_of_mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def plan_of_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(docs, mixing.rotating_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3.0)


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, distance=2)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its place."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"),
                                      read_table(spark, base_dir, "benchmark"))


def _held_out() -> Column:
    """Whether a document is kept out of training samples.  One without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document.  A quarter of the documents is held out of
    the training sample."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit_language_model(docs.where(~_held_out()))
    told = docs.select("doc_id", _held_out().alias("held_out"),
                       language.language_column(model, F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")


def render_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.render_pages(read_table(spark, base_dir, "pages"))


def drop_repeated_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages that an earlier one has."""
    return line_runs.drop_repeated_runs(read_table(spark, base_dir, "documents"))


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licences.scan_licences(read_table(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic.  A quarter of the documents is held
    out of the training sample."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, base_dir, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"),
                         toxicity.toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of repeated words of every document, its longest run,
    and checksums of all runs and of the text without the repetitions."""
    found = periodic_runs.find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("rate"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("top"), lines.alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.rate")).alias("period"),
        F.expr("top.length * 1000 div -top.rate").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with the clusters' inertia and checksums of
    their centroids."""
    found = clusters.cluster_vectors(read_table(spark, base_dir, "embeddings"), k=40, rounds=5, seed=2)
    sums = {r["cluster"]: r["s"] for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(n, sums[n], sum(sums.values()), ",".join(map(str, c))) for n, c in enumerate(found.centroids) if n in sums]
    # One row for each cluster.
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
