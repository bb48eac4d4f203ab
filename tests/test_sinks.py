"""Sinks and the lake: fixed-instant runs, manifests, equal formats,
append-only raw runs and replaced processed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pricelake.schemas import RAW_LAYER
from pricelake.session import fresh_dir
from pricelake.sources.lake import RawLake
from pricelake.sources.tables import read_table

INSTANT = dt.datetime(2027, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
FIELDS = [f.name for f in RAW_LAYER.fields][:10]


def test_a_large_run_is_split_over_tasks(spark):
    """Rows made up for the test: one run that exceeds the wanted partition size."""
    rows = spark.range(40_000).select(*[
        F.lit("2031-01-01").alias(f.name) if f.name == "ingested_at" else
        F.lit("20310101_000000").alias(f.name) if f.name == "run_id" else
        F.when(F.col("id") >= 0, "board").alias(f.name) if f.name == "source_name" else
        F.sha2(F.concat(F.lit(f.name), F.col("id").cast("string")), 256).alias(f.name) for f in RAW_LAYER.fields])
    root = fresh_dir(spark, "large-run")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        RawLake(root).write_runs(rows)
    finally:
        spark.conf.set(size, before)
    written = RawLake(root).read(spark)
    assert written.count() == 40_000
    assert written.select(F.input_file_name()).distinct().count() > 1
