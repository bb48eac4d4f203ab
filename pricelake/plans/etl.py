"""Cleaning jobs: raw records to the processed layer, and the single
cleaning rules shown one distinct input value at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.parsing import clean_price as clean_price_expr
from pricelake.functions.parsing import commodity_code, parse_month
from pricelake.functions.text import normalize_name
from pricelake.operators.cleaning import to_processed
from pricelake.schemas import PROCESSED_LAYER
from pricelake.session import fresh_dir
from pricelake.sources.lake import PROCESSED_RUN, ProcessedLake, only_runs
from pricelake.operators.quality import complete_runs
from pricelake.sources.runs import keep_latest_run
from pricelake.sources.tables import read_table


class EmptyInput(RuntimeError):
    """The raw layer, or a run chosen from it, holds no rows."""


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "raw_records")


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw commodity name with its normalised form."""
    names = _raw(spark, base_dir).select("commodity_name").distinct()
    return names.select("commodity_name", normalize_name("commodity_name").alias("normalized_name"))


def map_commodity_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw commodity name with its commodity code."""
    names = _raw(spark, base_dir).select("commodity_name").distinct()
    return names.select("commodity_name", commodity_code("commodity_name").alias("commodity_code"))


def clean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw price text (NULL included) with its clean value."""
    texts = _raw(spark, base_dir).select("price_text").distinct()
    return texts.select("price_text", clean_price_expr("price_text").alias("price_value"))


def parse_price_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct reference period that parses, with its month."""
    periods = _raw(spark, base_dir).select("ref_period").distinct()
    return (periods.select("ref_period", parse_month("ref_period").alias("price_month"))
                   .where(F.col("price_month").isNotNull()))


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw run cleaned into the processed layout."""
    return to_processed(_raw(spark, base_dir))


def latest_raw_runs(raw: DataFrame, manifests: DataFrame | None = None) -> DataFrame:
    """Rows of each feed's latest run; raises :class:`EmptyInput` when the
    layer holds no run.  With the ingestion log (``manifests``), only runs
    that finished count: a run without a manifest, or holding a different
    number of rows, is passed over until it is ingested again."""
    if raw.isEmpty():
        raise EmptyInput("the raw layer holds no run")
    eligible = None if manifests is None else complete_runs(raw, manifests)
    return keep_latest_run(raw, eligible_runs=eligible)


def scan_latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of each feed's latest raw run, repeats included."""
    return latest_raw_runs(_raw(spark, base_dir))


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The processed layer under its fixed schema."""
    return read_table(spark, base_dir, "processed_prices").select(
        *[f.name for f in PROCESSED_LAYER.fields])


def clean_latest_runs(raw: DataFrame, manifests: DataFrame | None = None) -> DataFrame:
    """Each feed's latest raw run cleaned into the processed layout."""
    return to_processed(latest_raw_runs(raw, manifests))


def etl_to_processed(raw: DataFrame, processed_root: str,
                     manifests: DataFrame | None = None) -> DataFrame:
    """Clean each feed's latest raw run (only finished runs when the
    ingestion log is given) and write it, as Parquet and CSV, under that
    run's partition values; returns the written rows read back.  A rerun
    replaces the same partitions."""
    spark = raw.sparkSession
    lake = ProcessedLake(processed_root)
    runs = lake.write_runs(clean_latest_runs(raw, manifests))
    return only_runs(lake.read(spark), runs, PROCESSED_RUN)


def etl_latest_raw_to_processed(spark: SparkSession, base_dir: str,
                                processed_root: str | None = None) -> DataFrame:
    """Clean each feed's latest raw run into a new processed layer (by
    default a fresh folder under the shared folder) and return its rows."""
    root = processed_root or fresh_dir(spark, "processed")
    return etl_to_processed(_raw(spark, base_dir), root)


def sink_processed_run(spark: SparkSession, base_dir: str,
                       processed_root: str | None = None) -> DataFrame:
    """Write the cleaned latest runs twice into one processed layer and
    return what it holds for those runs: a rerun replaces, not appends."""
    root = processed_root or fresh_dir(spark, "processed")
    etl_to_processed(_raw(spark, base_dir), root)
    return etl_to_processed(_raw(spark, base_dir), root)
