"""Audit jobs over the raw layer, the processed layer and the fact table:
run inventory, data quality, revisions between runs, interrupted runs,
gaps in series, what a fact load would reject, and post-load checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import quality, vintages
from pricelake.plans.exploration import current_processed
from pricelake.sources.tables import read_table


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "raw_records")


def latest_run_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: its latest raw run, number of runs and that run's rows."""
    return quality.latest_run_per_source(_raw(spark, base_dir))


def raw_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw run: unusable prices, unparsable months, unknown names and
    exact repeats."""
    return quality.raw_quality_profile(_raw(spark, base_dir))


def run_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months revised, added or removed between each feed's last two runs."""
    return quality.run_revisions(_raw(spark, base_dir))


def restart_incomplete_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw runs to drop and ingest again: no manifest, no records, or a row
    count different from the manifest's."""
    return quality.restart_incomplete_runs(_raw(spark, base_dir),
                                           read_table(spark, base_dir, "ingest_log"))


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months missing strictly inside each fact series."""
    return quality.series_gaps(read_table(spark, base_dir, "price_facts"))


def fact_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current processed rows a fact load would drop or collapse."""
    return quality.fact_load_rejects(current_processed(spark, base_dir),
                                     read_table(spark, base_dir, "commodity_dim"))


def load_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each grain the current processed rows should load, checked against
    the stored fact row: MATCH, DIFFERENT or MISSING."""
    return quality.load_verification(current_processed(spark, base_dir),
                                     read_table(spark, base_dir, "price_facts"),
                                     read_table(spark, base_dir, "commodity_dim"),
                                     read_table(spark, base_dir, "region_dim"))


def approx_distinct_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct commodity names and periods per feed."""
    return quality.approx_distinct_series(_raw(spark, base_dir))


def feed_freshness(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days from each feed's latest complete raw run to ``as_of`` (today), to
    alert on feeds that stopped delivering."""
    return quality.feed_freshness(_raw(spark, base_dir), read_table(spark, base_dir, "ingest_log"),
                                  as_of or dt.date.today())


def revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many prices each feed's runs revised, by month, and by how much."""
    return vintages.revision_summary(_raw(spark, base_dir))


def price_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every price, to read prices as known after any run."""
    return vintages.price_vintages(_raw(spark, base_dir))


def unmapped_commodities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw names that never reach the warehouse, with a suggested code."""
    return quality.unmapped_commodities(_raw(spark, base_dir), read_table(spark, base_dir, "commodity_dim"))
