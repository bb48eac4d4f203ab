"""Warehouse load jobs: from the current processed rows to the fact table.

The full load validates the conformed batch while it is staged, upserts it on
the grain, writes the parts of the fact table that it changes and publishes the
next snapshot once they are written, with the monthly report brought up to date.  The
other jobs expose the single steps of that load.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import warehouse as wh
from pricelake.operators.trends import change_from_sums
from pricelake.plans.exploration import current_processed
from pricelake.schemas import FACT_COLUMNS, GRAIN
from pricelake.session import fresh_dir
from pricelake.sources.facts import FactStore, parts_of
from pricelake.sources.tables import read_table


def _dims(spark, base_dir):
    return read_table(spark, base_dir, "commodity_dim"), read_table(spark, base_dir, "region_dim")


def resolve_commodity_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current processed rows with the commodity's surrogate id; unknown
    codes dropped."""
    cdim, _ = _dims(spark, base_dir)
    return (wh.resolve_commodity_key(current_processed(spark, base_dir), cdim)
              .select("commodity_id", "commodity_code", "price_month", "price_value",
                      "source_system", "source_record_id"))


def resolve_region_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current processed rows, all given the GLOBAL region id."""
    _, rdim = _dims(spark, base_dir)
    return (wh.resolve_region_key(current_processed(spark, base_dir), rdim)
              .select("region_id", "region_code", "commodity_code", "price_month",
                      "source_system", "source_record_id"))


def conform_fact(spark: SparkSession, base_dir: str,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Current processed rows shaped to the fact schema."""
    cdim, rdim = _dims(spark, base_dir)
    return wh.conform_fact(current_processed(spark, base_dir), cdim, rdim, loaded_at)


def seed_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commodity dimension after adding every processed code it lacks."""
    cdim, _ = _dims(spark, base_dir)
    codes = read_table(spark, base_dir, "processed_prices").select("commodity_code").distinct()
    candidates = codes.select("commodity_code", F.col("commodity_code").alias("display_name"),
                              F.lit(None).cast("string").alias("category"),
                              F.lit(None).cast("string").alias("notes"))
    return wh.seed_dimension(cdim, candidates, "commodity_code", "commodity_id")


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation ids for the grains of the conformed batch."""
    batch = wh.last_per_grain(conform_fact(spark, base_dir))
    facts = read_table(spark, base_dir, "price_facts")
    return wh.assign_surrogate_keys(batch, facts).select("observation_id", *GRAIN)


def validate_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint report of the conformed batch, unknown codes kept."""
    cdim, rdim = _dims(spark, base_dir)
    batch = wh.conform_fact(current_processed(spark, base_dir), cdim, rdim, keep_unknown=True)
    return wh.validate_constraints(batch, cdim, rdim)


def upsert_fact(spark: SparkSession, base_dir: str, fact_root: str | None = None) -> DataFrame:
    """The fact table after upserting the conformed batch, published as a
    new snapshot and read back."""
    facts = read_table(spark, base_dir, "price_facts")
    batch = conform_fact(spark, base_dir)
    store = FactStore(fact_root or fresh_dir(spark, "facts"))
    return upsert_into(store, facts, batch, batch.count(), _dims(spark, base_dir)[0]).facts


@dataclass
class LoadReport:
    """Outcome of a fact load."""
    version: int
    rows_submitted: int
    facts: DataFrame


def upsert_into(store: FactStore, facts: DataFrame, batch: DataFrame, submitted: int,
                commodity_dim: DataFrame) -> LoadReport:
    """Upsert ``batch`` and publish the next snapshot of ``store``.  Only the
    parts of the table that the batch has rows for are read and written.
    ``facts`` are the table as it was before the store's first snapshot."""
    spark = batch.sparkSession
    last = store.snapshot(spark)
    parts = last and parts_of(batch)
    current = store.read(spark, last.version, parts) if last else facts
    merged = wh.upsert_fact(current, batch, last_id=last.max_id if last else 0)
    version = store.publish(merged, parts, last.version if last else 0, monthly_report(commodity_dim), submitted)
    return LoadReport(version, submitted, store.read(spark, version))


def monthly_report(commodity_dim: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Makes the month-over-month report from a snapshot's monthly sums."""
    return lambda sums: change_from_sums(sums, commodity_dim)


def load_batch(store: FactStore, facts: DataFrame, batch: DataFrame, commodity_dim: DataFrame,
               region_dim: DataFrame) -> LoadReport:
    """Validate ``batch`` (conformed rows), upsert it and publish the result
    in ``store`` (see :func:`upsert_into`).  A violation raises
    :class:`~pricelake.operators.warehouse.ConstraintViolation` before any fact
    is written.  Rows submitted count the batch after key resolution,
    duplicates included."""
    staged, submitted = wh.stage_checked(batch, commodity_dim, region_dim)
    return upsert_into(store, facts, staged, submitted, commodity_dim)


def load_processed_into_fact(spark: SparkSession, base_dir: str,
                             fact_root: str | None = None,
                             loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the current processed rows into the fact table and return the
    published table."""
    cdim, rdim = _dims(spark, base_dir)
    facts = read_table(spark, base_dir, "price_facts")
    batch = wh.conform_fact(current_processed(spark, base_dir), cdim, rdim, loaded_at)
    store = FactStore(fact_root or fresh_dir(spark, "facts"))
    return load_batch(store, facts, batch, cdim, rdim).facts


def refresh_monthly_report(spark: SparkSession, base_dir: str, fact_root: str | None = None,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the current processed rows and list every figure of the monthly
    report that the load changed, with its old and new value.

    The report is stored and published together with the fact table, made from
    sums that the load adjusts, so neither is ever ahead of the other.  A month
    also counts as changed if only the month before it has another mean.  A batch
    that violates a constraint changes nothing, which gives no rows.
    """
    cdim, rdim = _dims(spark, base_dir)
    facts = read_table(spark, base_dir, "price_facts")
    store = FactStore(fact_root or fresh_dir(spark, "facts"))
    if store.current_version(spark) is None:
        store.publish(facts, report=monthly_report(cdim))
    batch = wh.conform_fact(current_processed(spark, base_dir), cdim, rdim, loaded_at)
    before = after = store.report(spark)
    with contextlib.suppress(wh.ConstraintViolation):
        version = load_batch(store, facts, batch, cdim, rdim).version
        before, after = store.report(spark, version - 1), store.report(spark, version)
    figures = ["avg_price", "mom_pct_change"]
    old = before.select("commodity_code", "month_ref", F.lit(True).alias("_known"),
                        *[F.col(c).alias(f"old_{c}") for c in figures])
    changed = functools.reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in figures])
    return (after.join(old, ["commodity_code", "month_ref"], "left").where(F.col("_known").isNull() | changed)
                 .select("commodity_code", "month_ref", "old_avg_price", F.col("avg_price").alias("new_avg_price"),
                         "old_mom_pct_change", F.col("mom_pct_change").alias("new_mom_pct_change")))


def cluster_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 table: str = "price_facts_clustered") -> DataFrame:
    """Rewrite the fact table by year, sorted by commodity, region and
    month, refresh its statistics, and return it read through ``table``, so
    that queries are planned with those statistics."""
    path = out_dir or fresh_dir(spark, "facts-clustered")
    path = f"{path.rstrip('/')}/price_facts"
    wh.cluster_fact(read_table(spark, base_dir, "price_facts"), path, table)
    return spark.table(table).select(*FACT_COLUMNS)
