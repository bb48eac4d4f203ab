"""What every run of a feed said about a price: versions and revisions.

A run repeats its feed's whole history, so the raw layer holds each price many
times.  Both operators first take one price for each run, commodity and month,
then compare it with the run before in a window that holds one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.cleaning import to_processed
from pricelake.operators.quality import RUN, last_by_record_number
from pricelake.schemas import UNKNOWN_CODE
from pricelake.sources.runs import ordered_runs

PRICE_KEY = ["source_name", "commodity_code", "price_month"]


def prices_by_run(raw: DataFrame) -> DataFrame:
    """One cleaned price per run, commodity and month: that of the greatest
    record number, the highest one on ties."""
    clean = to_processed(raw).withColumnRenamed("source_system", "source_name")
    return last_by_record_number(clean, [*RUN, "commodity_code", "price_month"], ["price_value"], "source_record_id")


def price_vintages(raw: DataFrame) -> DataFrame:
    """One row per version of a price: the run that brought it and the run that
    brought the next.  A run without the month changes nothing, and a price
    that returns to an earlier value is a new version."""
    by_run = Window.partitionBy(*PRICE_KEY).orderBy("ingested_at", "run_id")
    price = F.col("price_value")
    before = F.lag(price).over(by_run)
    versions = (prices_by_run(raw).where(F.col("commodity_code") != UNKNOWN_CODE)
                                  .withColumn("_before", before)
                                  .where(F.col("_before").isNull() | (F.col("_before") != price)))
    return versions.select(
        *PRICE_KEY, F.row_number().over(by_run).alias("version"), "price_value",
        F.col("ingested_at").alias("from_ingested_at"), F.col("run_id").alias("from_run_id"),
        F.lead("ingested_at").over(by_run).alias("to_ingested_at"), F.lead("run_id").over(by_run).alias("to_run_id"))


def revision_summary(raw: DataFrame) -> DataFrame:
    """Per feed and month of revision: runs that changed a price of the run
    just before them, the prices changed, and their mean absolute change."""
    by_run = Window.partitionBy(*PRICE_KEY).orderBy(F.col("run_rank").desc())
    compared = (prices_by_run(raw).join(ordered_runs(raw).select(*RUN, "run_rank"), RUN)
                                  .withColumn("_rank_before", F.lag("run_rank").over(by_run))
                                  .withColumn("_change", F.abs(F.col("price_value") - F.lag("price_value").over(by_run))))
    revised = compared.where((F.col("_rank_before") == F.col("run_rank") + 1) & (F.col("_change") != 0))
    return (revised.groupBy("source_name", F.substring("ingested_at", 1, 7).alias("revision_month"))
                   .agg(F.countDistinct("run_rank").alias("revising_runs"), F.count(F.lit(1)).alias("revised_months"),
                        F.avg("_change").alias("mean_abs_change")))
