"""End-to-end pipelines composed from the jobs: the whole ETL from the raw
layer to the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import warehouse as wh
from pricelake.plans.etl import etl_to_processed
from pricelake.plans.warehouse import load_batch
from pricelake.session import fresh_dir
from pricelake.sources.facts import FactStore
from pricelake.sources.tables import read_table


def etl_pipeline(spark: SparkSession, base_dir: str, lake_root: str | None = None,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Take each feed's latest raw run, clean it into the processed layer
    (written under the run's partition values), then resolve keys,
    validate, upsert into the fact table and publish the new snapshot.
    Returns the published fact table."""
    root = (lake_root or fresh_dir(spark, "etl")).rstrip("/")
    processed = etl_to_processed(read_table(spark, base_dir, "raw_records"), f"{root}/processed")
    cdim = read_table(spark, base_dir, "commodity_dim")
    rdim = read_table(spark, base_dir, "region_dim")
    batch = wh.conform_fact(processed, cdim, rdim, loaded_at)
    facts = read_table(spark, base_dir, "price_facts")
    return load_batch(FactStore(f"{root}/facts"), facts, batch, cdim, rdim).facts
