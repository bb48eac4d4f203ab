"""Jobs that write a whole layer: the raw layer after stopped writes, and the
curated layer for outside use."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.quality import RUN, complete_runs, manifest_run_columns, superseded_runs
from pricelake.operators.trends import curated_monthly_prices
from pricelake.schemas import MANIFEST
from pricelake.session import fresh_dir
from pricelake.sources.lake import RawLake, only_runs
from pricelake.sources.tables import read_table


def recover_raw_layer(spark: SparkSession, base_dir: str, raw_root: str | None = None) -> DataFrame:
    """The raw layer with what its manifests vouch for, written to a new root.

    Records that a retry wrote again are kept once.  A run that then holds
    another number of records than its manifest names, or has none, is left out
    together with its manifest, so it can be ingested again.  The old layer is
    only read: a stop loses nothing, and readers move to the new root when the
    job has ended.
    """
    records, manifests = _sound_layer(spark, base_dir)
    lake = RawLake(raw_root or fresh_dir(spark, "raw"))
    lake.write_runs(records, manifests=manifests, staged=True)
    return lake.read(spark)


def _sound_layer(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct records of the runs that hold what their manifests name, and
    one manifest for each.  Repeats are looked for once, with each run's records
    together, and the distinct ones written for all later steps.  So is the list of
    sound runs: it is small, and sent to the records rather than they to it."""
    raw = read_table(spark, base_dir, "raw_records")
    root = fresh_dir(spark, "distinct")
    raw.repartition(*RUN).distinct().write.parquet(f"{root}/records")
    records = spark.read.schema(raw.schema).parquet(f"{root}/records")
    log = read_table(spark, base_dir, "ingest_log")
    complete_runs(records, log).write.parquet(f"{root}/sound")
    sound = broadcast_if_small(spark.read.parquet(f"{root}/sound"))
    fields = [f.name for f in MANIFEST.fields]
    largest = F.max(F.struct("row_count", *[f for f in fields if f != "row_count"])).alias("_m")
    manifests = (log.select("*", *manifest_run_columns()).join(sound, RUN, "left_semi")
                    .groupBy(*RUN).agg(largest).select("_m.*").select(*fields))
    return records.join(sound, RUN, "left_semi"), manifests


def archive_superseded_runs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Split the sound raw layer into runs still needed and an archive of those
    whose every month later runs of their feed hold as well.

    Both are written under ``root``, as ``raw`` and ``archive``, with the same
    partition values and each run's manifest; :func:`read_with_archive` reads them
    together.  The old layer is only read, so a stop loses no run, and readers
    move to the new one when the job has ended.  Returns one row for each run:
    its entries, how many of them no later run holds, and whether it is archived.
    """
    records, manifests = _sound_layer(spark, base_dir)
    root = (root or fresh_dir(spark, "archived")).rstrip("/")
    told = superseded_runs(records)
    told.write.parquet(f"{root}/runs")
    told = spark.read.schema(told.schema).parquet(f"{root}/runs")
    named = manifests.select("*", *manifest_run_columns())
    for layer, chosen in (("raw", told.where("NOT archived")), ("archive", told.where("archived"))):
        RawLake(f"{root}/{layer}").write_runs(only_runs(records, chosen, RUN),
                                              manifests=only_runs(named, chosen, RUN).select(*manifests.columns), staged=True)
    return told


def read_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """All runs that :func:`archive_superseded_runs` wrote under ``root``."""
    layers = [RawLake(f"{root}/{layer}").read(spark) for layer in ("raw", "archive")]
    return functools.reduce(DataFrame.unionByName, [layer for layer in layers if layer is not None])


def build_curated_layer(spark: SparkSession, base_dir: str, curated_root: str | None = None) -> DataFrame:
    """Monthly prices per series, written to a new folder of the curated layer."""
    path = f"{(curated_root or fresh_dir(spark, 'curated')).rstrip('/')}/monthly_prices.parquet"
    rows = curated_monthly_prices(read_table(spark, base_dir, "price_facts"),
                                  read_table(spark, base_dir, "commodity_dim"),
                                  read_table(spark, base_dir, "region_dim"))
    rows.write.parquet(path)
    return spark.read.parquet(path)
