"""Rebuilding the fact table from the raw history.

Every kept raw run (source_name, ingested_at, run_id) is cleaned and reduced to
its winners: per grain, the row with the greatest record number.  Many runs at a
time are one step, and its written result is the checkpoint: a stopped replay goes
on with the next runs, and a run that arrives late is applied when it comes.  The upsert
keeps, per grain, the row of the last run containing it, so the fact table is
one reduction over all winners, in whatever order the runs were applied.  A run is
withdrawn by leaving its winners out.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from pricelake.operators.grainlog import best_per_grain, fact_candidates
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.warehouse import assign_surrogate_keys
from pricelake.schemas import FACT, FACT_COLUMNS, GRAIN
from pricelake.session import fresh_dir
from pricelake.sources.facts import FactStore
from pricelake.sources.lake import path_exists
from pricelake.sources.runs import latest_runs
from pricelake.sources.tables import read_table
from pricelake.streaming.batches import BatchLog

RUN = ["source_system", "_run_date", "_run_id"]
# Runs applied in one step.  A step has costs of its own, which a long history would
# pay often if steps were small.
STEP_RUNS = 20_000
WINNERS = StructType([f for f in FACT.fields if f.name != "observation_id"]
                     + [StructField("_run_date", StringType()), StructField("_run_id", StringType()),
                        StructField("_num", DecimalType(38, 0))])


class HistoryReplay:
    """Resumable replay of raw runs, kept under ``root``: the winners of each step,
    which count once the step stands in a log."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.steps = BatchLog(f"{self.root}/steps")

    def run(self, raw: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> int:
        """Apply the runs of ``raw`` that were not applied before, oldest
        first; returns their number.  Runs without a usable row leave nothing
        behind and are looked at again next time.

        Cleaned rows are first laid out by step, so that each reads its own only."""
        spark = raw.sparkSession
        rows = fact_candidates(raw, commodity_dim, region_dim)
        done = len(self.steps.paths(spark))
        if done:
            applied = self.steps.read_all(spark, WINNERS).select(*RUN).distinct()
            rows = rows.join(broadcast_if_small(applied), RUN, "left_anti").select(*rows.columns)
        work = f"{self.root}/staged-{uuid.uuid4().hex[:12]}"
        rows.select(*RUN).distinct().write.parquet(f"{work}/runs")
        runs = spark.read.parquet(f"{work}/runs")
        count = runs.count()
        # Every range of runs, in the order of their dates, is a step.
        dealt = runs.repartitionByRange(max(1, math.ceil(count / STEP_RUNS)), "_run_date", "_run_id", "source_system")
        dealt.withColumn("_step", F.spark_partition_id()).write.parquet(f"{work}/steps")
        steps = spark.read.parquet(f"{work}/steps")
        rows.join(broadcast_if_small(steps), RUN).write.partitionBy("_step").parquet(f"{work}/rows")
        staged = spark.read.schema(StructType([*WINNERS, StructField("_step", IntegerType())])).parquet(f"{work}/rows")
        for number, step in enumerate(r["_step"] for r in steps.select("_step").distinct().orderBy("_step").collect()):
            path = self.steps.new_path(done + number)
            best_per_grain(staged.where(F.col("_step") == step), each_run=True).write.parquet(path)
            self.steps.commit(spark, done + number, path)
        return count

    def withdrawn(self, spark: SparkSession) -> DataFrame:
        """The runs taken back so far."""
        path = f"{self.root}/withdrawn"
        schema = ", ".join(f"{c} string" for c in RUN)
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def withdraw(self, runs: DataFrame) -> None:
        """Take runs back.  Their winners stay on disk, but count no longer."""
        runs.select(*RUN).write.mode("append").parquet(f"{self.root}/withdrawn")

    def winners(self, spark: SparkSession) -> DataFrame:
        """What every applied run that wasn't taken back says about its grains."""
        rows = self.steps.read_all(spark, WINNERS)
        return rows.join(broadcast_if_small(self.withdrawn(spark)), RUN, "left_anti").select(*rows.columns)

    def kept(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written under a new name and read back, for steps that use them often."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Per grain, what the last run that has it says."""
        return self.kept(best_per_grain(self.winners(spark)), "table")

    def publish(self, spark: SparkSession, store: FactStore, latest: DataFrame | None = None) -> DataFrame:
        """Publish the fact table after every applied run.  Grains of the last
        snapshot keep their ids; new ones are numbered above them.  ``latest`` is
        given by callers that have it already."""
        known = store.read(spark)
        if known is None:
            known = spark.createDataFrame([], FACT)
        if latest is None:
            latest = self.latest(spark)
        rows = latest.join(assign_surrogate_keys(latest, known), GRAIN).select(*FACT_COLUMNS)
        return store.read(spark, store.publish(rows, note="rebuilt from raw history"))


def rebuild_fact_from_raw_history(spark: SparkSession, base_dir: str,
                                  fact_root: str | None = None) -> DataFrame:
    """The fact table rebuilt from every kept raw run, oldest first, and
    published as a snapshot.  Given the ``fact_root`` of a stopped replay, goes
    on after its last run."""
    replay, store = _replayed(spark, base_dir, fact_root)
    return replay.publish(spark, store)


def _replayed(spark: SparkSession, base_dir: str, fact_root: str | None) -> tuple[HistoryReplay, FactStore]:
    root = fact_root or fresh_dir(spark, "facts-history")
    replay = HistoryReplay(f"{root}/replay")
    replay.run(read_table(spark, base_dir, "raw_records"), read_table(spark, base_dir, "commodity_dim"),
               read_table(spark, base_dir, "region_dim"))
    return replay, FactStore(f"{root}/facts")


def withdraw_runs(spark: SparkSession, base_dir: str, runs: list[tuple[str, str, str]] | None = None,
                  fact_root: str | None = None) -> DataFrame:
    """Take back wrongly published raw runs, by default each feed's latest, and
    publish the fact table as it would be without them.

    Returns the fact rows whose values came from one of them, with the price
    taken back and the price and run that now count; those are NULL where no
    other run has the grain, and the fact row is gone.  ``runs`` are named by
    feed, ``ingested_at`` and ``run_id``; one that doesn't exist is an error and
    nothing changes.  The raw records stay as they are, and the replay under
    ``fact_root`` remembers what was withdrawn (see :func:`remaining_runs`).
    """
    raw = read_table(spark, base_dir, "raw_records")
    if runs is None:
        named = latest_runs(raw)
    else:
        named = spark.createDataFrame(runs, "source_name string, ingested_at string, run_id string").distinct()
        unknown = named.join(raw, named.columns, "left_anti").first()
        if unknown:
            raise ValueError(f"there is no raw run {tuple(unknown)}")
    replay, store = _replayed(spark, base_dir, fact_root)
    named = replay.kept(named.toDF(*RUN), "named")
    latest = replay.latest(spark)
    if store.current_version(spark) is None:
        replay.publish(spark, store, latest)
    gone = replay.kept(latest.join(broadcast_if_small(named), RUN, "left_semi").select(*latest.columns), "before")
    replay.withdraw(named)
    # Other grains keep the row they have, so only these are looked up in the history again.
    now = replay.kept(best_per_grain(replay.winners(spark).join(gone.select(*GRAIN), GRAIN, "left_semi")), "restored")
    others = latest.join(broadcast_if_small(named), RUN, "left_anti").select(*latest.columns)
    replay.publish(spark, store, others.unionByName(now))
    gone = gone.select(*GRAIN, F.col("price_value").alias("withdrawn_price"))
    now = now.select(
        *GRAIN, F.col("price_value").alias("restored_price"), F.col("_run_date").alias("restored_ingested_at"),
        F.col("_run_id").alias("restored_run_id"))
    codes = broadcast_if_small(read_table(spark, base_dir, "commodity_dim").select("commodity_id", "commodity_code"))
    return gone.join(now, GRAIN, "left").join(codes, "commodity_id").select(
        "commodity_code", "price_month", "source_system", "withdrawn_price", "restored_price", "restored_ingested_at",
        "restored_run_id")


def remaining_runs(raw: DataFrame, replay: HistoryReplay) -> DataFrame:
    """Raw records without those of withdrawn runs, for choosing the latest run."""
    withdrawn = replay.withdrawn(raw.sparkSession).toDF("source_name", "ingested_at", "run_id")
    return raw.join(broadcast_if_small(withdrawn), withdrawn.columns, "left_anti").select(*raw.columns)
