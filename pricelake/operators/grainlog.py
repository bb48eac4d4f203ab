"""A fact table kept as a log of per-grain winners.

Each commit writes only what one batch contributes: its winners (per
grain, the row with the greatest order) and ids for the grains it sees for
the first time, numbered above every id handed out before.  The table is
one reduction over all winners joined to the ids.  Because "greatest
order wins" is commutative and idempotent, commits may come in any order
or be repeated, and a grain's id never changes once assigned.  A commit
costs about its own batch, not the size of the table.  :meth:`GrainLog.compact`
folds the commits so far into one, so that readers and later commits do
not reduce an ever longer history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.parsing import record_number, to_price
from pricelake.operators.cleaning import to_processed
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.sequence import number_rows
from pricelake.schemas import FACT, FACT_COLUMNS, GRAIN
from pricelake.sources.lake import path_exists
from pricelake.operators.warehouse import global_region_id

ORDER = ["_run_date", "_run_id", "_num"]
VALUES = [c for c in FACT_COLUMNS if c not in GRAIN and c != "observation_id"]
_LOG = "key long, winners string, ids string, note string"


def fact_candidates(raw: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Raw rows cleaned into fact rows stamped with their run's collection
    time, plus their replay order."""
    clean = to_processed(raw, extra=["collected_at"])
    gid = global_region_id(region_dim)
    dim = broadcast_if_small(commodity_dim.select("commodity_code", "commodity_id"))
    return clean.join(dim, "commodity_code").select(
        F.col("commodity_id").cast("long"), F.lit(gid).cast("long").alias("region_id"),
        "price_month", to_price("price_value").alias("price_value"), "currency_code", "unit",
        "source_system", "source_url", F.try_to_timestamp("collected_at").alias("ingested_at"),
        "source_record_id", F.col("ingested_at").alias("_run_date"),
        F.col("run_id").alias("_run_id"), record_number("source_record_id").alias("_num"))


def best_per_grain(rows: DataFrame, each_run: bool = False) -> DataFrame:
    """Per grain (and run), the row with the greatest (run, record number),
    values breaking ties so the choice is deterministic."""
    keys = [*GRAIN, *(ORDER[:2] if each_run else [])]
    best = F.max(F.struct(*[F.col(c) for c in [*ORDER, *VALUES] if c not in keys])).alias("_b")
    return rows.groupBy(*keys).agg(best).select(*keys, "_b.*")


class GrainLog:
    """Commits of fact rows (grain, values and order columns) under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def entries(self, spark: SparkSession) -> list:
        """Committed entries, first commit of a key only, in key order."""
        if not path_exists(spark, self.log_path):
            return []
        log = spark.read.schema(_LOG).parquet(self.log_path)
        return (log.groupBy("key").agg(F.min(F.struct("winners", "ids", "note")).alias("e"))
                   .select("key", "e.*").orderBy("key").collect())

    @property
    def compactions_path(self) -> str:
        return f"{self.root}/_compactions"

    def _base(self, spark: SparkSession):
        """The latest compaction: (commits up to this key are folded in,
        its winners path, its ids path), or None."""
        if not path_exists(spark, self.compactions_path):
            return None
        row = (spark.read.schema("upto long, winners string, ids string")
                    .parquet(self.compactions_path).orderBy(F.col("upto").desc()).first())
        return (row["upto"], row["winners"], row["ids"]) if row else None

    def _live(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Winner and id paths a reader needs: the latest compaction plus
        the commits after it."""
        base = self._base(spark)
        entries = self.entries(spark)
        upto = base[0] if base else None
        later = [e for e in entries if upto is None or e["key"] > upto]
        winners = ([base[1]] if base else []) + [e["winners"] for e in later]
        ids = ([base[2]] if base else []) + [e["ids"] for e in later]
        return winners, ids

    def compact(self, spark: SparkSession) -> None:
        """Fold every commit so far into one set of winners and ids, so
        readers and later commits no longer reduce the whole history."""
        entries = self.entries(spark)
        if not entries:
            return
        upto = entries[-1]["key"]
        base = self._base(spark)
        if base and base[0] >= upto:
            return
        winners, ids = self._live(spark)
        path = f"{self.root}/compaction={upto:09d}-{uuid.uuid4().hex[:12]}"
        best_per_grain(spark.read.parquet(*winners)).write.parquet(f"{path}/winners")
        spark.read.parquet(*ids).write.parquet(f"{path}/ids")
        (spark.createDataFrame([(upto, f"{path}/winners", f"{path}/ids")],
                               "upto long, winners string, ids string")
              .coalesce(1).write.mode("append").parquet(self.compactions_path))

    def committed(self, spark: SparkSession, key: int) -> bool:
        return any(e["key"] == key for e in self.entries(spark))

    def commit(self, spark: SparkSession, key: int, rows: DataFrame, note: str = "") -> None:
        """Write ``rows``'s winners and new ids, then log them under ``key``."""
        attempt = f"{self.root}/key={key:09d}/attempt={uuid.uuid4().hex[:12]}"
        best_per_grain(rows).write.parquet(f"{attempt}/winners")
        winners = spark.read.parquet(f"{attempt}/winners")
        _, id_paths = self._live(spark)
        if id_paths:
            seen = spark.read.parquet(*id_paths)
            start = (seen.agg(F.max("observation_id")).first()[0] or 0) + 1
            new = winners.select(*GRAIN).join(seen.select(*GRAIN), GRAIN, "left_anti")
        else:
            start, new = 1, winners.select(*GRAIN)
        number_rows(new, GRAIN, "observation_id", start=start).write.parquet(f"{attempt}/ids")
        (spark.createDataFrame([(key, f"{attempt}/winners", f"{attempt}/ids", note)], _LOG)
              .coalesce(1).write.mode("append").parquet(self.log_path))

    def table(self, spark: SparkSession) -> DataFrame:
        """The fact table after every commit."""
        winner_paths, id_paths = self._live(spark)
        if not winner_paths:
            return spark.createDataFrame([], FACT)
        winners = spark.read.parquet(*winner_paths)
        ids = spark.read.parquet(*id_paths)
        return best_per_grain(winners).join(ids, GRAIN).select(*FACT_COLUMNS)
