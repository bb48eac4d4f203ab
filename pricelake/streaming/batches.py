"""Exactly-once output for ``foreachBatch`` sinks.

Each micro-batch writes its result to a new attempt folder and then
appends ``(batch_id, path)`` to a commit log.  A batch found in the log is
skipped when the stream replays it after a restart; an attempt that died
before its log entry is simply never read.  Readers take only committed
paths, so a half-written attempt is never visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.lake import path_exists


class BatchLog:
    """Commit log of the micro-batches a sink has written."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self, spark: SparkSession) -> DataFrame | None:
        if not path_exists(spark, self.log_path):
            return None
        return spark.read.schema("batch_id long, path string").parquet(self.log_path)

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        log = self._log(spark)
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def new_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:09d}/attempt={uuid.uuid4().hex[:12]}"

    def commit(self, spark: SparkSession, batch_id: int, path: str) -> None:
        (spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
              .coalesce(1).write.mode("append").parquet(self.log_path))

    def paths(self, spark: SparkSession) -> list[str]:
        """Committed paths, oldest batch first (the first commit of a batch
        wins if it was ever logged twice)."""
        log = self._log(spark)
        if log is None:
            return []
        rows = log.groupBy("batch_id").agg(F.min("path").alias("path")).orderBy("batch_id").collect()
        return [r["path"] for r in rows]

    def latest(self, spark: SparkSession) -> str | None:
        paths = self.paths(spark)
        return paths[-1] if paths else None

    def read_all(self, spark: SparkSession, schema) -> DataFrame:
        """Union of every committed batch's rows."""
        paths = self.paths(spark)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)
