"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.session import fresh_dir


class Staging:
    """Writes intermediate frames as Parquet under a new folder of the shared
    checkpoint folder and reads them back.

    A frame that several later steps read is computed once, its lineage ends
    at the files, and any executor can reread them.  Later jobs read the
    files lazily, so the folder stays until the checkpoint folder is cleaned.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/table-{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
