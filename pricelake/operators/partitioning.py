"""Spreading row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *key: str) -> DataFrame:
    """``df`` hashed on ``key`` over the cluster's cores, or over as many
    partitions as it has if those are more.  It is shuffled however many it has:
    Spark cuts a Parquet file by its bytes, but the rows of a row group all go to
    one of the pieces, so a file in many pieces can still be the work of one task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()), *key)


def settled(value: Column) -> Column:
    """``value``, worked out once and where it stands.  Spark copies the expression
    of a column into filters on it and moves those ahead of a shuffle; costly parsing
    would be done twice, the first time before it is spread.  It leaves values alone
    that depend on the partition, as this one seems to."""
    return F.when(F.spark_partition_id() >= 0, value)
