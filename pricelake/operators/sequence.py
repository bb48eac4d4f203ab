"""Numbering rows in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by the order keys,
each row is tagged with its partition and position inside it, and a small
table of per-partition counts (one row per partition) gives each
partition's starting offset.  The tagged rows are checkpointed to the
shared folder first, so the numbering is computed once and survives the
loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order_cols: list, name: str = "row_pos",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive longs from ``start`` in ``order_cols`` order.

    Rows that tie on every order column get consecutive numbers in an
    arbitrary order, so give a total order when the numbers must be stable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A per-row id as the last key lets range partitioning split rows that
    # tie on every order column (e.g. many exact copies), which would
    # otherwise all land in one partition.
    keys = [*order_cols, "_row"]
    tagged = (df.withColumn("_row", F.monotonically_increasing_id())
                .repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .drop("_row")
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                        F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, safe to order in one task.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return (numbered.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")
                                       + F.lit(start)).cast("long"))
                    .drop("_pid", "_mid", "_off", "_first"))
