"""Choosing runs: the latest run of each feed, and the current processed rows.

A run is ``(source, ingested_at, run_id)``; the latest run of a source is the
greatest ``(ingested_at, run_id)`` compared as text.  The per-source maxima
are computed with a partial aggregate (one small row per feed) and joined
back with a semi join; adaptive execution broadcasts that small side after
measuring it, so a feed holding a large share of the rows causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.joins import broadcast_if_small
from pricelake.schemas import RUN_COLUMNS


def latest_runs(df: DataFrame, source_col: str = "source_name",
                run_cols: list[str] = RUN_COLUMNS) -> DataFrame:
    """One row per source: its greatest run key."""
    best = F.max(F.struct(*[F.col(c) for c in run_cols])).alias("_run")
    return (df.groupBy(source_col).agg(best)
              .select(source_col, *[F.col("_run")[c].alias(c) for c in run_cols]))


def keep_latest_run(df: DataFrame, source_col: str = "source_name",
                    run_cols: list[str] = RUN_COLUMNS,
                    eligible_runs: DataFrame | None = None) -> DataFrame:
    """Rows of each source's latest run, unchanged, repeats kept.

    ``eligible_runs`` (columns source, ingested_at, run_id) restricts the
    choice, e.g. to runs whose manifest was written.
    """
    candidates = df.select(source_col, *run_cols)
    if eligible_runs is not None:
        candidates = candidates.join(eligible_runs, [source_col, *run_cols], "left_semi")
    # The condition holds for every run.  Spark prunes the partitions of a join's
    # large side only if the small side is filtered.
    named = candidates.where(F.col(run_cols[0]) >= "")
    latest = broadcast_if_small(latest_runs(named, source_col, run_cols))
    return df.join(latest, [source_col, *run_cols], "left_semi").select(*df.columns)


def ordered_runs(df: DataFrame, source_col: str = "source_name",
                 run_cols: list[str] = RUN_COLUMNS) -> DataFrame:
    """Distinct runs with ``run_rank`` (1 = latest) and ``runs`` per source.

    Works on the distinct run keys only, which grow with the number of runs,
    not with the number of records.
    """
    from pyspark.sql import Window

    runs = df.select(source_col, *run_cols).distinct()
    by_source = Window.partitionBy(source_col)
    order = by_source.orderBy(*[F.col(c).desc() for c in run_cols])
    return (runs.withColumn("run_rank", F.row_number().over(order))
                .withColumn("runs", F.count(F.lit(1)).over(by_source)))
