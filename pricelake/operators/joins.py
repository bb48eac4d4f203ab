"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast on the strength of
# a row count.  Beyond it the join is left to the planner (sort-merge, or a
# broadcast chosen by adaptive execution after measuring the side).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else
    ``df`` unchanged.  Counting stops after ``max_rows + 1`` rows, so the
    check costs little even when the side is large."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
