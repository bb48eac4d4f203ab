"""Exact rounding helpers.

Means and percentage changes are computed in integer units so that the
result is rounded once, half away from zero, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean_units(sum_units: str, count: str) -> Column:
    """Mean of integer units rounded half away from zero to a whole unit.

    ``sum_units`` and ``count`` name columns holding an exact sum and a row
    count (count > 0).  Returns a long, NULL when the count is 0 or NULL.
    """
    return F.when(
        F.col(count) > 0,
        F.signum(F.col(sum_units)).cast("long")
        * F.expr(f"(2 * abs(`{sum_units}`) + `{count}`) div (2 * `{count}`)"),
    )


def pct_change_units(cur_units: str, prev_units: str) -> Column:
    """(cur - prev) / prev * 100 rounded half away from zero to 2 decimals.

    Both inputs are integer unit counts (longs).  NULL when prev is NULL or 0.
    """
    num = f"(`{cur_units}` - `{prev_units}`)"
    den = f"abs(`{prev_units}`)"
    magnitude = F.expr(
        f"(20000 * cast(abs{num} as decimal(38,0)) + {den}) div (2 * {den})")
    sign = F.signum(F.col(cur_units) - F.col(prev_units)) * F.signum(F.col(prev_units))
    return F.when(
        F.col(prev_units).isNotNull() & (F.col(prev_units) != 0),
        (sign * magnitude).cast("double") / F.lit(100.0),
    )
