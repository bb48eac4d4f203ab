"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import _col

# Day number of 1970-01-01 when 0001-01-01 (proleptic Gregorian) is day 1.
EPOCH_ORDINAL = 719163


def ordinal_day(c) -> Column:
    """Proleptic Gregorian ordinal of a date (0001-01-01 is day 1)."""
    return (F.datediff(_col(c), F.lit("1970-01-01").cast("date")) + EPOCH_ORDINAL).cast("int")


def month_floor(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")
