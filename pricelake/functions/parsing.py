"""Parsing of raw price text, reference periods and record ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import _col, strip
from pricelake.schemas import COMMODITY_CODES, PRICE, UNKNOWN_CODE

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Anything else (NaN, '1,5', '0x1p3',
# '1d', 'n/a') is not a price.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# 'YYYY-MM' or 'YYYY-M' with a month from 1 to 12 and nothing else.
YEAR_MONTH = r"^[0-9]{4}-(?:0?[1-9]|1[0-2])\z"


def price_number(c) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def clean_price(c) -> Column:
    """Raw price text to a non-negative double; unusable or negative -> 0.0."""
    v = price_number(c)
    return F.when(v > 0, v).otherwise(F.lit(0.0))


def is_bad_price(c) -> Column:
    """True when the text is missing, not a decimal number, or negative."""
    v = price_number(c)
    return v.isNull() | F.isnan(v) | (v < 0)


def parse_month(c) -> Column:
    """'YYYY-MM' / 'YYYY-M' to the first day of the month; NULL otherwise."""
    s = _col(c)
    return F.when(
        s.rlike(YEAR_MONTH),
        F.make_date(F.substring_index(s, "-", 1).cast("int"),
                    F.substring_index(s, "-", -1).cast("int"),
                    F.lit(1)),
    )


def commodity_code(c) -> Column:
    """Map a raw commodity name through the six-entry code dictionary."""
    mapping = F.create_map(*[F.lit(x) for kv in COMMODITY_CODES.items() for x in kv])
    key = F.upper(strip(c))
    return F.coalesce(F.try_element_at(mapping, key), F.lit(UNKNOWN_CODE))


def record_number(c) -> Column:
    """The number after the last '_' of a record id (NULL when not a number),
    up to the 38 digits that a decimal holds."""
    tail = F.substring_index(_col(c), "_", -1)
    return F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("decimal(38,0)"))


def to_price(c) -> Column:
    """A double rounded half away from zero to a NUMERIC(14, 4) price.

    Values that do not fit the type become NULL instead of failing.
    """
    return _col(c).try_cast(PRICE)


def price_units(c) -> Column:
    """A NUMERIC(14, 4) price as an exact integer count of 0.0001 units."""
    return (_col(c) * F.lit(10000)).cast("decimal(18,0)")


def units_to_price(c) -> Column:
    """Inverse of :func:`price_units` for integer (long) unit counts."""
    return (_col(c).cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast(PRICE)
