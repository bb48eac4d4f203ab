"""Cleaning raw records into the processed layout.

All rules are column expressions, so cleaning is one narrow stage with no
shuffle: names map to codes, price text becomes a non-negative double,
reference periods become month dates (rows that do not parse are dropped),
and defaults fill the lineage columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.parsing import DECIMAL_NUMBER, commodity_code, parse_month
from pricelake.functions.text import strip
from pricelake.schemas import (DEFAULT_CURRENCY, DEFAULT_REGION, DEFAULT_SOURCE_URL,
                               DEFAULT_UNIT)


def to_processed(raw: DataFrame, keep_run: bool = True, extra: list[str] = ()) -> DataFrame:
    """Raw layer rows to the processed layout (nine columns, then the run).

    Rows whose reference period does not parse are dropped; repeated rows
    stay.  The region is always ``GLOBAL``.  ``extra`` columns are carried
    through unchanged.
    """
    # Text is stripped and parsed once per row in its own projection; the
    # final projection only refers to the results.
    stripped = raw.select("*", strip("price_text").alias("_p"))
    parsed = stripped.select("*", parse_month("ref_period").alias("_month"),
                             F.when(F.col("_p").rlike(DECIMAL_NUMBER), F.col("_p").try_cast("double"))
                              .alias("_num"))
    cols = [
        commodity_code("commodity_name").alias("commodity_code"),
        F.lit(DEFAULT_REGION).alias("region_code"),
        F.col("_month").alias("price_month"),
        F.when(F.col("_num") > 0, F.col("_num")).otherwise(F.lit(0.0)).alias("price_value"),
        F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency_code"),
        F.coalesce(F.col("unit"), F.lit(DEFAULT_UNIT)).alias("unit"),
        F.col("source_name").alias("source_system"),
        F.coalesce(F.col("source_url"), F.lit(DEFAULT_SOURCE_URL)).alias("source_url"),
        F.col("record_id").alias("source_record_id"),
    ]
    if keep_run:
        cols += [F.col("ingested_at"), F.col("run_id")]
    cols += [F.col(c) for c in extra]
    return parsed.where(F.col("_month").isNotNull()).select(*cols)
