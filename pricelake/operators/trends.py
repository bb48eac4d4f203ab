"""Monthly means, month-over-month change, activity and top-k rankings.

Facts are aggregated *before* they meet the dimensions: the partial
aggregate shrinks them to one row per (commodity id, month) on the map
side, and only that small result is joined to the code lookup.  Means are
exact: price units are summed as integers and rounded once, half away from
zero, so results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import month_floor
from pricelake.functions.numeric import pct_change_units, rounded_mean_units
from pricelake.functions.parsing import price_units, units_to_price


def _mean_aggs() -> list[Column]:
    return [F.sum("_u").alias("_s"), F.count("_u").alias("_n")]


def _fact_units(facts: DataFrame, *keys: Column) -> DataFrame:
    return facts.select(*keys, price_units("price_value").alias("_u"))


def _codes(commodity_dim: DataFrame) -> DataFrame:
    return commodity_dim.select("commodity_id", "commodity_code")


def _regions(region_dim: DataFrame) -> DataFrame:
    return region_dim.select("region_id", "region_code")


def monthly_average(facts: DataFrame, commodity_dim: DataFrame,
                    by_region: bool = False, region_dim: DataFrame | None = None,
                    keep_units: bool = False) -> DataFrame:
    """Mean price per commodity code (and region code) and month.

    ``avg_price`` is NUMERIC(14, 4), rounded once half away from zero.  Fact
    rows whose ids are missing from a dimension are left out.
    """
    keys = [F.col("commodity_id")]
    if by_region:
        keys.append(F.col("region_id"))
    keys.append(month_floor("price_month").alias("month_ref"))
    group_cols = ["commodity_id"] + (["region_id"] if by_region else []) + ["month_ref"]
    agg = _fact_units(facts, *keys).groupBy(*group_cols).agg(*_mean_aggs())
    joined = agg.join(_codes(commodity_dim), "commodity_id")
    out_keys = ["commodity_code"]
    if by_region:
        joined = joined.join(_regions(region_dim), "region_id")
        out_keys.append("region_code")
    out = joined.select(*out_keys, "month_ref",
                        rounded_mean_units("_s", "_n").alias("_avg_units"))
    out = out.withColumn("avg_price", units_to_price("_avg_units"))
    return out if keep_units else out.drop("_avg_units")


def with_previous_month(monthly: DataFrame, series_keys: list[str]) -> DataFrame:
    """Add ``prev_month_avg_price`` (previous present month of the series;
    gaps are skipped, NULL for the first) and ``mom_pct_change``.

    Needs the ``_avg_units`` column of :func:`monthly_average` with
    ``keep_units=True``.  The window runs over monthly rows, at most one per
    series and month, so its partitions stay small.
    """
    w = Window.partitionBy(*series_keys).orderBy("month_ref")
    return (monthly.withColumn("_prev_units", F.lag("_avg_units").over(w))
                   .withColumn("prev_month_avg_price", units_to_price("_prev_units"))
                   .withColumn("mom_pct_change", pct_change_units("_avg_units", "_prev_units"))
                   .drop("_avg_units", "_prev_units"))


def monthly_sums(facts: DataFrame) -> DataFrame:
    """Per commodity id and month: exact sum of price units and count.
    Sums and counts add up, so partial results (e.g. of a stream) merge."""
    keys = [F.col("commodity_id"), month_floor("price_month").alias("month_ref")]
    return _fact_units(facts, *keys).groupBy("commodity_id", "month_ref").agg(*_mean_aggs())


def change_sums(sums: DataFrame, taken: DataFrame, added: DataFrame) -> DataFrame:
    """:func:`monthly_sums` after some fact rows were replaced: without what the
    ``taken`` rows had added, and with what the ``added`` ones add.  The sums are
    integers, so the result equals a computation from all rows."""
    minus = taken.select("commodity_id", "month_ref", (-F.col("_s")).alias("_s"), (-F.col("_n")).alias("_n"))
    return (sums.unionByName(minus).unionByName(added).groupBy("commodity_id", "month_ref")
                .agg(F.sum("_s").cast(sums.schema["_s"].dataType).alias("_s"), F.sum("_n").alias("_n")).where("_n > 0"))


def change_from_sums(sums: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """:func:`monthly_change` from the output of :func:`monthly_sums`."""
    monthly = (sums.join(_codes(commodity_dim), "commodity_id")
                   .select("commodity_code", "month_ref",
                           rounded_mean_units("_s", "_n").alias("_avg_units"))
                   .withColumn("avg_price", units_to_price("_avg_units")))
    return (with_previous_month(monthly, ["commodity_code"])
            .select("commodity_code", "month_ref", "avg_price",
                    "prev_month_avg_price", "mom_pct_change")
            .orderBy("commodity_code", "month_ref"))


def monthly_change(facts: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Mean per commodity and month with the previous present month's mean
    and the percentage change, ordered by commodity and month."""
    monthly = monthly_average(facts, commodity_dim, keep_units=True)
    return (with_previous_month(monthly, ["commodity_code"])
            .select("commodity_code", "month_ref", "avg_price",
                    "prev_month_avg_price", "mom_pct_change")
            .orderBy("commodity_code", "month_ref"))


def monthly_change_by_region(facts: DataFrame, commodity_dim: DataFrame,
                             region_dim: DataFrame) -> DataFrame:
    """As :func:`monthly_change`, per commodity and region."""
    monthly = monthly_average(facts, commodity_dim, by_region=True,
                              region_dim=region_dim, keep_units=True)
    return (with_previous_month(monthly, ["commodity_code", "region_code"])
            .select("commodity_code", "region_code", "month_ref", "avg_price",
                    "prev_month_avg_price", "mom_pct_change")
            .orderBy("commodity_code", "region_code", "month_ref"))


def previous_month_price(facts: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Monthly average next to the previous present month's average."""
    return (monthly_change(facts, commodity_dim)
            .select("commodity_code", "month_ref", "avg_price", "prev_month_avg_price"))


def series_pct_change(facts: DataFrame) -> DataFrame:
    """Per fact row: the previous present month's price of its series
    (commodity, region, source) and the change in percent, two decimals."""
    w = Window.partitionBy("commodity_id", "region_id", "source_system").orderBy("price_month")
    return (facts.select("observation_id", "commodity_id", "region_id", "source_system",
                         "price_month", "price_value",
                         price_units("price_value").cast("long").alias("_u"))
                 .withColumn("_p", F.lag("_u").over(w))
                 .select("observation_id",
                         units_to_price("_p").alias("prev_price"),
                         pct_change_units("_u", "_p").alias("pct_change")))


def trailing_months(facts: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Fact rows from the first day of the month twelve months before
    ``as_of`` (default: today) onward, with no upper bound.  The cutoff is a
    literal, so it reaches the Parquet scan as a pushed filter."""
    as_of = as_of or dt.date.today()
    cutoff = _months_back(as_of.replace(day=1), 12)
    return facts.where(F.col("price_month") >= F.lit(cutoff))


def _months_back(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) - months
    return dt.date(total // 12, total % 12 + 1, 1)


def activity_by_commodity(facts: DataFrame, commodity_dim: DataFrame,
                          count_name: str = "obs_count", mean_name: str = "avg_price") -> DataFrame:
    """Row count and exact four-decimal mean price per commodity code."""
    agg = _fact_units(facts, F.col("commodity_id")).groupBy("commodity_id").agg(*_mean_aggs())
    return (agg.join(_codes(commodity_dim), "commodity_id")
               .select("commodity_code", F.col("_n").alias(count_name),
                       units_to_price(rounded_mean_units("_s", "_n")).alias(mean_name)))


def top_k(facts: DataFrame, commodity_dim: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` commodities by count, then mean, then code."""
    return (activity_by_commodity(facts, commodity_dim)
            .orderBy(F.col("obs_count").desc(), F.col("avg_price").desc(), "commodity_code")
            .limit(k))


def top_commodities(facts: DataFrame, commodity_dim: DataFrame,
                    as_of: dt.date | None = None, k: int = 5) -> DataFrame:
    """The ``k`` commodities with the most observations in the trailing
    window, with their mean price there."""
    recent = trailing_months(facts, as_of)
    return (activity_by_commodity(recent, commodity_dim, "obs_count_last_12m", "avg_price_last_12m")
            .orderBy(F.col("obs_count_last_12m").desc(), F.col("avg_price_last_12m").desc(),
                     "commodity_code")
            .limit(k))


def rebased_index(facts: DataFrame, commodity_dim: DataFrame, base_from: int = 2014,
                  base_to: int = 2016) -> DataFrame:
    """Monthly mean price per commodity rebased so that the mean of its
    monthly means over the base years (inclusive) is 100.

    ``index_value`` = avg_price / base mean * 100, rounded once, half away
    from zero, to two decimals, from the integer units of the rounded
    monthly means; NULL when a commodity has no base month or its base mean
    is zero.  The base is one row per commodity, joined back to its months.
    """
    monthly = monthly_average(facts, commodity_dim, keep_units=True)
    in_base = (F.year("month_ref") >= base_from) & (F.year("month_ref") <= base_to)
    base = (monthly.where(in_base).groupBy("commodity_code")
                   .agg(F.sum("_avg_units").alias("_bs"), F.count(F.lit(1)).alias("_bn")))
    joined = monthly.join(base, "commodity_code", "left")
    # index in hundredths = a * 100 * 100 * n / s, rounded half away from zero
    num = F.col("_avg_units").cast("decimal(38,0)") * F.lit(10000) * F.col("_bn")
    den = F.col("_bs").cast("decimal(38,0)")
    hundredths = F.expr("(2 * abs(_num) + abs(_den)) div (2 * abs(_den))") * F.signum("_num")
    return (joined.withColumn("_num", num).withColumn("_den", den)
                  .withColumn("index_value",
                              F.when(F.col("_den") > 0, hundredths.cast("double") / F.lit(100.0)))
                  .select("commodity_code", "month_ref", "avg_price", "index_value")
                  .orderBy("commodity_code", "month_ref"))


def curated_monthly_prices(facts: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Monthly mean of each series (commodity, region, currency and unit), with
    its change from the previous present month and from twelve months before.
    Rows without a dimension entry are left out."""
    series = ["commodity_code", "region_code", "currency_code", "unit"]
    priced = (facts.join(_codes(commodity_dim), "commodity_id").join(_regions(region_dim), "region_id")
                   .select(*series, month_floor("price_month").alias("month_ref"), "source_system",
                           price_units("price_value").alias("_u")))
    monthly = (priced.groupBy(*series, "month_ref").agg(F.countDistinct("source_system").alias("sources"), *_mean_aggs())
                     .withColumn("_mean", rounded_mean_units("_s", "_n"))
                     .withColumn("_month", F.year("month_ref") * 12 + F.month("month_ref")))
    by_month = Window.partitionBy(*series).orderBy("_month")
    return (monthly.withColumn("_before", F.lag("_mean").over(by_month))
                   .withColumn("_year_before", F.max("_mean").over(by_month.rangeBetween(-12, -12)))
                   .select(*series, "month_ref", "sources", units_to_price("_mean").alias("avg_price"),
                           pct_change_units("_mean", "_before").alias("mom_pct_change"),
                           pct_change_units("_mean", "_year_before").alias("yoy_pct_change")))
