"""Exploration of the current processed rows: slices, summaries and the
data behind the dashboard's charts (bars, box plots, histogram, scatter,
line series).  Statistics ignore missing values; NaN counts as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import ordinal_day
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.quantiles import exact_quantiles
from pricelake.operators.sequence import number_rows


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _value(value: str):
    v = F.col(value).cast("double")
    return F.when(~F.isnan(v), v)


def slice_prices(df: DataFrame, commodities: list[str] | None = None,
                 regions: list[str] | None = None, year_from: int | None = None,
                 year_to: int | None = None) -> DataFrame:
    """Keep rows of the chosen codes and inclusive year range.

    ``None`` keeps everything for that filter; an empty list keeps nothing.
    The year range is written as a date range so it can be pushed to the
    scan.
    """
    if year_from is not None and year_to is not None and year_from > year_to:
        raise ValueError(f"year_from {year_from} is after year_to {year_to}")
    cond = F.lit(True)
    if commodities is not None:
        cond = cond & (F.col("commodity_code").isin(list(commodities)) if commodities else F.lit(False))
    if regions is not None:
        cond = cond & (F.col("region_code").isin(list(regions)) if regions else F.lit(False))
    if year_from is not None:
        cond = cond & (F.col("price_month") >= F.make_date(F.lit(year_from), F.lit(1), F.lit(1)))
    if year_to is not None:
        cond = cond & (F.col("price_month") < F.make_date(F.lit(year_to + 1), F.lit(1), F.lit(1)))
    return df.where(cond)


def slice_summary(df: DataFrame) -> DataFrame:
    """Row count, first and last month as 'YYYY-MM'."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.date_format(F.min("price_month"), "yyyy-MM").alias("first_month"),
                  F.date_format(F.max("price_month"), "yyyy-MM").alias("last_month"))


def filter_domains(df: DataFrame) -> DataFrame:
    """Sorted distinct commodities and regions, first and last year."""
    return df.agg(F.sort_array(F.collect_set("commodity_code")).alias("commodities"),
                  F.sort_array(F.collect_set("region_code")).alias("regions"),
                  F.year(F.min("price_month")).alias("min_year"),
                  F.year(F.max("price_month")).alias("max_year"))


def describe_prices(df: DataFrame, value: str = "price_value") -> DataFrame:
    """Count, mean, median, sample std (0.0 for one value), min and max."""
    v = _value(value)
    stats = df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                   F.stddev_samp(v).alias("_std"), F.min(v).alias("min"),
                   F.max(v).alias("max")).withColumn("_one", F.lit(1))
    med = exact_quantiles(df, [], value, {"median": 0.5}).withColumn("_one", F.lit(1))
    std = F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.col("_std"))
    return (stats.join(F.broadcast(med), "_one", "left")
                 .select(F.col("count").cast("long"), "mean", "median", std.alias("std"),
                         "min", "max"))


def describe_by_group(df: DataFrame, group_col: str = "commodity_code",
                      value: str = "price_value") -> DataFrame:
    """The same statistics per group; one value gives a NULL deviation."""
    v = _value(value)
    stats = df.groupBy(group_col).agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                                      F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                      F.max(v).alias("max"))
    med = broadcast_if_small(exact_quantiles(df, [group_col], value, {"median": 0.5}))
    return (stats.join(med, group_col, "left")
                 .select(group_col, "count", "mean", "median", "std", "min", "max"))


def price_statistics(df: DataFrame, group_col: str = "commodity_code", value: str = "price_value") -> DataFrame:
    """Every figure of :func:`slice_summary`, :func:`describe_prices` and
    :func:`describe_by_group`, with the quartiles, in two passes over the rows.

    One row per group, and one for all rows where ``overall`` is true.  That
    one is there for an empty table, too, with zero counts.
    """
    v, overall = _value(value), F.grouping(group_col) == 1
    std = F.when(overall & (F.count(v) == 1), F.lit(0.0)).otherwise(F.stddev_samp(v))
    stats = df.groupingSets([[group_col], []], group_col).agg(
        overall.alias("overall"), F.count(F.lit(1)).alias("row_count"),
        F.date_format(F.min("price_month"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("price_month"), "yyyy-MM").alias("last_month"),
        F.count(v).alias("count"), F.avg(v).alias("mean"), std.alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    found = exact_quantiles(df, [group_col], value, QUARTILES, overall="overall")
    figures = stats.alias("s").join(broadcast_if_small(found).alias("q"), F.expr(
        f"s.overall = q.overall AND s.{group_col} <=> q.{group_col}"), "left").select("s.*", *[f"q.{q}" for q in QUARTILES])
    always = df.sparkSession.range(1).select(F.lit(True).alias("overall"))
    whole = always.join(figures.where("overall"), "overall", "left").fillna(0, ["row_count", "count"])
    return figures.where("NOT overall").unionByName(whole)


def mean_price_ranking(df: DataFrame, group_col: str = "commodity_code",
                       value: str = "price_value") -> DataFrame:
    """Mean per group, ranked 1 for the highest (ties by code)."""
    means = df.groupBy(group_col).agg(F.avg(_value(value)).alias("mean_price"))
    # One row per group: the ranking window sees a small table.
    w = Window.orderBy(F.col("mean_price").desc_nulls_last(), F.col(group_col))
    return (means.withColumn("rank", F.row_number().over(w))
                 .orderBy("rank"))


def boxplot_summary(df: DataFrame, group_col: str = "commodity_code",
                    value: str = "price_value", k: float = 1.5, quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, whisker ends and the count of points beyond them.

    Whiskers end at the most extreme values inside the fences and never
    inside the box.  Values beyond the whiskers are exactly those beyond
    the fences, so one pass after the quartiles suffices.  ``quartiles`` gives
    each group's ``q1``, ``median`` and ``q3`` where they are known already.
    """
    q = broadcast_if_small(exact_quantiles(df, [group_col], value, QUARTILES) if quartiles is None
                           else quartiles.select(group_col, *QUARTILES))
    v = _value(value)
    rows = df.select(group_col, v.alias("_v")).where(F.col("_v").isNotNull()).join(q, group_col)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(k) * iqr
    hi = F.col("q3") + F.lit(k) * iqr
    agg = rows.groupBy(group_col, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("_lw"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("_uw"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("n_beyond"))
    return agg.select(group_col, "q1", "median", "q3",
                      F.least("_lw", "q1").alias("lower_whisker"),
                      F.greatest("_uw", "q3").alias("upper_whisker"),
                      F.col("n_beyond").cast("long"))


def price_histogram(df: DataFrame, value: str = "price_value", bins: int = 40) -> DataFrame:
    """Edges and counts of ``bins`` equal-width bins over [min, max].

    Bins are half-open except the last; a constant column uses value +- 0.5;
    empty bins are kept; no rows on empty input.  The one-row range is
    broadcast to the rows, and the bin list is generated from it.
    """
    v = _value(value)
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    rng = (rng.where(F.col("_mn").isNotNull())
              .select(F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                      F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
              .withColumn("_one", F.lit(1)))
    counts = (vals.withColumn("_one", F.lit(1)).join(F.broadcast(rng), "_one")
                  .select(F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")),
                                  F.lit(bins - 1)).cast("int").alias("bin"))
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    edges = rng.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
                       "_lo", "_w")
    return (edges.join(counts, "bin", "left")
                 .select(F.col("bin").cast("int"),
                         (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower_edge"),
                         (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper_edge"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
                 .orderBy("bin"))


def scatter_points(df: DataFrame) -> DataFrame:
    """(commodity, proleptic ordinal day of the month, price) points."""
    return df.select("commodity_code", ordinal_day("price_month").alias("ordinal_day"),
                     "price_value")


def ordered_series(df: DataFrame) -> DataFrame:
    """Rows in series order with ``row_pos`` from 1: commodity, month, then
    source, record id and price as tie breakers."""
    cols = ["commodity_code", "price_month", "price_value", "source_system", "source_record_id"]
    order = ["commodity_code", "price_month", "source_system", "source_record_id", "price_value"]
    return (number_rows(df.select(*cols), order, "row_pos")
            .select("row_pos", "commodity_code", "price_month", "price_value",
                    "source_system", "source_record_id"))


def outlier_report(flagged: DataFrame, limit: int = 200) -> DataFrame:
    """Flagged rows (``is_outlier``) in report order, first ``limit`` of
    them, each carrying the total number flagged (counted before the
    limit).  The limit is a distributed top-k."""
    hits = flagged.where(F.col("is_outlier"))
    total = hits.agg(F.count(F.lit(1)).alias("total_flagged")).withColumn("_one", F.lit(1))
    top = (hits.orderBy("commodity_code", "price_month", "source_system", "source_record_id",
                        "price_value")
               .limit(limit)
               .withColumn("_one", F.lit(1)))
    return (top.join(F.broadcast(total), "_one")
               .orderBy("commodity_code", "price_month", "source_system", "source_record_id", "price_value")
               .select("commodity_code", "region_code", "price_month", "price_value",
                       "currency_code", "total_flagged"))
