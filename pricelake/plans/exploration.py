"""Dashboard jobs over the current processed rows (each source's latest
processed run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import explore, outliers
from pricelake.session import ensure_checkpoint_dir
from pricelake.sources.runs import keep_latest_run
from pricelake.sources.tables import read_table


def current_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed rows of each source system's latest run, repeats kept."""
    return keep_latest_run(read_table(spark, base_dir, "processed_prices"), "source_system")


def iqr_outlier_mask(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Current prices flagged against the whole column's fences."""
    return (outliers.iqr_outlier_mask(current_processed(spark, base_dir), "price_value", k)
            .select("source_system", "source_record_id", "price_value", "is_outlier"))


def mark_outliers_iqr(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Current rows flagged against their commodity's own fences."""
    return (outliers.mark_outliers_iqr(current_processed(spark, base_dir), "commodity_code",
                                       "price_value", k)
            .select("commodity_code", "price_month", "source_system", "source_record_id",
                    "price_value", "is_outlier"))


def describe_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six statistics of current prices, one row."""
    return explore.describe_prices(current_processed(spark, base_dir))


def describe_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six statistics of current prices per commodity."""
    return explore.describe_by_group(current_processed(spark, base_dir)).orderBy("commodity_code")


def mean_price_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean current price per commodity, ranked highest first."""
    return explore.mean_price_ranking(current_processed(spark, base_dir))


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter choices: commodities, regions, first and last year."""
    return explore.filter_domains(current_processed(spark, base_dir))


def slice_prices(spark: SparkSession, base_dir: str, commodities=None, regions=None,
                 year_from=None, year_to=None) -> DataFrame:
    """Current rows of chosen commodities, regions and years."""
    return explore.slice_prices(current_processed(spark, base_dir), commodities, regions,
                                year_from, year_to)


def slice_summary(spark: SparkSession, base_dir: str, commodities=None, regions=None,
                  year_from=None, year_to=None) -> DataFrame:
    """Row count and first and last month of a slice."""
    return explore.slice_summary(slice_prices(spark, base_dir, commodities, regions,
                                              year_from, year_to))


def boxplot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers per commodity."""
    return explore.boxplot_summary(current_processed(spark, base_dir)).orderBy("commodity_code")


def price_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of current prices."""
    return explore.price_histogram(current_processed(spark, base_dir), "price_value", bins)


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-by-price scatter points."""
    return explore.scatter_points(current_processed(spark, base_dir))


def ordered_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows numbered in series order."""
    return explore.ordered_series(current_processed(spark, base_dir))


def outlier_report(spark: SparkSession, base_dir: str, limit: int = 200) -> DataFrame:
    """Number of per-commodity outliers and the first ``limit`` of them."""
    flagged = outliers.mark_outliers_iqr(current_processed(spark, base_dir))
    return explore.outlier_report(flagged, limit)


def dashboard_exploration(spark: SparkSession, base_dir: str, commodities=None, regions=None,
                          year_from=None, year_to=None) -> DataFrame:
    """The dashboard's panels over one slice, as a long table.

    The slice is written once and feeds every panel: metrics, the line chart's
    monthly series, means, box plots, histogram, statistics (of the whole slice,
    without a code, and of each commodity), scatter points, the outlier counts
    and the outlier list (first 200).  All statistics come from one table of
    figures by commodity.  Each output row is ``(panel, commodity_code, item,
    value)``; for the series ``item`` is the month, for scatter points the day's
    number, for the outlier list the month and region.  The metrics give the
    first and last month as numbers (202403).
    """
    ensure_checkpoint_dir(spark)
    sl = slice_prices(spark, base_dir, commodities, regions, year_from, year_to).select(
        "commodity_code", "region_code", "price_month", "price_value", "currency_code", "source_system",
        "source_record_id").checkpoint()
    figures = explore.price_statistics(sl).checkpoint()
    whole, groups = figures.where("overall"), figures.where("NOT overall")

    def rows(df, panel, code, items):
        code_col = F.col(code) if code else F.lit(None).cast("string")
        return df.select(F.lit(panel).alias("panel"), code_col.alias("commodity_code"),
                         F.explode(F.map_from_arrays(
                             F.array(*[F.lit(i) for i in items]),
                             F.array(*[F.col(i).cast("double") for i in items]))).alias("item", "value"))

    summary = whole.select(
        "row_count", *[F.replace(F.col(c), F.lit("-"), F.lit("")).alias(c) for c in ("first_month", "last_month")])
    series = (sl.groupBy("commodity_code", F.date_format("price_month", "yyyy-MM").alias("item"))
                .agg(F.avg(F.when(~F.isnan("price_value"), F.col("price_value"))).alias("value"))
                .select(F.lit("series").alias("panel"), "commodity_code", "item", "value"))
    flagged = explore.outlier_report(outliers.mark_outliers_iqr(sl, quartiles=groups)).checkpoint()
    listed = flagged.select(
        F.lit("outlier").alias("panel"), "commodity_code",
        F.concat_ws(" ", F.date_format("price_month", "yyyy-MM"), "region_code").alias("item"),
        F.col("price_value").alias("value"))
    parts = [
        rows(summary, "metrics", None, ["row_count", "first_month", "last_month"]),
        series, listed,
        rows(explore.mean_price_ranking(groups.withColumnRenamed("mean", "price_value")), "mean_price", "commodity_code",
             ["mean_price", "rank"]),
        rows(explore.boxplot_summary(sl, quartiles=groups), "box", "commodity_code",
             ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_beyond"]),
        rows(explore.price_histogram(sl).withColumn("code", F.format_string("bin_%02d", "bin")),
             "histogram", "code", ["lower_edge", "upper_edge", "count"]),
        rows(figures, "stats", "commodity_code", ["count", "mean", "median", "std", "min", "max"]),
        explore.scatter_points(sl).select(
            F.lit("scatter").alias("panel"), "commodity_code", F.col("ordinal_day").cast("string").alias("item"),
            F.col("price_value").alias("value")),
        rows(flagged.groupBy("commodity_code").agg(F.count(F.lit(1)).alias("listed"),
                                            F.max("total_flagged").alias("total_flagged")),
             "outliers", "commodity_code", ["listed", "total_flagged"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
