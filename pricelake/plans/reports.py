"""Warehouse reports over the fact table and its two dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import outliers, quantiles, seasons, trends
from pricelake.operators.joins import broadcast_if_small
from pricelake.sources.tables import read_table


def _facts(spark, base_dir):
    return read_table(spark, base_dir, "price_facts")


def _cdim(spark, base_dir):
    return read_table(spark, base_dir, "commodity_dim")


def _rdim(spark, base_dir):
    return read_table(spark, base_dir, "region_dim")


def monthly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per commodity and month, previous present month's mean and
    the percentage change between them."""
    return trends.monthly_change(_facts(spark, base_dir), _cdim(spark, base_dir))


def monthly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per commodity and month, four decimals."""
    return (trends.monthly_average(_facts(spark, base_dir), _cdim(spark, base_dir))
            .orderBy("commodity_code", "month_ref"))


def previous_month_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly average next to the previous present month's average."""
    return trends.previous_month_price(_facts(spark, base_dir), _cdim(spark, base_dir))


def pct_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact row, change against the series' previous present month."""
    return trends.series_pct_change(_facts(spark, base_dir))


def monthly_change_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean and change per commodity and region."""
    return trends.monthly_change_by_region(_facts(spark, base_dir), _cdim(spark, base_dir),
                                           _rdim(spark, base_dir))


def activity_by_commodity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation count and mean price per commodity."""
    return (trends.activity_by_commodity(_facts(spark, base_dir), _cdim(spark, base_dir))
            .orderBy("commodity_code"))


def top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most observed commodities over the whole table."""
    return trends.top_k(_facts(spark, base_dir), _cdim(spark, base_dir), k)


def top_commodities(spark: SparkSession, base_dir: str,
                    as_of: dt.date | None = None) -> DataFrame:
    """The five most observed commodities since twelve months before as_of."""
    return trends.top_commodities(_facts(spark, base_dir), _cdim(spark, base_dir), as_of)


def trailing_months(spark: SparkSession, base_dir: str,
                    as_of: dt.date | None = None) -> DataFrame:
    """Fact rows from twelve months before as_of's month onward."""
    return trends.trailing_months(_facts(spark, base_dir), as_of)


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with commodity and region codes (inner joins)."""
    facts = _facts(spark, base_dir)
    cdim = broadcast_if_small(_cdim(spark, base_dir).select("commodity_id", "commodity_code"))
    rdim = broadcast_if_small(_rdim(spark, base_dir).select("region_id", "region_code"))
    return (facts.join(cdim, "commodity_id").join(rdim, "region_id")
                 .select(*facts.columns, "commodity_code", "region_code"))


def group_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact q1 and q3 of price per commodity id."""
    return outliers.group_quartiles(_facts(spark, base_dir)).orderBy("commodity_id")


def join_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with their commodity's exact q1 and q3."""
    return (outliers.join_group_stats(_facts(spark, base_dir))
            .select("observation_id", "commodity_id", "price_value", "q1", "q3"))


def classify_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row labelled NEGATIVE_PRICE, IQR_OUTLIER or OK."""
    return (outliers.classify_anomaly(_facts(spark, base_dir))
            .select("observation_id", "anomaly_type"))


def price_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative or out-of-fence fact rows with codes and the anomaly type."""
    return outliers.price_anomalies(_facts(spark, base_dir), _cdim(spark, base_dir),
                                    _rdim(spark, base_dir))


def approx_group_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate q1, median and q3 per commodity id (rank error 0.01%)."""
    return quantiles.approx_quantiles(_facts(spark, base_dir), ["commodity_id"], "price_value",
                                      {"q1": 0.25, "median": 0.5, "q3": 0.75})


def rebased_monthly_index(spark: SparkSession, base_dir: str, base_from: int = 2014,
                          base_to: int = 2016) -> DataFrame:
    """Monthly mean per commodity as an index whose base-period mean is 100."""
    return trends.rebased_index(_facts(spark, base_dir), _cdim(spark, base_dir), base_from, base_to)


def seasonally_adjusted_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly prices of every series with and without their yearly swing."""
    return seasons.seasonally_adjusted(_facts(spark, base_dir), _cdim(spark, base_dir), _rdim(spark, base_dir))


def world_price_transmission(spark: SparkSession, base_dir: str) -> DataFrame:
    """How regional price changes follow those of the world indices, by delay."""
    return seasons.price_transmission(_facts(spark, base_dir), _cdim(spark, base_dir), _rdim(spark, base_dir))
