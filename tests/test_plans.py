"""Physical plans: filters reach the scan, only needed columns are read,
dimensions are broadcast, no Python runs in the report plans, no window
runs over the fact rows in one partition, and results do not depend on
partitioning."""

import datetime as dt

import pytest

from pricelake.operators import trends
from pricelake.plans import etl, exploration, reports
from pricelake.session import fresh_dir
from pricelake.sources.runs import keep_latest_run
from pricelake.sources.tables import read_table


def plan(df) -> str:
    # Scan metadata (pushed filters, read schema) is cut at 100 characters
    # by default; the whole text is needed to check it.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_cutoff_is_pushed_to_the_scan(spark, sf001):
    p = plan(reports.top_commodities(spark, sf001, dt.date(2026, 3, 27)))
    assert "PushedFilters: [IsNotNull(price_month), GreaterThanOrEqual(price_month,2025-03-01)" in p


def test_year_slice_is_a_pushed_date_range(spark, sf001):
    p = plan(exploration.slice_prices(spark, sf001, year_from=2000, year_to=2001))
    assert "GreaterThanOrEqual(price_month,2000-01-01)" in p
    assert "LessThan(price_month,2002-01-01)" in p


def test_monthly_change_reads_three_columns_and_broadcasts_codes(spark, sf001):
    p = plan(reports.monthly_change(spark, sf001))
    assert "ReadSchema: struct<commodity_id:bigint,price_month:date,price_value:decimal(14,4)>" in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_latest_runs_prune_the_partitions_of_other_runs(spark, sf0001):
    path = f"{fresh_dir(spark, 'by-run')}/raw_records.parquet"
    raw = read_table(spark, sf0001, "raw_records")
    raw.write.partitionBy("source_name", "ingested_at", "run_id").parquet(path)
    latest = keep_latest_run(spark.read.schema(raw.schema).parquet(path))
    assert "dynamicpruning" in plan(latest)
    assert latest.count() == keep_latest_run(raw).count()


@pytest.mark.parametrize("job", [reports.monthly_change, reports.price_anomalies,
                                 reports.monthly_change_by_region, etl.conform_columns,
                                 exploration.mark_outliers_iqr, exploration.boxplot_summary])
def test_no_python_in_report_plans(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_no_single_partition_window_over_facts(spark, sf001):
    # (ordered_series numbers rows with one small window over one row per
    # partition, which is single-partition by design)
    for job in (reports.monthly_change, reports.pct_change, reports.monthly_change_by_region):
        p = plan(job(spark, sf001))
        assert "SinglePartition" not in p


def test_results_do_not_depend_on_partitioning(spark, sf001):
    facts = read_table(spark, sf001, "price_facts")
    cdim = read_table(spark, sf001, "commodity_dim")
    one = trends.monthly_change(facts.coalesce(1), cdim).collect()
    many = trends.monthly_change(facts.repartition(13, "observation_id"), cdim).collect()
    assert one == many
