"""Snapshots of the fact table: what a load touches, two loads at once, failed
loads, and the report kept with each snapshot.  All rows are made up."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators import trends
from pricelake.plans import warehouse
from pricelake.plans.warehouse import monthly_report, upsert_into
from pricelake.schemas import FACT
from pricelake.session import fresh_dir
from pricelake.sources.facts import ConcurrentLoad, FactStore, publish_file
from pricelake.sources.tables import read_table


def rows(spark, told):
    """Fact rows from (id, commodity, month, feed, price)."""
    return spark.createDataFrame(
        [(i, c, 1, dt.date(*m, 1), Decimal(p), "EUR", "t", feed, "", dt.datetime(2031, 1, 1), f"X_{c}_{n}")
         for n, (i, c, m, feed, p) in enumerate(told)], FACT)


@pytest.fixture
def dim(spark):
    return spark.createDataFrame([(1, "MEAT"), (2, "OILS")], "commodity_id long, commodity_code string")


@pytest.fixture
def store(spark, dim):
    store = FactStore(fresh_dir(spark, "store"))
    store.publish(rows(spark, [(1, 1, (2019, 1), "a", "10"), (2, 1, (2019, 2), "a", "20"), (3, 1, (2019, 1), "b", "40"),
                               (9, 2, (2021, 1), "a/b c", "7"), (5, 2, (2021, 1), "a", "9")]), report=monthly_report(dim))
    return store


def full_report(store, spark, dim):
    return [tuple(r) for r in trends.monthly_change(store.read(spark), dim).collect()]


def stored_report(store, spark):
    return [tuple(r) for r in store.report(spark).orderBy("commodity_code", "month_ref").collect()]


def test_a_load_writes_only_what_it_changes(spark, store, dim):
    before = store.snapshot(spark)
    batch = rows(spark, [(None, 1, (2019, 2), "a", "26"), (None, 1, (2019, 3), "a", "1"), (None, 2, (2019, 3), "new", "3")])
    loaded = upsert_into(store, None, batch, 3, dim)
    after = store.snapshot(spark)
    where = lambda s: {(f.feed, f.from_year): f.path for f in s.folders}
    assert {part for part, path in where(after).items() if where(before).get(part) != path} == {("a", 2000), ("new", 2000)}
    table = {(r["source_system"], r["commodity_id"], r["price_month"]): (r["observation_id"], r["price_value"])
             for r in loaded.facts.collect()}
    assert len(table) == 7 and table["a", 1, dt.date(2019, 2, 1)] == (2, Decimal("26.0000"))
    assert {table["a", 1, dt.date(2019, 3, 1)][0], table["new", 2, dt.date(2019, 3, 1)][0]} == {10, 11}
    assert stored_report(store, spark) == full_report(store, spark, dim)
    assert store.read(spark, 1).count() == 5 and after.rows_submitted == 3


def test_sums_follow_deleted_rows(spark, store, dim):
    """A part may lose months altogether; their sums go, too."""
    store.publish(rows(spark, [(1, 1, (2019, 1), "a", "10")]), {("a", 2000), ("a", 2020)}, report=monthly_report(dim))
    assert store.read(spark).count() == 3
    assert stored_report(store, spark) == full_report(store, spark, dim)


def test_of_two_loads_at_once_one_is_refused(spark, store, dim):
    batch = rows(spark, [(20, 1, (2019, 1), "a", "11")])
    store.publish(batch, {("a", 2000)}, based_on=1)
    with pytest.raises(ConcurrentLoad):
        store.publish(batch, {("b", 2000)}, based_on=1)
    assert store.current_version(spark) == 2
    assert sorted(r["source_system"] for r in store.read(spark).collect()) == ["a", "a", "a/b c", "b"]


def test_a_failed_load_blocks_nothing(spark, store, dim):
    bad = rows(spark, [(20, 1, (2019, 1), "a", "11")]).withColumn(
        "unit", F.when(F.col("observation_id") > 0, F.raise_error(F.lit("disk is full"))).otherwise(F.col("unit")))
    with pytest.raises(Exception, match="disk is full"):
        store.publish(bad, {("a", 2000)})
    assert store.current_version(spark) == 1 and store.read(spark).count() == 5
    upsert_into(store, None, rows(spark, [(None, 1, (2019, 1), "a", "11")]), 1, dim)
    assert store.current_version(spark) == 2 and store.read(spark).count() == 5


def test_a_file_is_published_once(spark):
    path = f"{fresh_dir(spark, 'claims')}/000001.json"
    assert publish_file(spark, path, "first") and not publish_file(spark, path, "second")
    assert spark.read.text(path).first()[0] == "first"


def test_repeating_a_load_changes_no_figure(spark, sf0001):
    root = fresh_dir(spark, "refreshed")
    old = {(r["commodity_code"], r["month_ref"]): (r["avg_price"], r["mom_pct_change"]) for r in trends.monthly_change(
        read_table(spark, sf0001, "price_facts"), read_table(spark, sf0001, "commodity_dim")).collect()}
    changes = warehouse.refresh_monthly_report(spark, sf0001, root).collect()
    assert changes
    old |= {(r["commodity_code"], r["month_ref"]): (r["new_avg_price"], r["new_mom_pct_change"]) for r in changes}
    new = {(r["commodity_code"], r["month_ref"]): (r["avg_price"], r["mom_pct_change"]) for r in FactStore(root).report(spark).collect()}
    assert old == new
    assert warehouse.refresh_monthly_report(spark, sf0001, root).count() == 0


def test_folders_have_no_checksum_file_beside_each_file(store, spark):
    folder = store.root.removeprefix("file:")
    assert glob.glob(f"{folder}/loads/*/_feed=*/*/part-*")
    assert not glob.glob(f"{folder}/loads/*/_feed=*/*/.*.crc")
    assert store.read(spark).count() == 5
