"""Rule-level tests on small rows built here, odd values included."""

import datetime as dt
import glob
import json
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.dates import ordinal_day
from pricelake.functions.parsing import clean_price, commodity_code, parse_month, record_number
from pricelake.operators import explore, trends
from pricelake.operators import warehouse as wh
from pricelake.operators.cleaning import to_processed
from pricelake.operators.sequence import number_rows
from pricelake.schemas import CSV_PAYLOAD, FACT, RAW_LAYER
from pricelake.session import fresh_dir
from pricelake.sources.facts import FactStore
from pricelake.sources.lake import RawLake
from pricelake.sources.tables import read_table

D = dt.date
TS = dt.datetime(2026, 3, 27, 12, 0, tzinfo=dt.timezone.utc)


def one_col(spark, values, kind="double", name="v"):
    if kind == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


# --- items, cleaning, fences -------------------------------------------------------

def item(rows, item_id, attrs, seq=1, batch=1):
    rows.append((item_id, batch, seq, "desk", TS, [{"key": k, "value": v, "kind": kind} for k, v, kind in attrs]))


def test_raw_to_processed_through_parquet(spark):
    raw = spark.createDataFrame([
        ("Food Price Index", None, "120.5", None, "2024-01", None, "feed", None, "t", "F_1", "d", "r"),
        ("meat ", None, None, "USD", "2024-02", "u", "feed", "http://x", "t", "M_2", "d", "r"),
        ("Corn", None, "3", None, "2024-03", None, "feed", None, "t", "C_3", "d", "r"),
    ], RAW_LAYER)
    path = fresh_dir(spark, "raw-test") + "/records.parquet"
    raw.write.parquet(path)
    out = to_processed(spark.read.schema(RAW_LAYER).parquet(path)).orderBy("source_record_id")
    assert out.columns[:9] == ["commodity_code", "region_code", "price_month", "price_value",
                               "currency_code", "unit", "source_system", "source_url",
                               "source_record_id"]
    got = {r["source_record_id"]: r for r in out.collect()}
    assert got["F_1"]["commodity_code"] == "FOOD_PRICE_INDEX"
    assert got["M_2"]["price_value"] == 0.0 and got["M_2"]["commodity_code"] == "MEAT"
    assert got["C_3"]["commodity_code"] == "UNKNOWN"
    assert {r["region_code"] for r in got.values()} == {"GLOBAL"}
    assert got["F_1"]["currency_code"] == "INDEX_POINTS" and got["F_1"]["unit"] == "index_points"


def _outside(values):
    low, high = np.percentile(values, [25, 75])
    return {v for v in values if not low - 1.5 * (high - low) <= v <= high + 1.5 * (high - low)}


# --- links and payloads --------------------------------------------------------


def test_long_record_numbers_keep_their_order(spark):
    ids = spark.createDataFrame([("A_99999999999999999999",), ("A_100000000000000000000",), ("A_7",), ("A_x",)], "i string")
    got = [r[0] for r in ids.orderBy(record_number("i").desc_nulls_last()).collect()]
    assert got == ["A_100000000000000000000", "A_99999999999999999999", "A_7", "A_x"]


# An invented payload in the shape the parser expects.
PAYLOAD = ("Monthly price index,,,,,,,\r\nBase period = 100,,,,,,,\r\n"
           "Date,Food Price Index,Meat,Dairy,Cereals,Oils,Sugar,Extra\r\n,,,,,,,\r\n"
           "1990-01,60.5,70.1,50.2,61.0,40.4,80.9,1\r\n1990-02,61.0,,51.3,60.2,41.0,82.5,2\r\n")


def payloads(spark, *bodies):
    return spark.createDataFrame([(i + 1, "board", "http://f/x.csv", TS, b)
                                  for i, b in enumerate(bodies)], CSV_PAYLOAD)


# --- aliases, names, prices, months ---------------------------------------------


def test_commodity_code(spark):
    df = spark.createDataFrame([("\tmeat\n",), ("FOOD_PRICE_INDEX",), (None,), ("Food  Price Index",),
                                (" food price index",)], "n string")
    assert [r[0] for r in df.select(commodity_code("n")).collect()] == [
        "MEAT", "UNKNOWN", "UNKNOWN", "UNKNOWN", "FOOD_PRICE_INDEX"]


def test_clean_price(spark):
    texts = ["1e3", "-5", "nan", "1,5", "1d", None, "0x1p3", "  98.6 ", "", ".5", "NaN", "-0"]
    got = [r[0] for r in one_col(spark, texts, "string").select(clean_price("v")).collect()]
    assert got == [1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 98.6, 0.0, 0.5, 0.0, 0.0]


def test_parse_month(spark):
    texts = ["2024-01", "2024-1", "2024-13", "2024-01-15", None, "2024-01 ", "1990-12"]
    got = [r[0] for r in one_col(spark, texts, "string").select(parse_month("v")).collect()]
    assert got == [D(2024, 1, 1), D(2024, 1, 1), None, None, None, None, D(1990, 12, 1)]


# --- warehouse ----------------------------------------------------------------

def fact_row(oid, month, price, rid, source="s", cid=1):
    return (oid, cid, 1, month, Decimal(price), "INDEX_POINTS", "index_points", source, "",
            dt.datetime(2026, 1, 1), rid)


def dims(spark):
    cdim = spark.createDataFrame([(1, "MEAT", "Meat", None, None)],
                                 "commodity_id long, commodity_code string, display_name string, "
                                 "category string, notes string")
    rdim = spark.createDataFrame([(1, "GLOBAL", "Global", None, None)],
                                 "region_id long, region_code string, region_name string, "
                                 "country_iso string, notes string")
    return cdim, rdim


def processed(spark, rows):
    return spark.createDataFrame(
        [(code, "GLOBAL", m, p, "INDEX_POINTS", "index_points", "s", "", rid, "2026-03-27",
          "20260327_120000") for code, m, p, rid in rows],
        "commodity_code string, region_code string, price_month date, price_value double, "
        "currency_code string, unit string, source_system string, source_url string, "
        "source_record_id string, ingested_at string, run_id string")


def test_upsert_last_row_wins_and_ids_stay(spark):
    cdim, rdim = dims(spark)
    target = spark.createDataFrame([fact_row(1, D(2024, 1, 1), "10", "MEAT_2024-01_1"),
                                    fact_row(2, D(2024, 2, 1), "20", "MEAT_2024-02_2")], FACT)
    batch = wh.conform_fact(processed(spark, [
        ("MEAT", D(2024, 2, 1), 21.0, "MEAT_2024-02_5"), ("MEAT", D(2024, 2, 1), 22.0, "MEAT_2024-02_6"),
        ("MEAT", D(2024, 3, 1), 30.0, "MEAT_2024-03_7"), ("UNKNOWN", D(2024, 3, 1), 1.0, "X_2024-03_8"),
    ]), cdim, rdim)
    assert batch.count() == 3
    out = {r["price_month"]: (r["observation_id"], float(r["price_value"]))
           for r in wh.upsert_fact(target, batch).collect()}
    assert out == {D(2024, 1, 1): (1, 10.0), D(2024, 2, 1): (2, 22.0), D(2024, 3, 1): (3, 30.0)}
    again = {r["price_month"]: r["observation_id"]
             for r in wh.upsert_fact(wh.upsert_fact(target, batch), batch).collect()}
    assert again == {D(2024, 1, 1): 1, D(2024, 2, 1): 2, D(2024, 3, 1): 3}


def test_constraint_violations_block_the_load(spark):
    from pricelake.plans.warehouse import load_batch
    cdim, rdim = dims(spark)
    # a wider price type, so that out-of-range prices can be expressed
    wide = T.StructType([T.StructField(f.name, T.DecimalType(20, 4)) if f.name == "price_value"
                         else f for f in FACT.fields])
    bad = spark.createDataFrame([
        fact_row(None, D(2024, 1, 15), "1", "a_1"),
        fact_row(None, D(2024, 2, 1), "-1", "a_2"),
        fact_row(None, D(2024, 3, 1), "10000000000", "a_3"),
        fact_row(None, D(2024, 4, 1), "1", "a_4", cid=99),
    ], wide)
    bad = bad.unionByName(spark.createDataFrame(
        [(None, 1, 1, D(2024, 5, 1), Decimal("1"), "C" * 17, "u", "s", "", dt.datetime(2026, 1, 1), "a_5")],
        bad.schema))
    report = {r["rule"]: r["violations"] for r in wh.validate_constraints(bad, cdim, rdim).collect()}
    assert report == {"NOT_NULL": 0, "LENGTH": 1, "FIRST_DAY": 1, "NON_NEGATIVE": 1, "RANGE": 1,
                      "DUPLICATE_GRAIN": 0, "ORPHAN_COMMODITY": 1, "ORPHAN_REGION": 0}
    store = FactStore(fresh_dir(spark, "blocked"))
    target = spark.createDataFrame([fact_row(1, D(2024, 1, 1), "10", "x_1")], FACT)
    with pytest.raises(wh.ConstraintViolation):
        load_batch(store, target, bad, cdim, rdim)
    assert store.current_version(spark) is None


def test_seed_dimension_adds_only_absent_codes(spark):
    cdim, _ = dims(spark)
    cand = spark.createDataFrame([("MEAT", "changed", None, None), ("UNKNOWN", "UNKNOWN", None, None),
                                  ("CORN", "CORN", None, None)],
                                 "commodity_code string, display_name string, category string, notes string")
    once = wh.seed_dimension(cdim, cand, "commodity_code", "commodity_id")
    got = {r["commodity_code"]: (r["commodity_id"], r["display_name"]) for r in once.collect()}
    assert got == {"MEAT": (1, "Meat"), "CORN": (2, "CORN"), "UNKNOWN": (3, "UNKNOWN")}
    twice = wh.seed_dimension(once, cand, "commodity_code", "commodity_id")
    assert twice.count() == 3


# --- trends -------------------------------------------------------------------------

def facts_of(spark, rows):
    return spark.createDataFrame([fact_row(i + 1, m, p, f"MEAT_x_{i}") for i, (m, p) in enumerate(rows)],
                                 FACT)


def test_month_over_month_skips_gaps(spark):
    cdim, _ = dims(spark)
    facts = facts_of(spark, [(D(2024, 1, 1), "100"), (D(2024, 2, 1), "110"), (D(2024, 4, 1), "0"),
                             (D(2024, 5, 1), "50")])
    got = [r["mom_pct_change"] for r in trends.monthly_change(facts, cdim).collect()]
    assert got == [None, 10.0, -100.0, None]


def test_mean_rounds_once(spark):
    cdim, _ = dims(spark)
    rows = [(D(2024, 1, 1), "1")] + [(D(2024, 1, 1), "0")] * 20000
    facts = spark.createDataFrame([fact_row(i + 1, m, p, f"r_{i}", source=f"s{i}")
                                   for i, (m, p) in enumerate(rows)], FACT)
    assert trends.monthly_average(facts, cdim).first()["avg_price"] == Decimal("0.0000")


def test_trailing_window(spark):
    facts = facts_of(spark, [(D(2025, 2, 1), "1"), (D(2025, 3, 1), "1"), (D(2026, 4, 1), "1")])
    kept = [r["price_month"] for r in trends.trailing_months(facts, D(2026, 3, 27)).collect()]
    assert sorted(kept) == [D(2025, 3, 1), D(2026, 4, 1)]


# --- the two IQR rules and the chart numbers ---------------------------------------


def test_single_value_deviation(spark):
    df = spark.createDataFrame([("A", 3.0)], "commodity_code string, price_value double")
    assert explore.describe_prices(df).first()["std"] == 0.0
    assert explore.describe_by_group(df).first()["std"] is None


def test_boxplot(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [1, 2, 3, 4, 100]],
                               "commodity_code string, price_value double")
    r = explore.boxplot_summary(df).first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["n_beyond"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram(spark):
    out = explore.price_histogram(one_col(spark, [0, 1, 10], name="price_value"), bins=5).collect()
    assert [r["count"] for r in out] == [2, 0, 0, 0, 1]
    const = explore.price_histogram(one_col(spark, [3, 3], name="price_value"), bins=2).collect()
    assert [(r["lower_edge"], r["upper_edge"], r["count"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_ordinal_day(spark):
    assert one_col(spark, [D(2024, 1, 1)], "date").select(ordinal_day("v")).first()[0] == 738886


# --- distributed building blocks against brute force ---------------------------------


def test_number_rows_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    out = number_rows(df, ["x"], "pos", num_partitions=7).orderBy("x").collect()
    assert [r["pos"] for r in out] == list(range(1, 5001))


def test_number_rows_splits_a_hot_group_of_copies(spark):
    # a third of the rows are exact copies of one row
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("x"))
    out = number_rows(df, ["x"], "pos", num_partitions=6)
    sizes = [r["c"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("c")).collect()]
    assert max(sizes) < 1000
    rows = out.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 3001))
    assert [r["x"] for r in rows] == sorted(r["x"] for r in rows)


def test_unfinished_raw_run_is_replaced_and_finished_one_refused(spark):
    lake = RawLake(fresh_dir(spark, "raw-runs"))
    rows = spark.createDataFrame([("Meat", None, str(i), None, "2031-01", None, "board: eu", "u", "t", f"M_{i}", "2031-02-01",
                                   "20310201_000000") for i in range(3)], RAW_LAYER)
    run = ["source_name", "ingested_at", "run_id"]
    # What a write that stopped before its manifest leaves.
    rows.limit(2).write.partitionBy(*run).parquet(lake.path("parquet"))
    lake.write_runs(rows)
    assert sorted(r["record_id"] for r in lake.read(spark).collect()) == ["M_0", "M_1", "M_2"]
    with pytest.raises(ValueError):
        lake.write_runs(rows)
    assert lake.read(spark).count() == lake.read(spark, "json").count() == 3
    beside = f"{lake.path('parquet')}/source_name=*/ingested_at=2031-02-01/run_id=20310201_000000/_manifest*"
    sidecar = [json.loads(line) for file in glob.glob(beside.removeprefix("file:")) for line in open(file)]
    assert [m["row_count"] for m in sidecar] == [3]
