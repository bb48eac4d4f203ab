"""Rebuilding the fact table from raw history: values, ids, resuming and runs taken back."""

import pytest
from pyspark.sql import functions as F

from pricelake.plans import history, reference_sql
from pricelake.schemas import GRAIN
from pricelake.session import fresh_dir
from pricelake.sources.facts import FactStore
from pricelake.sources.tables import read_table
from tests.compare import assert_same


def test_rebuild_matches_last_values(spark, sf0001):
    out = history.rebuild_fact_from_raw_history(spark, sf0001).persist()
    assert out.select("observation_id").distinct().count() == out.count()
    assert out.groupBy(*GRAIN).count().where(F.col("count") > 1).count() == 0
    assert_same(out.drop("observation_id"), sf0001, reference_sql("history_last_values"))


def test_replay_goes_on_after_a_stop_and_takes_late_runs(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_records")
    dims = read_table(spark, sf0001, "commodity_dim"), read_table(spark, sf0001, "region_dim")
    root = fresh_dir(spark, "replay-test")
    replay, store = history.HistoryReplay(f"{root}/replay"), FactStore(f"{root}/facts")
    # Every second day's runs come first, so that half of the others are late.
    even = F.dayofmonth(F.to_date("ingested_at")) % 2 == 0
    first = replay.run(raw.where(even), *dims)
    before = replay.publish(spark, store)
    second = replay.run(raw, *dims)
    assert first > 0 and second > 0 and replay.run(raw, *dims) == 0
    after = replay.publish(spark, store)
    assert_same(after.drop("observation_id"), sf0001, reference_sql("history_last_values"))
    assert after.select("observation_id").distinct().count() == after.count()
    ids = before.select(*GRAIN, F.col("observation_id").alias("old")).join(after, GRAIN)
    assert ids.count() == before.count() == ids.where("old = observation_id").count()


def test_withdrawn_runs_leave_no_trace(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_records")
    dims = read_table(spark, sf0001, "commodity_dim"), read_table(spark, sf0001, "region_dim")
    key = ["source_name", "ingested_at", "run_id"]
    runs = sorted(tuple(r) for r in raw.select(*key).distinct().collect())
    bad = [runs[0], runs[-1], runs[len(runs) // 2]]
    root = fresh_dir(spark, "withdrawn")
    with pytest.raises(ValueError):
        history.withdraw_runs(spark, sf0001, [*bad, ("nobody", "2031-01-01", "x")], root)
    listed = history.withdraw_runs(spark, sf0001, bad[::-1], root).collect()

    store, others = FactStore(f"{root}/facts"), raw.join(spark.createDataFrame(bad, ", ".join(f"{c} string" for c in key)), key, "left_anti")
    before, after = store.read(spark, 1), store.read(spark, 2)
    replay = history.HistoryReplay(f"{fresh_dir(spark, 'others')}/replay")
    replay.run(others, *dims)
    alone = replay.publish(spark, FactStore(f"{replay.root}/facts"))
    values = [c for c in after.columns if c != "observation_id"]
    assert after.select(*values).exceptAll(alone.select(*values)).count() == alone.select(*values).exceptAll(after.select(*values)).count() == 0
    assert after.select("observation_id", *GRAIN).exceptAll(before.select("observation_id", *GRAIN)).count() == 0

    codes = {r["commodity_id"]: r["commodity_code"] for r in dims[0].collect()}
    table = lambda df: {(codes[r["commodity_id"]], r["price_month"], r["source_system"]): r["price_value"] for r in df.collect()}
    old, new = table(before), table(after)
    told = {tuple(r)[:3]: tuple(r)[3:] for r in listed}
    assert told and len(told) == len(listed)
    assert all(old[k] == v[0] and new.get(k) == v[1] and (v[1] is None) == (v[3] is None) for k, v in told.items())
    assert {k for k in old if old[k] != new.get(k)} <= set(told)
    kept = history.remaining_runs(raw, history.HistoryReplay(f"{root}/replay"))
    assert {tuple(r) for r in kept.select(*key).distinct().collect()} == set(runs) - set(bad)
