"""Audit jobs against their reference SQL, and the approximate jobs
against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from pricelake.operators import quality, vintages
from pricelake.plans import audits, layers, reference_sql, reports
from pricelake.schemas import RAW_LAYER
from pricelake.sources.tables import read_table
from tests.compare import assert_same

AUDIT_JOBS = [
    ("latest_run_per_source", audits.latest_run_per_source),
    ("raw_quality_profile", audits.raw_quality_profile),
    ("run_revisions", audits.run_revisions),
    ("restart_incomplete_runs", audits.restart_incomplete_runs),
    ("series_gaps", audits.series_gaps),
    ("fact_load_rejects", audits.fact_load_rejects),
    ("load_verification", audits.load_verification),
    ("feed_freshness", audits.feed_freshness),
    ("revision_summary", audits.revision_summary),
    ("price_vintages", audits.price_vintages),
    ("unmapped_commodities", audits.unmapped_commodities),
    ("recover_raw_layer", layers.recover_raw_layer),
    ("curated_monthly_prices", layers.build_curated_layer),
    ("superseded_runs", layers.archive_superseded_runs),
]


@pytest.mark.parametrize("sql_name,job", AUDIT_JOBS, ids=[n for n, _ in AUDIT_JOBS])
def test_audit_matches_reference_sql(spark, sf001, sql_name, job):
    assert_same(job(spark, sf001), sf001, reference_sql(sql_name))


def test_approx_distinct_series_within_five_percent(spark, sf001):
    raw = read_table(spark, sf001, "raw_records")
    exact = {r["source_name"]: (r["s"], r["m"]) for r in raw.groupBy("source_name").agg(
        F.countDistinct("commodity_name").alias("s"), F.countDistinct("ref_period").alias("m")).collect()}
    got = audits.approx_distinct_series(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        s, m = exact[r["source_name"]]
        assert abs(r["series"] - s) <= 0.05 * s
        assert abs(r["months"] - m) <= 0.05 * m


def test_approx_group_quartiles_rank_error(spark, sf001):
    facts = read_table(spark, sf001, "price_facts")
    values = {}
    for r in facts.select("commodity_id", F.col("price_value").cast("double").alias("v")).collect():
        values.setdefault(r["commodity_id"], []).append(r["v"])
    got = reports.approx_group_quartiles(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r["commodity_id"]])
        n = len(vs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[name]
            assert v in vs
            lo = vs.index(v)
            hi = n - 1 - vs[::-1].index(v)
            # some rank occupied by the value lies within p*n +- 0.01*n
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_unfinished_runs_are_never_chosen_as_latest(spark, sf001):
    from pricelake.plans import etl
    raw = read_table(spark, sf001, "raw_records")
    log = read_table(spark, sf001, "ingest_log")
    chosen = etl.latest_raw_runs(raw, log).select("source_name", "ingested_at", "run_id").distinct()
    bad = audits.restart_incomplete_runs(spark, sf001).select("source_name", "ingested_at", "run_id")
    assert chosen.join(bad, ["source_name", "ingested_at", "run_id"]).count() == 0
    # without the log the greatest run is taken, finished or not
    plain = etl.latest_raw_runs(raw).select("source_name", "ingested_at", "run_id").distinct()
    assert plain.count() >= chosen.count()
    assert bad.count() > 0


def test_names_are_matched_without_case_accents_and_marks(spark):
    raw = spark.createDataFrame([(" CAF\u00c9  conillon", "a"), ("caf\u00e9  Conillon", "b"), ("twice", "a"), ("--", "a"),
                                 ("Meat", "a")], "commodity_name string, source_name string")
    dim = spark.createDataFrame([(1, "COFFEE_C", "Cafe conillon"), (2, "TWICE", "x"), (3, "Y", "Twice!"), (4, "..", "?")],
                                "commodity_id long, commodity_code string, display_name string")
    got = {tuple(r) for r in quality.unmapped_commodities(raw, dim).collect()}
    assert got == {("CAF\u00c9  CONILLON", 2, 2, "COFFEE_C"), ("TWICE", 1, 1, None), ("--", 1, 1, None)}


def test_a_price_that_returns_is_a_new_version(spark):
    # Invented runs of one feed; the third lacks the month.
    prices = [("2030-01-01", "5"), ("2030-01-02", "5"), ("2030-01-04", "6"), ("2030-01-05", "5")]
    rows = [("Meat", None, price, None, "2029-12", None, "feed", "u", "t", "MEAT_2029-12_1", day, "r") for day, price in prices]
    rows.append(("Meat", None, "1", None, "2029-11", None, "feed", "u", "t", "MEAT_2029-11_1", "2030-01-03", "r"))
    raw = spark.createDataFrame(rows, RAW_LAYER)
    month = vintages.price_vintages(raw).where("price_month = '2029-12-01'").orderBy("version")
    assert [(r["version"], r["price_value"], r["from_ingested_at"], r["to_ingested_at"]) for r in month.collect()] == [
        (1, 5.0, "2030-01-01", "2030-01-04"), (2, 6.0, "2030-01-04", "2030-01-05"), (3, 5.0, "2030-01-05", None)]
    revised = vintages.revision_summary(raw).collect()
    assert [tuple(r) for r in revised] == [("feed", "2030-01", 1, 1, 1.0)]


def test_archived_runs_stay_readable_and_are_needed_no_more(spark, sf0001):
    from pricelake.plans import history
    from pricelake.session import fresh_dir
    from pricelake.sources.facts import FactStore
    from pricelake.sources.lake import RawLake

    root = fresh_dir(spark, "archived")
    told = layers.archive_superseded_runs(spark, sf0001, root)
    assert told.where("archived").count() > 0
    sound, kept = layers.recover_raw_layer(spark, sf0001), RawLake(f"{root}/raw").read(spark)
    both = layers.read_with_archive(spark, root)
    assert both.exceptAll(sound).count() == sound.exceptAll(both).count() == 0
    assert quality.superseded_runs(kept).where("archived").count() == 0
    assert RawLake(f"{root}/archive").manifests(spark).count() == told.where("archived").count()

    dims = read_table(spark, sf0001, "commodity_dim"), read_table(spark, sf0001, "region_dim")
    tables = []
    for name, raw in (("all", sound), ("kept", kept)):
        replay = history.HistoryReplay(f"{root}/{name}")
        replay.run(raw, *dims)
        tables.append(replay.publish(spark, FactStore(f"{root}/{name}-facts")).drop("observation_id"))
    assert tables[0].exceptAll(tables[1]).count() == tables[1].exceptAll(tables[0]).count() == 0
