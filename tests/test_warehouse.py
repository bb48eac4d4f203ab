"""Cleaning and warehouse jobs against their reference SQL."""

import pytest

from pricelake.plans import etl, pipelines, warehouse

JOBS = [
    ("normalize_text", etl.normalize_text),
    ("map_commodity_code", etl.map_commodity_code),
    ("clean_price", etl.clean_price),
    ("parse_price_month", etl.parse_price_month),
    ("conform_columns", etl.conform_columns),
    ("scan_latest_run", etl.scan_latest_run),
    ("scan_parquet", etl.scan_parquet),
    ("clean_latest_runs", etl.etl_latest_raw_to_processed),
    ("clean_latest_runs", etl.sink_processed_run),
    ("resolve_commodity_key", warehouse.resolve_commodity_key),
    ("resolve_region_key", warehouse.resolve_region_key),
    ("conform_fact", warehouse.conform_fact),
    ("seed_dimension", warehouse.seed_dimension),
    ("assign_surrogate_keys", warehouse.assign_surrogate_keys),
    ("validate_constraints", warehouse.validate_constraints),
    ("upsert_fact", warehouse.upsert_fact),
    ("upsert_fact", warehouse.load_processed_into_fact),
    ("cluster_fact", warehouse.cluster_fact),
    ("refresh_monthly_report", warehouse.refresh_monthly_report),
    ("etl_pipeline", pipelines.etl_pipeline),
]


def test_second_identical_load_changes_only_the_load_time(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from pricelake.operators import warehouse as wh
    from pricelake.plans.exploration import current_processed
    from pricelake.session import fresh_dir
    from pricelake.sources.facts import FactStore
    from pricelake.sources.tables import read_table

    cdim, rdim = read_table(spark, sf001, "commodity_dim"), read_table(spark, sf001, "region_dim")
    current = current_processed(spark, sf001)
    store = FactStore(fresh_dir(spark, "reload"))
    first = warehouse.load_batch(store, read_table(spark, sf001, "price_facts"),
                                 wh.conform_fact(current, cdim, rdim, dt.datetime(2027, 1, 1)),
                                 cdim, rdim)
    second = warehouse.load_batch(store, first.facts,
                                  wh.conform_fact(current, cdim, rdim, dt.datetime(2027, 2, 1)),
                                  cdim, rdim)
    assert first.rows_submitted == second.rows_submitted
    cols = [c for c in first.facts.columns if c != "ingested_at"]
    a, b = first.facts.select(*cols), second.facts.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    changed = (first.facts.alias("x").join(second.facts.alias("y"), "observation_id")
                    .where(F.col("x.ingested_at") != F.col("y.ingested_at")).count())
    grains = (current.join(cdim.select("commodity_code"), "commodity_code")
                     .select("commodity_code", "price_month", "source_system").distinct())
    assert changed == grains.count()
    assert store.current_version(spark) == 2


def test_upsert_reads_the_fact_table_twice(spark, sf001):
    from pricelake.operators import warehouse as wh
    from pricelake.sources.tables import read_table

    facts = read_table(spark, sf001, "price_facts")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    merged = wh.upsert_fact(facts.mapInPandas(counted, facts.schema), warehouse.conform_fact(spark, sf001))
    merged.write.format("noop").mode("overwrite").save()
    assert rows_read.value == 2 * facts.count()


def test_ids_of_new_grains_follow_the_largest_stored_one(spark, sf001):
    """Rows made up for the test: one stored grain that the batch repeats, one
    that it lacks and that holds the largest id, and two new ones."""
    from pricelake.operators import warehouse as wh

    schema = "commodity_id long, region_id long, price_month string, source_system string"
    grains = [(1, 1, "2031-01-01", "a"), (1, 1, "2031-01-01", "a"), (2, 1, "2031-01-01", "a"), (1, 1, "2031-02-01", "a")]
    batch = spark.createDataFrame(grains, schema)
    facts = spark.createDataFrame([(*grains[0], 7), (9, 1, "2031-01-01", "a", 40)], schema + ", observation_id long")
    for stored, want in ((facts, [7, 41, 42]), (facts.limit(0), [1, 2, 3])):
        ids = wh.assign_surrogate_keys(batch, stored)
        got = [tuple(r) for r in ids.orderBy("commodity_id", "price_month").collect()]
        assert sorted(r[4] for r in got) == want
        assert [r[:4] for r in got] == [grains[0], grains[3], grains[2]]
    assert wh.assign_surrogate_keys(batch.limit(0), facts).count() == 0


def test_clustered_table_has_statistics_and_can_be_replaced(spark, sf001):
    for _ in range(2):
        rows = warehouse.cluster_fact(spark, sf001, table="clustered_for_test")
    stats = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED clustered_for_test").collect()}
    assert f"{rows.count()} rows" in stats["Statistics"]
