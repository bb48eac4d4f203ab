"""What jobs do with many small runs and with large files: the work follows the
rows, not the number of files or steps.  All rows are made up."""

import glob

import pytest
from pyspark.sql import functions as F

from pricelake.operators import quality
from pricelake.operators.cleaning import to_processed
from pricelake.operators.grainlog import GrainLog
from pricelake.plans import history, layers
from pricelake.schemas import RAW_LAYER
from pricelake.session import fresh_dir, shared_dir
from pricelake.sources.lake import RAW_RUN, ProcessedLake, RawLake
from pricelake.streaming import jobs
from pricelake.streaming.batches import BatchLog

RUNS = 30


@pytest.fixture
def raw(spark):
    """Thirty runs of a feed, two months each."""
    rows = [("Meat", None, f"{run}", None, f"2030-{month:02}", None, "board", "https://board.example/", "2031-01-01T00:00:00Z",
             f"MEAT_2030-{month:02}_{month}", "2031-01-01", f"20310101_{run:06}") for run in range(RUNS) for month in (1, 2)]
    return spark.createDataFrame(rows, RAW_LAYER)


@pytest.fixture
def dims(spark):
    return (spark.createDataFrame([(2, "MEAT")], "commodity_id long, commodity_code string"),
            spark.createDataFrame([(1, "GLOBAL")], "region_id long, region_code string"))


def test_many_small_files_are_one_batch_of_a_stream(spark, raw, dims):
    root = fresh_dir(spark, "small-files")
    raw.write.partitionBy(*RAW_RUN).parquet(f"{root}/source")
    jobs.raw_runs_to_fact(spark, f"{root}/source", *dims, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert len(GrainLog(f"{root}/out").entries(spark)) == 1
    assert [int(r["price_value"]) for r in jobs.read_fact_state(spark, f"{root}/out").collect()] == [RUNS - 1] * 2


def test_items_of_many_small_files_are_one_batch(spark):
    root = fresh_dir(spark, "small-item-files")
    items = spark.range(12).select(
        F.col("id").alias("item_id"), F.lit(1).cast("long").alias("batch_id"), F.col("id").cast("int").alias("item_seq"),
        F.lit("desk").alias("source_name"), F.timestamp_seconds("id").alias("received_at"),
        F.array(F.struct(F.lit("name").alias("key"), F.lit("Meat").alias("value"), F.lit("string").alias("kind"))).alias("attrs"))
    items.repartition(12, "item_id").write.option("maxRecordsPerFile", 1).parquet(f"{root}/source")
    jobs.feed_items_to_raw(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert len(BatchLog(f"{root}/out").paths(spark)) == 1
    assert jobs.read_item_records(spark, f"{root}/out").count() == 12


def test_a_replay_takes_few_steps_and_keeps_their_order(spark, raw, dims, monkeypatch):
    monkeypatch.setattr(history, "STEP_RUNS", 10)
    replay = history.HistoryReplay(fresh_dir(spark, "steps"))
    assert replay.run(raw, *dims) == RUNS and replay.run(raw, *dims) == 0
    steps = [spark.read.parquet(path).agg(F.min("_run_id"), F.max("_run_id")).first() for path in replay.steps.paths(spark)]
    assert 1 < len(steps) <= 3 and all(a[1] < b[0] for a, b in zip(steps, steps[1:]))
    assert replay.winners(spark).count() == 2 * RUNS


def test_text_copies_of_runs_are_compressed_and_sidecars_complete(spark, raw):
    root = fresh_dir(spark, "copies")
    RawLake(root).write_runs(raw)
    for fmt in ("csv", "json"):
        assert len(glob.glob(f"{root.removeprefix('file:')}/records.{fmt}/*/*/*/*.{fmt}.gz")) == RUNS
        assert RawLake(root).read(spark, fmt).count() == 2 * RUNS
    assert len(glob.glob(f"{root.removeprefix('file:')}/records.parquet/*/*/*/_manifest*")) == RUNS


def test_repeats_are_looked_for_once(spark, raw):
    root = fresh_dir(spark, "repeats")
    raw.union(raw).write.parquet(f"{root}/raw_records.parquet")
    RawLake.manifest_rows(raw, "2031-01-01T00:00:00Z").write.parquet(f"{root}/ingest_log.parquet")
    records, manifests = layers._sound_layer(spark, root)
    assert records.count() == 2 * RUNS and manifests.count() == RUNS
    assert "Aggregate [commodity_name" not in records._jdf.queryExecution().optimizedPlan().toString()


def test_records_stay_where_they_are_when_sound_runs_are_chosen(spark, raw):
    root = fresh_dir(spark, "sound")
    raw.write.parquet(f"{root}/raw_records.parquet")
    RawLake.manifest_rows(raw, "2031-01-01T00:00:00Z").write.parquet(f"{root}/ingest_log.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the planner held the list of runs to be large
    try:
        records, _ = layers._sound_layer(spark, root)
        assert records.count() == 2 * RUNS
        assert "Exchange hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_repeated_rows_are_grouped_after_the_shuffle(spark, raw):
    profile = quality.raw_quality_profile(raw.union(raw))
    assert {(r["rows"], r["repeated"]) for r in profile.collect()} == {(4, 2)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [commodity_name") < plan.index("RepartitionByExpression [source_name")


def test_small_runs_have_no_checksum_file_beside_each_file(spark, raw):
    root = fresh_dir(spark, "plain-files")
    RawLake(root).write_runs(raw)
    ProcessedLake(root).write_runs(to_processed(raw))
    folder = root.removeprefix("file:")
    assert len(glob.glob(f"{folder}/*/*/*/*/part-*")) == 5 * RUNS
    assert not glob.glob(f"{folder}/*/*/*/*/.*.crc")
    assert RawLake(root).read(spark).exceptAll(raw).isEmpty()


def test_payloads_of_a_stream_are_staged_once(spark):
    root, shared = fresh_dir(spark, "payload-stream"), shared_dir(spark).removeprefix("file:")
    staged = lambda: set(glob.glob(f"{shared}/pricelake-staged-*"))
    spark.range(5).select(
        F.col("id").alias("payload_id"), F.lit("board").alias("source_name"), F.lit("https://board.example/").alias("fetch_url"),
        F.timestamp_seconds("id").alias("fetched_at"), F.lit("Index\nDate,Meat\n2030-01,7\n2030-02,8\n").alias("body"),
    ).write.parquet(f"{root}/source")
    before = staged()
    jobs.payloads_to_raw(spark, f"{root}/source", f"{root}/raw", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert staged() == before
    assert jobs.read_payload_records(spark, f"{root}/out").count() == RawLake(f"{root}/raw").read(spark).count() == 10
    assert RawLake(f"{root}/raw").manifests(spark).count() == 5


def test_a_withdrawal_looks_up_only_what_the_run_had_said(spark, raw, dims, monkeypatch):
    root = fresh_dir(spark, "withdrawal")
    raw.union(raw.withColumn("source_name", F.lit("desk"))).write.parquet(f"{root}/raw_records.parquet")
    for dim, name in zip(dims, ("commodity_dim", "region_dim")):
        dim.write.parquet(f"{root}/{name}.parquet")
    reduced, best = [], history.best_per_grain

    def counted(rows, each_run=False):
        if not each_run:
            reduced.append(rows.count())
        return best(rows, each_run)

    monkeypatch.setattr(history, "best_per_grain", counted)
    last = ("board", "2031-01-01", f"20310101_{RUNS - 1:06}")
    told = history.withdraw_runs(spark, root, [last]).collect()
    assert [(int(r["withdrawn_price"]), int(r["restored_price"])) for r in told] == [(RUNS - 1, RUNS - 2)] * 2
    assert reduced == [4 * RUNS, 2 * (RUNS - 1)]


@pytest.fixture
def many_pieces(spark):
    """Files are cut into more pieces than there are cores, though they have one row group."""
    limits = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
