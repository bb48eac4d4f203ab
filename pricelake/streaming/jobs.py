"""Streaming jobs.  Each reads a folder of Parquet files as a file stream,
handles every micro-batch with ``foreachBatch`` into a sink that commits
per batch id (see :mod:`pricelake.streaming.batches`), and keeps its
progress in a Structured Streaming checkpoint, so a restarted job neither
loses nor repeats input.

* :func:`raw_runs_to_fact`      raw runs -> fact table (grain upsert)
* :func:`feed_items_to_raw`     loose items -> raw records
* :func:`facts_to_monthly_change` fact rows -> month-over-month report
* :func:`payloads_to_raw`       CSV payloads -> raw runs with manifests
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators import items, trends
from pricelake.operators.grainlog import GrainLog, fact_candidates
from pricelake.operators.joins import broadcast_if_small
from pricelake.plans.ingest import RAW_COLUMNS, stage_payload_records
from pricelake.schemas import CSV_PAYLOAD, FACT, FEED_ITEM, RAW_LAYER
from pricelake.sources.lake import RAW_RUN, RawLake
from pricelake.streaming.batches import BatchLog

# Input of one micro-batch.  Each has costs of its own, and looks up what earlier
# ones wrote, so batches are large however small their files are.
BATCH_BYTES = 1 << 30


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    """Files of ``folder`` as a stream, in batches of :data:`BATCH_BYTES` unless a
    number of files is given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- raw runs -> fact ----------------------------------------------------------

def raw_runs_to_fact(spark: SparkSession, source: str, commodity_dim: DataFrame,
                     region_dim: DataFrame, out_root: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True,
                     compact_every: int = 20) -> StreamingQuery:
    """Keep a fact table upserted from raw runs landing under ``source``
    (run-partitioned Parquet).  Each micro-batch commits its winners and new
    ids to a :class:`GrainLog`, so a batch costs about its own size, runs
    may arrive in any order (the greater run wins, never the later batch),
    and a replayed batch is skipped.  Every ``compact_every`` batches the
    commits are folded into one.  The table is :func:`read_fact_state`."""
    grains = GrainLog(out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if grains.committed(s, batch_id):
            return
        grains.commit(s, batch_id, fact_candidates(batch, commodity_dim, region_dim))
        if compact_every and (batch_id + 1) % compact_every == 0:
            grains.compact(s)

    stream = _source(spark, source, RAW_LAYER, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_fact_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The fact table kept by :func:`raw_runs_to_fact`."""
    return GrainLog(out_root).table(spark)


# --- loose items -> raw records ------------------------------------------------

def feed_items_to_raw(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Normalise items landing under ``source`` into raw records.  An item
    delivered again (same ``item_id``), in the same batch or any later one,
    is written once: each batch drops repeats and items already committed.
    Late items are never dropped, whatever their arrival order."""
    log = BatchLog(out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if log.committed(s, batch_id):
            return
        fresh = _first_per_key(batch, "item_id", "received_at")
        seen = log.read_all(s, "item_id long").select("item_id")
        fresh = fresh.join(seen, "item_id", "left_anti")
        path = log.new_path(batch_id)
        items.item_records(fresh).drop("received_at", "batch_time").write.parquet(path)
        log.commit(s, batch_id, path)

    stream = _source(spark, source, FEED_ITEM, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def _first_per_key(batch: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per key within a batch: the earliest delivery (then the
    smallest row, so the choice is stable)."""
    others = [c for c in batch.columns if c not in (key, time_col)]
    best = F.min(F.struct(F.col(time_col), *[F.col(c) for c in others])).alias("_r")
    return batch.groupBy(key).agg(best).select(key, "_r.*").select(*batch.columns)


def read_item_records(spark: SparkSession, out_root: str) -> DataFrame:
    schema = ("item_id long, batch_id long, n int, commodity_name string, symbol string, "
              "price_text string, currency string, ref_period string, unit string, "
              "source_name string, source_url string, collected_at string, record_id string")
    return BatchLog(out_root).read_all(spark, schema)


# --- fact rows -> monthly change ----------------------------------------------------

SUMS = "commodity_id long, month_ref date, _s decimal(28,0), _n long"


def facts_to_monthly_change(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-(commodity, month) sums and counts current as fact rows
    stream in; late months update their own sums.  The report is
    :func:`read_monthly_change`."""
    log = BatchLog(out_root)

    def apply(updates: DataFrame, batch_id: int) -> None:
        s = updates.sparkSession
        if log.committed(s, batch_id):
            return
        latest = log.latest(s)
        old = s.read.schema(SUMS).parquet(latest) if latest else s.createDataFrame([], SUMS)
        keys = ["commodity_id", "month_ref"]
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(
            "commodity_id", "month_ref", "_s", "_n"))
        path = log.new_path(batch_id)
        merged.write.parquet(path)
        log.commit(s, batch_id, path)

    sums = trends.monthly_sums(_source(spark, source, FACT, files_per_batch))
    writer = sums.writeStream.outputMode("update").foreachBatch(apply)
    return _run(writer, checkpoint, available_now)


def read_monthly_change(spark: SparkSession, out_root: str, commodity_dim: DataFrame) -> DataFrame:
    latest = BatchLog(out_root).latest(spark)
    sums = spark.read.schema(SUMS).parquet(latest) if latest else spark.createDataFrame([], SUMS)
    return trends.change_from_sums(sums, commodity_dim)


# --- CSV payloads -> raw runs --------------------------------------------------------

def payloads_to_raw(spark: SparkSession, source: str, raw_root: str, out_root: str,
                    checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Ingest payloads landing under ``source``: one raw run per payload,
    written with its manifest; records with their payload id are kept in
    ``out_root``.  A payload is done once its batch is committed; until then a
    restart keeps the runs that were finished and replaces the others."""
    log = BatchLog(out_root)
    lake = RawLake(raw_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if log.committed(s, batch_id):
            return
        fresh = _first_per_key(batch, "payload_id", "fetched_at").select(*CSV_PAYLOAD.fieldNames())
        seen = log.read_all(s, "payload_id long").select("payload_id")
        fresh = fresh.join(seen, "payload_id", "left_anti")
        # The batch's choice of payloads is written first and read back, so
        # every later step sees the same payloads.
        attempt = log.new_path(batch_id)
        fresh.write.parquet(f"{attempt}/input")
        fresh = s.read.schema(CSV_PAYLOAD).parquet(f"{attempt}/input")
        records = stage_payload_records(fresh, f"{attempt}/records")
        # An earlier attempt of this batch may have finished some of its runs.
        finished = broadcast_if_small(lake.finished_runs(s))
        lake.write_runs(records.join(finished, RAW_RUN, "left_anti").select(*RAW_COLUMNS), staged=True)
        log.commit(s, batch_id, f"{attempt}/records")

    stream = _source(spark, source, CSV_PAYLOAD, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_payload_records(spark: SparkSession, out_root: str) -> DataFrame:
    schema = ("payload_id long, n int, commodity_name string, symbol string, price_text string, "
              "currency string, ref_period string, unit string, source_name string, "
              "source_url string, collected_at string, record_id string")
    return BatchLog(out_root).read_all(spark, schema)
