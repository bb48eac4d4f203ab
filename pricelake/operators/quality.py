"""Data-quality audits of the raw layer, the processed layer and the fact
table.  Each audit is a handful of partial aggregates and joins on small
per-run or per-series tables, so it costs about one pass over its input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.parsing import (commodity_code, is_bad_price, parse_month,
                                         record_number, to_price)
from pricelake.functions.text import folded, strip
from pricelake.operators.cleaning import to_processed
from pricelake.operators.joins import broadcast_if_small
from pricelake.schemas import DEFAULT_REGION, RAW_LAYER, UNKNOWN_CODE
from pricelake.sources.runs import ordered_runs

RUN = ["source_name", "ingested_at", "run_id"]


def latest_run_per_source(raw: DataFrame) -> DataFrame:
    """Per feed: latest run, number of runs and the latest run's row count."""
    per_run = raw.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rows"))
    latest = ordered_runs(per_run).where(F.col("run_rank") == 1)
    return (latest.join(per_run, RUN)
                  .select("source_name", "ingested_at", "run_id",
                          F.col("runs").cast("long"), F.col("rows").cast("long"))
                  .orderBy("source_name"))


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per run: rows, unusable prices, unparsable months, unknown
    commodities, and rows beyond the first among exact repeats.

    Exact repeats are found by grouping on every column; the per-run
    figures are then summed from those groups, weighted by their size.  Few rows
    repeat, so they are shuffled before they are grouped: a task that reads a large
    file would otherwise hold nearly all its rows in memory.
    """
    cols = [f.name for f in RAW_LAYER.fields]
    groups = raw.repartition(*RUN, "record_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    return (groups.groupBy(*RUN).agg(
                F.sum(c).alias("rows"),
                F.sum(F.when(is_bad_price("price_text"), c).otherwise(0)).alias("bad_price"),
                F.sum(F.when(parse_month("ref_period").isNull(), c).otherwise(0)).alias("bad_month"),
                F.sum(F.when(commodity_code("commodity_name") == UNKNOWN_CODE, c)
                       .otherwise(0)).alias("unknown_code"),
                F.sum(c - 1).alias("repeated"))
            .select(*RUN, *[F.col(x).cast("long") for x in
                            ["rows", "bad_price", "bad_month", "unknown_code", "repeated"]])
            .orderBy(*RUN))


def last_by_record_number(df: DataFrame, keys: list[str], value_cols: list[str],
                           id_col: str) -> DataFrame:
    """Per key, the values of the row with the greatest record number
    (ties broken by the values themselves, so the choice is stable)."""
    best = F.max(F.struct(record_number(id_col).alias("_num"),
                          *[F.col(c) for c in value_cols])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c)
                                                        for c in value_cols])


def run_revisions(raw: DataFrame) -> DataFrame:
    """Months whose cleaned price changed between each feed's previous and
    latest raw run: REVISED, ADDED or REMOVED."""
    runs = ordered_runs(raw).where((F.col("runs") >= 2) & (F.col("run_rank") <= 2))
    recs = raw.join(broadcast_if_small(runs.select(*RUN, "run_rank")), RUN)
    clean = to_processed(recs, keep_run=False, extra=["run_rank"])
    picked = last_by_record_number(
        clean, ["source_system", "run_rank", "commodity_code", "price_month"], ["price_value"],
        "source_record_id")
    # One more aggregation pivots the two runs' prices side by side, so the
    # picked rows are computed once (a join of two filtered copies would
    # compute them twice).  Cleaned prices are never NULL, so a NULL side
    # means the month is absent from that run.
    key = ["source_system", "commodity_code", "price_month"]
    rank, price = F.col("run_rank"), F.col("price_value")
    both = picked.groupBy(*key).agg(F.max(F.when(rank == 2, price)).alias("old_price"),
                                    F.max(F.when(rank == 1, price)).alias("new_price"))
    kind = (F.when(F.col("old_price").isNull(), F.lit("ADDED"))
             .when(F.col("new_price").isNull(), F.lit("REMOVED"))
             .when(F.col("old_price") != F.col("new_price"), F.lit("REVISED")))
    return (both.withColumn("change_kind", kind)
                .where(F.col("change_kind").isNotNull())
                .select(F.col("source_system").alias("source_name"), "commodity_code",
                        "price_month", "change_kind", "old_price", "new_price")
                .orderBy("source_name", "commodity_code", "price_month"))


def manifest_run_columns() -> list[Column]:
    """The run that a manifest names, its partition prefixes removed."""
    return [F.col("source_system").alias("source_name"),
            F.regexp_replace("partition_ingested_at", r"^ingested_at=", "").alias("ingested_at"),
            F.regexp_replace("partition_run_id", r"^run_id=", "").alias("run_id")]


def manifest_runs(log: DataFrame) -> DataFrame:
    """Runs named by manifests (prefixes removed), largest row count kept
    when a manifest was written twice."""
    return (log.select(*manifest_run_columns(), "row_count")
               .groupBy(*RUN).agg(F.max("row_count").alias("manifest_rows")))


def restart_incomplete_runs(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Runs that never finished (no manifest), lost their records, or hold a
    different number of rows than their manifest says."""
    records = raw.groupBy(*RUN).agg(F.count(F.lit(1)).alias("record_rows"))
    both = records.join(manifest_runs(log), RUN, "full_outer")
    rec = F.coalesce(F.col("record_rows"), F.lit(0))
    man = F.col("manifest_rows")
    state = (F.when(man.isNull(), F.lit("NO_MANIFEST"))
              .when(rec == man, F.lit(None))
              .when(rec == 0, F.lit("NO_RECORDS"))
              .when(rec < man, F.lit("SHORT"))
              .when(rec > man, F.lit("LONG")))
    return (both.select(*RUN, state.alias("state"), rec.cast("long").alias("record_rows"),
                        man.cast("long").alias("manifest_rows"))
                .where(F.col("state").isNotNull())
                .orderBy(*RUN))


def complete_runs(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Runs that finished: a manifest was written and the records present
    match its row count.  Only these may be chosen as a feed's latest run,
    so a run stopped half-way is ignored until it is ingested again."""
    records = raw.groupBy(*RUN).agg(F.count(F.lit(1)).alias("record_rows"))
    return (records.join(manifest_runs(log), RUN)
                   .where(F.col("record_rows") == F.col("manifest_rows"))
                   .select(*RUN))


def superseded_runs(raw: DataFrame) -> DataFrame:
    """For each run, its ``entries`` (pairs of name and month), ``last_entries``
    (those that no later run of the feed holds), and ``archived``: whether later
    runs hold all of them.  A feed's latest run never is.

    The last run of an entry is a maximum, so runs are never compared in pairs.
    """
    entry = ["source_name", "_name", "_month"]
    held = (raw.select(*RUN, F.upper(strip("commodity_name")).alias("_name"), parse_month("ref_period").alias("_month"))
               .where("_month IS NOT NULL").distinct())
    last = held.groupBy(*entry).agg(F.max(F.struct("ingested_at", "run_id")).alias("_run"))
    last = last.groupBy("source_name", "_run.ingested_at", "_run.run_id").agg(F.count("*").alias("last_entries"))
    latest = Window.partitionBy("source_name").orderBy(F.desc("ingested_at"), F.desc("run_id"))
    return (raw.select(*RUN).distinct().withColumn("_rank", F.row_number().over(latest))
               .join(held.groupBy(*RUN).agg(F.count("*").alias("entries")), RUN, "left").join(last, RUN, "left")
               .select(*RUN, F.coalesce("entries", F.lit(0)).alias("entries"),
                       F.coalesce("last_entries", F.lit(0)).alias("last_entries"),
                       (F.col("last_entries").isNull() & (F.col("_rank") > 1)).alias("archived")))


def feed_freshness(raw: DataFrame, log: DataFrame, as_of: dt.date) -> DataFrame:
    """Every feed's latest complete run and the days from it to ``as_of``.
    Rows that a retry repeated don't make a run incomplete; a feed without a
    complete run is listed with NULLs."""
    records = raw.groupBy(*RUN).agg(F.count(F.lit(1)).alias("record_rows"))
    complete = F.col("record_rows") >= F.col("manifest_rows")
    latest = F.max(F.when(complete, F.struct("ingested_at", "run_id"))).alias("_run")
    day = F.col("_run.ingested_at")
    date = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
    return (records.join(manifest_runs(log), RUN, "full_outer").groupBy("source_name").agg(latest)
                   .select("source_name", "_run.ingested_at", "_run.run_id",
                           F.datediff(F.lit(as_of), date).alias("days_since")))


def unmapped_commodities(raw: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Raw names that no commodity code stands for, with their records and
    feeds, and the one dimension entry whose code or display name reads the
    same without case, accents and punctuation (NULL if none or several do)."""
    names = (raw.where(commodity_code("commodity_name") == UNKNOWN_CODE)
                .groupBy(F.upper(strip("commodity_name")).alias("name"))
                .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("source_name").alias("feeds")))
    spellings = F.array_distinct(F.array(folded("commodity_code"), folded("display_name")))
    entries = (commodity_dim.select("commodity_code", F.explode(spellings).alias("_folded"))
                            .where(F.col("_folded") != "")
                            .groupBy("_folded").agg(F.count(F.lit(1)).alias("_n"), F.min("commodity_code").alias("_code"))
                            .where(F.col("_n") == 1))
    return (names.withColumn("_folded", folded("name")).join(entries, "_folded", "left")
                 .select("name", "records", "feeds", F.col("_code").alias("suggested_code")))


def approx_distinct_series(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct commodity names and reference periods per feed
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (raw.groupBy("source_name")
               .agg(F.approx_count_distinct("commodity_name", rsd).alias("series"),
                    F.approx_count_distinct("ref_period", rsd).alias("months"))
               .select("source_name", F.col("series").cast("long"), F.col("months").cast("long"))
               .orderBy("source_name"))


def series_gaps(facts: DataFrame) -> DataFrame:
    """Months with no fact row strictly between a series' first and last
    month.  Candidate months are generated per series from its span and
    anti-joined with the months present."""
    key = ["commodity_id", "region_id", "source_system"]
    month = F.trunc("price_month", "month")
    spans = (facts.groupBy(*key).agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
                  .where(F.months_between("_last", "_first") >= 2))
    candidates = spans.select(*key, F.explode(F.sequence(
        F.add_months("_first", 1), F.add_months("_last", -1),
        F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    present = facts.select(*key, month.alias("missing_month"))
    return (candidates.join(present, [*key, "missing_month"], "left_anti")
                      .orderBy(*key, "missing_month"))


def fact_load_rejects(current: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Per feed and reason, the current processed rows a fact load would
    drop (UNKNOWN_CODE) or collapse into an earlier row (DUPLICATE_GRAIN)."""
    codes = broadcast_if_small(commodity_dim.select("commodity_code"))
    unknown = (current.join(codes, "commodity_code", "left_anti")
                      .groupBy("source_system").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("reason", F.lit("UNKNOWN_CODE")))
    dup = (current.join(codes, "commodity_code", "left_semi")
                  .groupBy("source_system", "commodity_code", "price_month")
                  .agg(F.count(F.lit(1)).alias("_c"))
                  .groupBy("source_system").agg(F.sum(F.col("_c") - 1).alias("rows"))
                  .withColumn("reason", F.lit("DUPLICATE_GRAIN")))
    return (unknown.unionByName(dup)
                   .where(F.col("rows") > 0)
                   .select("source_system", "reason", F.col("rows").cast("long"))
                   .orderBy("source_system", "reason"))


def load_verification(current: DataFrame, facts: DataFrame, commodity_dim: DataFrame,
                      region_dim: DataFrame) -> DataFrame:
    """Each grain a load of ``current`` should write, checked against the
    fact table: MATCH, DIFFERENT price, or MISSING.  Loads put every row in
    the GLOBAL region."""
    known = current.join(broadcast_if_small(commodity_dim.select("commodity_code", "commodity_id")),
                         "commodity_code")
    expected = last_by_record_number(
        known, ["commodity_code", "commodity_id", "price_month", "source_system"],
        ["price_value"], "source_record_id")
    global_id = region_dim.where(F.col("region_code") == DEFAULT_REGION).select("region_id")
    stored = (facts.join(broadcast_if_small(global_id), "region_id", "left_semi")
                   .select("commodity_id", "price_month", "source_system",
                           F.col("price_value").alias("_stored")))
    joined = expected.join(stored, ["commodity_id", "price_month", "source_system"], "left")
    status = (F.when(F.col("_stored").isNull(), F.lit("MISSING"))
               .when(F.col("_stored") != to_price("price_value"), F.lit("DIFFERENT"))
               .otherwise(F.lit("MATCH")))
    return (joined.select("commodity_code", "price_month", "source_system", status.alias("status"))
                  .orderBy("commodity_code", "price_month", "source_system"))
