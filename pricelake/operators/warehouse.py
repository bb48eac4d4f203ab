"""Loading the star schema: key resolution, conforming, dimension seeding,
surrogate keys, constraint checks, the grain upsert and physical layout.

The fact table is a series of immutable snapshots (see
:class:`pricelake.sources.facts.FactStore`), so an upsert computes the next
state of the parts that it changes, which is published once it is written.  Batches are small
next to the fact table: the batch side of every join is broadcast after a
size check, which keeps the pass over the fact table free of shuffles.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricelake.functions.parsing import record_number, to_price
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.sequence import number_rows
from pricelake.schemas import (DEFAULT_CURRENCY, DEFAULT_REGION, DEFAULT_SOURCE_URL, DEFAULT_UNIT,
                               FACT_COLUMNS, FACT_TEXT_LIMITS, GRAIN, PRICE_LIMIT)
from pricelake.session import ensure_checkpoint_dir, fresh_dir

# Columns an upsert takes from the batch when the grain already exists.
UPDATED = ["price_value", "currency_code", "unit", "source_url", "source_record_id", "ingested_at"]


class ConstraintViolation(ValueError):
    """A batch broke at least one fact constraint; nothing was written."""

    def __init__(self, report: list[tuple[str, int]]):
        self.report = report
        bad = ", ".join(f"{rule}={n}" for rule, n in report if n)
        super().__init__(f"fact batch violates constraints: {bad}")


def resolve_commodity_key(rows: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Add ``commodity_id``; rows whose code has no dimension row (UNKNOWN
    included) are dropped without error."""
    dim = broadcast_if_small(commodity_dim.select("commodity_code", "commodity_id"))
    return rows.join(dim, "commodity_code")


def global_region_id(region_dim: DataFrame) -> int:
    """The id of the GLOBAL region; raises when the dimension lacks it."""
    found = (region_dim.where(F.col("region_code") == DEFAULT_REGION)
                       .agg(F.min("region_id")).first()[0])
    if found is None:
        raise LookupError(f"region dimension has no {DEFAULT_REGION} row")
    return int(found)


def resolve_region_key(rows: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Add ``region_id`` of GLOBAL to every row, whatever its own region."""
    return rows.withColumn("region_id", F.lit(global_region_id(region_dim)).cast("long"))


def default_load_time(rows: DataFrame, run_col: str = "run_id") -> dt.datetime | None:
    """The instant of the newest run in a batch, read from its run id
    (``yyyyMMdd_HHmmss``, UTC, with the input's id behind it in some layers).
    Used as the load time when none is given, so reloading the same runs gives
    the same rows."""
    return rows.agg(F.max(F.to_timestamp(F.substring(run_col, 1, 15), "yyyyMMdd_HHmmss"))).first()[0]


def conform_fact(rows: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame,
                 loaded_at: dt.datetime | None = None, keep_unknown: bool = False) -> DataFrame:
    """Processed rows in the fact schema: ids resolved (unknown codes
    dropped, or kept with a NULL id when ``keep_unknown``), GLOBAL region,
    first-of-month date, four-decimal price, text defaults and one load
    time.  ``observation_id`` stays NULL until keys are assigned.  With
    ``keep_unknown`` the rows are meant for checking: prices stay as they are,
    so that those too large for the fact table can be told from missing ones."""
    if loaded_at is None:
        loaded_at = default_load_time(rows)
    dim = broadcast_if_small(commodity_dim.select("commodity_code", "commodity_id"))
    joined = rows.join(dim, "commodity_code", "left" if keep_unknown else "inner")
    return joined.select(
        F.lit(None).cast("long").alias("observation_id"),
        F.col("commodity_id").cast("long"),
        F.lit(global_region_id(region_dim)).cast("long").alias("region_id"),
        F.trunc("price_month", "month").alias("price_month"),
        (F.col("price_value").cast("double") if keep_unknown else to_price("price_value")).alias("price_value"),
        F.coalesce("currency_code", F.lit(DEFAULT_CURRENCY)).alias("currency_code"),
        F.coalesce("unit", F.lit(DEFAULT_UNIT)).alias("unit"),
        F.col("source_system"),
        F.coalesce("source_url", F.lit(DEFAULT_SOURCE_URL)).alias("source_url"),
        F.lit(loaded_at).cast("timestamp").alias("ingested_at"),
        F.col("source_record_id"),
    )


def last_per_grain(batch: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per grain: the row with the greatest ``order`` (default: the
    number after the last '_' of ``source_record_id``).  Rows tied on the
    order are told apart by their values, so the choice is deterministic.
    A partial aggregate keeps one candidate per grain on the map side."""
    order = record_number("source_record_id") if order is None else order
    values = [c for c in FACT_COLUMNS if c not in GRAIN]
    best = F.max(F.struct(order.alias("_ord"), *[F.col(c) for c in values])).alias("_b")
    return (batch.groupBy(*GRAIN).agg(best)
                 .select(*[F.col("_b")[c].alias(c) if c not in GRAIN else F.col(c)
                           for c in FACT_COLUMNS]))


def seed_dimension(dim: DataFrame, candidates: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Add candidate rows whose code is absent; existing rows never change.

    New ids continue after the current maximum, in ascending code order.
    Candidates with a repeated code count once (the smallest row).
    """
    cols = dim.columns
    new = (candidates.join(dim.select(code_col), code_col, "left_anti")
                     .groupBy(code_col)
                     .agg(F.min(F.struct(*[F.col(c) for c in cols if c not in (code_col, id_col)]))
                          .alias("_r")))
    new = new.select(code_col, "_r.*")
    start = (dim.agg(F.max(id_col)).first()[0] or 0) + 1
    numbered = number_rows(new, [code_col], id_col, start=start)
    return dim.unionByName(numbered.select(*cols))


def assign_surrogate_keys(grains: DataFrame, facts: DataFrame, last_id: int = 0) -> DataFrame:
    """``observation_id`` per grain: the stored id when the grain exists,
    else a new id above the largest stored one, numbered in grain order so
    a repeated run gives the same ids.  ``last_id`` is the largest id given so
    far, where ``facts`` are only a part of the table.

    One pass over the grain and id columns of ``facts`` finds both the stored
    ids and the largest one: rows of other grains fall into a single group,
    which partial aggregation reduces to one row per task.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    wanted = grains.select(*GRAIN).distinct().checkpoint()
    hits = broadcast_if_small(wanted.withColumn("_hit", F.lit(True)))
    found = (facts.select(*GRAIN, "observation_id").join(hits, GRAIN, "left")
                  .groupBy(F.when(F.col("_hit"), F.struct(*GRAIN)).alias("_grain"))
                  .agg(F.max("observation_id").alias("observation_id")).checkpoint())
    start = max(found.agg(F.max("observation_id")).first()[0] or 0, last_id) + 1
    existing = found.where(F.col("_grain").isNotNull()).select("_grain.*", "observation_id")
    new = wanted.join(existing, GRAIN, "left_anti")
    numbered = number_rows(new, GRAIN, "observation_id", start=start)
    return existing.unionByName(numbered.select(*GRAIN, "observation_id"))


def upsert_fact(facts: DataFrame, batch: DataFrame, order: Column | None = None, last_id: int = 0) -> DataFrame:
    """The fact table after inserting or updating ``batch`` on the grain.

    The last batch row per grain wins; stored grains keep their id and take
    the batch's values; grains absent from the batch are unchanged.  The
    winners are broadcast (after a size check), so stored rows stream
    through a map-side join.  ``facts`` is read twice: once for its ids and
    once for the result.  It may be a part of the table, if it holds all grains
    of the batch and ``last_id`` is the largest id of the whole.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    winners = last_per_grain(batch, order).drop("observation_id").checkpoint()
    ids = assign_surrogate_keys(winners, facts, last_id)
    updated = winners.join(ids, GRAIN).select(*FACT_COLUMNS)
    untouched = facts.join(broadcast_if_small(winners.select(*GRAIN)), GRAIN, "left_anti")
    return untouched.select(*FACT_COLUMNS).unionByName(updated)


def _rule_counts() -> list[Column]:
    """Violations of each rule on single rows, as aggregates."""
    any_of = lambda conditions: functools.reduce(Column.__or__, conditions)
    required = ["commodity_id", "region_id", "price_month", "price_value", "currency_code", "unit",
                "source_system", "source_record_id"]
    rules = {
        "NOT_NULL": any_of([F.col(c).isNull() for c in required]),
        "LENGTH": any_of([F.length(c) > limit for c, limit in FACT_TEXT_LIMITS.items()]),
        "FIRST_DAY": F.dayofmonth("price_month") != 1,
        "NON_NEGATIVE": F.col("price_value") < 0,
        "RANGE": F.abs(F.col("price_value").cast("double")) >= float(PRICE_LIMIT),
        "ORPHAN_COMMODITY": F.col("commodity_id").isNotNull() & F.col("_known_commodity").isNull(),
        "ORPHAN_REGION": F.col("region_id").isNotNull() & F.col("_known_region").isNull(),
    }
    return [F.count_if(broken).alias(rule) for rule, broken in rules.items()]


def _with_known_ids(batch: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Mark the rows whose ids their dimensions have."""
    for dim, name in ((commodity_dim, "commodity"), (region_dim, "region")):
        ids = dim.select(f"{name}_id").distinct().withColumn(f"_known_{name}", F.lit(True))
        batch = batch.join(broadcast_if_small(ids), f"{name}_id", "left")
    return batch


def validate_constraints(batch: DataFrame, commodity_dim: DataFrame,
                         region_dim: DataFrame) -> DataFrame:
    """One row per rule with the number of violating batch rows and ``ok``.

    All rules on single rows, orphans included, are counted in one pass;
    repeated grains need an aggregation of their own.
    """
    single = _with_known_ids(batch, commodity_dim, region_dim).agg(*_rule_counts())
    repeated = (batch.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("_c"))
                     .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("DUPLICATE_GRAIN")))

    def as_rows(one_row: DataFrame) -> DataFrame:
        return (one_row.select(F.explode(F.array(*[
                    F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
                    for n in one_row.columns])).alias("_r"))
                .select("_r.*"))

    return as_rows(single).unionByName(as_rows(repeated)).withColumn("ok", F.col("violations") == 0)


def stage_checked(batch: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> tuple[DataFrame, int]:
    """Write ``batch`` under the shared folder and return it as read back, with
    its number of rows.

    The same pass counts the rows and the violations of every rule on single
    rows; any violation raises :class:`ConstraintViolation`.  Repeated grains are
    none: the upsert keeps the last row of each.
    """
    seen = Observation()
    path = f"{fresh_dir(batch.sparkSession, 'batch')}/rows"
    (_with_known_ids(batch, commodity_dim, region_dim)
        .observe(seen, F.count(F.lit(1)).alias("rows"), *_rule_counts())
        .select(*batch.columns).write.parquet(path))
    counts = dict(seen.get)
    rows = counts.pop("rows")
    if any(counts.values()):
        raise ConstraintViolation(list(counts.items()))
    return batch.sparkSession.read.schema(batch.schema).parquet(path), rows


def cluster_fact(facts: DataFrame, path: str, table: str, num_partitions: int | None = None) -> None:
    """Write the fact table partitioned by year of ``price_month`` and
    sorted within files by commodity, region and month, as catalog table
    ``table`` with fresh statistics.  The table's earlier layout, if any,
    leaves the catalog but keeps its files.

    Rows are range-partitioned on (year, commodity, region, month) before
    the write, so a large year is spread over many tasks and each task
    writes sorted files for only one or two years.
    """
    spark = facts.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} holds its own files and is not replaced")
        spark.sql(f"DROP TABLE {table}")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["price_year", "commodity_id", "region_id", "price_month"]
    (facts.withColumn("price_year", F.year("price_month"))
          .repartitionByRange(n, *order)
          .sortWithinPartitions(*order)
          .write.partitionBy("price_year").option("path", path).saveAsTable(table))
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
