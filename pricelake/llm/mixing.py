"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among sources by weight.  No source gives more
than a fixed number of repetitions (epochs) of its own words; what a source
cannot take is shared again among the others by weight.  A source then gives
each document a whole number of times, a seeded random part of its documents
once more, and the document that best fills what is then missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelake.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
# Documents whose order is settled together when a source's last part is chosen.
BUCKET_DOCS = 1024


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``size``, ``weight``): the words that
    each gives.  A target is ``weight * level``, at most ``max_epochs * size``,
    and the level rises until the targets add up to the budget or every source
    is at its maximum."""
    most = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= most
        row = sources.agg(F.sum(F.when(full, most).otherwise(0.0)).alias("fixed"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not row["weight"]:
            return sources.withColumn("target", most)
        raised = (budget - row["fixed"]) / row["weight"]
        if raised <= level:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        level = raised


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix repeats each document: ``id_col``, ``source``,
    ``size``, ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (words).

    ``weights`` has ``source`` and ``weight`` (above 0) for every source, null
    included.  The budget is ``share`` times all words.  A source's words miss
    its target by less than its best filling document.  The choice depends only on the
    seed and the documents, not on how they are partitioned.  Null and empty
    texts have size 0; repeated rows count each; other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "mix")
    sized = staging.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n_docs"))
    weighted = sums.join(weights.select(F.col("source").alias("name"), "weight"), F.col("source").eqNullSafe(F.col("name")))
    sources = staging.keep(weighted.drop("name"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    plan = fill_targets(sources, share * total, max_epochs).select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target",
        F.ceil(F.col("n_docs") / BUCKET_DOCS).alias("buckets"))
    plan = (plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                      .otherwise(0))
                .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    # Documents in seeded random order: the first ones, up to the rest of the
    # target, are taken once more.  Each source is cut into buckets of that
    # order, so that no task has to order a whole source.
    order = F.xxhash64(F.lit(seed), F.col("id"), F.col("size"))
    placed = (sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                   .withColumn("order", order)
                   .withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 20), F.col("buckets"))))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
                   .select(F.col("source").alias("name"), F.col("bucket").alias("part"),
                           F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    chosen = staging.keep(
        placed.withColumn("upto", F.sum("size").over(inside))
              .join(bases, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part")))
              .withColumn("more", F.col("base") + F.col("upto") <= F.col("rest"))
              .select("id", "source", "size", "source_size", "target", "whole", "rest", "bucket", "upto", "more"))

    # Less than the next document is missing now; of all those left, one fits best.
    gaps = chosen.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("missing"))
    left = chosen.where("NOT more").join(gaps.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    apart = F.abs(F.col("missing") - F.col("size"))
    last = (left.where(apart < F.col("missing")).groupBy("source")
                .agg(F.min(F.struct(apart.alias("apart"), "bucket", "upto"))["bucket"].alias("bucket"),
                     F.min(F.struct(apart.alias("apart"), "bucket", "upto"))["upto"].alias("upto")))
    last = staging.keep(last.select(F.col("source").alias("name"), F.col("bucket").alias("last_bucket"),
                                    F.col("upto").alias("last_upto")))
    fills = (F.col("bucket") == F.col("last_bucket")) & (F.col("upto") == F.col("last_upto"))
    copies = (F.col("whole") + (F.col("more") | F.coalesce(fills, F.lit(False))).cast("long")).cast("long")
    return (chosen.join(last, F.col("source").eqNullSafe(F.col("name")), "left")
                  .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                          copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def rotating_weights(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """A weight for each source of ``docs``: ``weights`` in turn, over the
    sources by code point with null last."""
    names = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return names.select("source", F.element_at(turn, (place % len(weights) + 1).cast("int")).alias("weight"))


def repeat_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``plan`` says for their id (for a
    repeated id, the largest number that it has there)."""
    copies = plan.where("copies > 0").groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                .select(*[F.col(f"`{c}`") for c in docs.columns]))
