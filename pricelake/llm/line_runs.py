"""Runs of lines that repeat across documents: all copies but the first go.

Documents are sequences of line ids.  Their suffixes are ranked by ever longer
prefixes, each step doubling the length (a distributed suffix array).  The
suffixes that share a prefix are an interval of that array, whose common
prefix is a repeated run; its earliest place is kept.

A run is long enough if it has ``min_words`` words.  Every line of such a run
lies in a shortest run of enough words that starts or ends at one of its
lines, so only those are looked up, and the doubling stops at their length.

A copy counts only if it doesn't overlap the run that is kept.  Texts that
equal an earlier one are copies as a whole and need no lines of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging
from pricelake.operators.sequence import number_rows

MIN_WORDS = 50
BATCH_LINES = 50_000
_SPACE = " \t\n\x0b\f\r"
_PLACE = ["doc", "version", "pos"]
_LINE_COLUMNS = [*_PLACE, "source_pos", "line", "before", "upto"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document and position among those lines,
    128 bits that stand for its text, and the words before and up to its end.
    Lines are told apart exactly as written, white space at the ends aside."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, version, text in batch.itertuples(index=False):
                pos = upto = 0
                for source_pos, line in enumerate(text.split(b"\n")):
                    if words := len(line.split()):
                        pos, before, upto = pos + 1, upto, upto + words
                        mark = blake2b(line.strip(), digest_size=16).digest()
                        rows.append((doc, version, pos, source_pos, mark, before, upto))
                if len(rows) >= BATCH_LINES:
                    yield pd.DataFrame(rows, columns=_LINE_COLUMNS)
                    rows = []
            yield pd.DataFrame(rows, columns=_LINE_COLUMNS)

    return docs.select("doc", "version", F.col("text").cast("binary")).mapInPandas(
        cut, "doc long, version long, pos long, source_pos int, line binary, before long, upto long").distinct()


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rank`` of each row by ``keys``; rows that share theirs with no other are dropped."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    return rows.join(number_rows(groups, keys, "rank"), keys)


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``start`` and ``length`` of the shortest run of at least ``min_words``
    words from each line on, and of that up to each line, where all of its
    lines are in ``lines``."""
    doc = Window.partitionBy("doc", "version")
    onward = doc.orderBy("before").rangeBetween(0, min_words - 1)
    back = doc.orderBy("upto").rangeBetween(1 - min_words, 0)
    ahead = lines.select(*_PLACE[:2], F.col("pos").alias("start"), F.count("*").over(onward).alias("length"),
                         F.max("pos").over(onward).alias("end"),
                         (F.max("upto").over(onward) - F.col("before")).alias("words"))
    behind = lines.select(*_PLACE[:2], F.min("pos").over(back).alias("start"), F.count("*").over(back).alias("length"),
                          F.col("pos").alias("end"), (F.col("upto") - F.min("before").over(back)).alias("words"))
    whole = (F.col("words") >= min_words) & (F.col("end") - F.col("start") + 1 == F.col("length"))
    return ahead.unionByName(behind).where(whole).select(*_PLACE[:2], "start", "length").distinct()


def _later_copies(runs: DataFrame, ranks: DataFrame, step: int, staging: Staging) -> DataFrame:
    """The runs of ``step`` to ``2 * step - 1`` lines that occur earlier too,
    without overlap.  Two runs are equal if their first and their last ``step``
    lines are.  Both sides of the last join are read from files, so that Spark
    can split it where one run has very many copies."""
    own = runs.where((F.col("length") >= step) & (F.col("length") < 2 * step))
    head = ranks.select("doc", "version", F.col("pos").alias("start"), F.col("rank").alias("head"))
    tail = ranks.select("doc", "version", F.col("pos").alias("last"), F.col("rank").alias("tail"))
    named = staging.keep(
        own.join(head, ["doc", "version", "start"]).withColumn("last", F.col("start") + F.col("length") - step)
           .join(tail, ["doc", "version", "last"]))
    place = F.struct("doc", "version", "start")
    first = staging.keep(named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                              .where("n > 1").drop("n"))
    same_text = (F.col("first.doc") == F.col("doc")) & (F.col("first.version") == F.col("version"))
    apart = ~same_text | (F.col("first.start") + F.col("length") <= F.col("start"))
    return (named.join(first, ["length", "head", "tail"]).where((place > F.col("first")) & apart)
                 .select("doc", "version", "start", "length"))


def repeated_lines(docs: DataFrame, min_words: int, staging: Staging) -> DataFrame:
    """``doc``, ``version``, and the sorted positions of the lines to delete in
    ``gone``, for the documents that have any."""
    lines = staging.keep(_lines(docs))
    shared = staging.keep(_shared(lines, ["line"]))
    runs = staging.keep(_shortest_runs(shared, min_words))
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, step, copies = shared.select(*_PLACE, "rank"), 1, None
    while True:
        found = staging.keep(_later_copies(runs, ranks, step, staging))
        copies = found if copies is None else copies.unionByName(found)
        if 2 * step > longest:
            break
        ahead = Window.partitionBy("doc", "version").orderBy("pos").rangeBetween(step, step)
        pairs = ranks.select(*_PLACE, F.col("rank").alias("own"), F.first("rank").over(ahead).alias("next")).where(
            "next is not null")
        ranks = staging.keep(_shared(pairs, ["own", "next"]).select(*_PLACE, "rank"))
        step *= 2
    covered = copies.select("doc", "version", F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos")).distinct()
    return (lines.join(covered, _PLACE).groupBy("doc", "version")
                 .agg(F.sort_array(F.collect_list("source_pos")).alias("gone")))


def _delete(text: str | None, gone: list[int] | None, copied: bool, min_words: int) -> tuple[str | None, int]:
    """``text`` without its lines at ``gone``, and their number; if the text is
    a copy of an earlier one and long enough, without any line that has a word."""
    if copied:
        lines = text.split("\n")
        gone = [i for i, x in enumerate(lines) if x.strip(_SPACE)] if len(text.encode().split()) >= min_words else None
    if gone is None:
        return text, 0
    dropped = set(gone)
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in dropped), len(dropped)


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Each document with ``text`` without later copies of repeated line runs:
    ``id_col``, ``text``, ``n_lines`` and ``n_removed``.

    A run is a sequence of lines (lines without a word don't count) of at
    least ``min_words`` words.  The first copy, by id and then by place in the
    text, stays.  Null texts stay null; a null id comes first.  Exactly
    repeated rows count as one document and are both returned.  Other columns
    are ignored.
    """

    @F.pandas_udf("text string, n_removed int")
    def without(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, gone, copied in batches:
            yield pd.DataFrame([_delete(*row, min_words) for row in zip(texts, gone, copied)],
                               columns=["text", "n_removed"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumns(
        {"doc": F.coalesce(F.col("id"), F.lit(-2**63)), "version": F.xxhash64("text")})
    staging = Staging(docs.sparkSession, "line-runs")
    # A text of fewer characters can't have so many words.
    long_enough = chosen.where(F.length("text") >= 2 * min_words - 1)
    firsts = staging.keep(long_enough.groupBy("version").agg(F.min("doc").alias("doc")))
    gone = repeated_lines(long_enough.join(firsts, ["doc", "version"], "left_semi").select("doc", "version", "text"),
                          min_words, staging)
    known = firsts.join(gone, ["doc", "version"], "left").withColumn("first", F.lit(True))
    copied = F.coalesce(F.length("text") >= 2 * min_words - 1, F.lit(False)) & F.col("first").isNull()
    cleaned = chosen.join(known, ["doc", "version"], "left").select(
        "id", F.size(F.split("text", "\n")).alias("n_lines"), without("text", "gone", copied).alias("left"))
    return cleaned.select(F.col("id").alias(id_col), "left.text", "n_lines", "left.n_removed")
