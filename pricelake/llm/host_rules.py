"""Text quality rules for documents and for the hosts that they come from.

Each document is measured and judged by a few rules.  Failures are counted by
host, and each host's failure rates are shrunk towards the rates of all hosts
with a beta prior fitted to them, so that a host with few documents is not
condemned by chance.  Documents of a host that fails as a whole are dropped
even if they pass by themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging
from pricelake.operators.joins import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_SHARE = 0.20
MAX_SYMBOL_SHARE = 0.50
MAX_DUP_LINE_SHARE = 0.50
# A host is rejected when it is expected to fail a rule on most documents.
MAX_HOST_FAILURE_RATE = 0.60

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
RULES = ("base_failed", "symbols_failed", "lines_failed")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """``_MEASURES`` of one UTF-8 text.  Words are cut at ASCII white space;
    lines are cut at line feeds, and only lines with a word count."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0  # words before ``covered`` are counted
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + WINDOW_WORDS - max(start, covered)
                covered = start + WINDOW_WORDS
    return (len(words), len(joined.translate(None, _CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated)


def measure_documents(docs: DataFrame, id_col: str, text_col: str, host: Column) -> DataFrame:
    """``id``, ``host`` and the measures of each document's whole text."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measure_text(t) for t in batch["text"]], columns=_MEASURES, dtype="int64")
            yield pd.concat([batch[["id", "host"]].reset_index(drop=True), rows], axis=1)

    chosen = docs.select(F.col(id_col).alias("id"), host.alias("host"), F.col(text_col).cast("binary").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInPandas(measure, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in _MEASURES))


def host_of(address: Column) -> Column:
    """The domain of an address, in lower case without ``www.``; a bare name
    is its own domain, and a missing one counts as the empty domain."""
    domain = F.regexp_extract(F.lower(address), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)", 1)
    return F.coalesce(domain, F.lit(""))


def failure_rates(judged: DataFrame, staging: Staging) -> DataFrame:
    """For each ``host``: ``n_docs`` and, for each rule, ``<rule>_rate``, the
    posterior mean of its failure rate.

    The prior's mean is the share of all documents that fail.  Its weight, in
    documents, follows from how far the hosts' rates spread beyond what chance
    alone would spread them (method of moments).
    """
    hosts = staging.keep(judged.groupBy("host").agg(F.count("*").alias("n_docs"),
                                                    *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES]))
    totals = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"),
                       F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares"),
                       *[F.sum(r).alias(r) for r in RULES],
                       *[F.sum(F.col(r) * F.col(r) / F.col("n_docs")).alias(f"{r}_spread") for r in RULES]).first()
    rates = []
    for rule in RULES:
        docs = totals["docs"] or 1
        mean = (totals[rule] or 0) / docs
        # Between-host variance, after the variance of binomial counts.
        chance = mean * (1 - mean)
        extra = (totals[f"{rule}_spread"] or 0) - docs * mean**2 - (totals["hosts"] - 1) * chance
        between = extra / max(docs - (totals["squares"] or 0) / docs, 1e-9)
        weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rates.append(((F.col(rule) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{rule}_rate"))
    return hosts.select("host", "n_docs", *rates)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host: Column | None = None) -> DataFrame:
    """One row for each document: its measures, the rules that it fails, its
    host's shrunk failure rates and ``kept``.

    ``host`` defaults to the domain in column ``source``.  ``base_failed``: the
    text has fewer than ``MIN_WORDS`` words, or over a fifth of them lie in
    five-word windows that the text repeats.  ``kept`` is false for those and
    for documents of a rejected host.  Null texts count as empty, documents
    without a host share one, repeated rows are judged each, and other columns
    are ignored.
    """
    host = host_of(F.col("source")) if host is None else host
    words = F.col("n_words")
    staging = Staging(docs.sparkSession, "host-rules")
    judged = staging.keep(
        measure_documents(docs, id_col, text_col, host)
        .withColumn("base_failed", (words < MIN_WORDS) |
                    (100 * F.col("n_repeat_words") > round(100 * MAX_REPEAT_SHARE) * words))
        .withColumn("symbols_failed", F.col("n_symbols") > MAX_SYMBOL_SHARE * words)
        .withColumn("lines_failed", F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * F.col("n_lines")))
    hosts = failure_rates(judged, staging).withColumn(
        "host_kept", F.greatest(*[F.col(f"{r}_rate") for r in RULES]) <= MAX_HOST_FAILURE_RATE)
    # Few hosts are sent to the documents.  Many come from files like the
    # documents themselves, so that Spark can split the join at a host with very many.
    return (judged.join(broadcast_if_small(hosts), "host")
                  .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
                  .withColumnRenamed("id", id_col))
