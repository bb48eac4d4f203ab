"""Conversations from messages that quote one another.

Lines that start with ``>`` are quotes; each further mark is one level deeper.
The sentences of level 1 are what the answered message says itself, so their
hashes lead to that message; where it is missing, deeper levels lead to those
before it.  Following the answers upwards gives each message its thread and
depth.  Quotes that an earlier message says can go; all else that people wrote
stays, such as a prompt that begins with ``>>>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging

# Repeated without going back, which takes no stack however many marks there are.
_MARKS = r"^(?:[ \t]*>)++"
# The line that mail programs put above a quote.
_ATTRIBUTION = r"(?i)^.{0,200}\b(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s+"


def quote_lines(text: Column) -> Column:
    """The lines of a text as structs of ``level`` (0: not quoted), ``body`` and
    the whole ``line``."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + "[ \t]?", "").alias("body"), line.alias("line")))


def _introduces_quote(lines: Column, x: Column, i: Column) -> Column:
    """Whether line ``i`` names the author of a quote below it, with a blank line
    between them at most."""
    after = F.filter(F.slice(lines, i + 2, 2), lambda y: y["body"] != "")
    return x["body"].rlike(_ATTRIBUTION) & (F.get(after, F.lit(0))["level"] > x["level"])


def _at_level(lines: Column, level: Column | int) -> Column:
    kept = F.filter(lines, lambda x, i: (x["level"] == level) & ~F.coalesce(_introduces_quote(lines, x, i), F.lit(False)))
    return F.transform(kept, lambda x: x["body"])


def _without_quotes(lines: Column, found: Column) -> Column:
    """The text without quotes of the levels in ``found`` and their authors' lines."""
    kept = F.filter(lines, lambda x, i: ~F.array_contains(found, x["level"]) & ~(
        (F.size(found) > 0) & F.coalesce(_introduces_quote(lines, x, i), F.lit(False))))
    return F.trim(F.regexp_replace(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"), r"^\n+|\n+$", ""))


def _sentences(bodies: Column) -> Column:
    """The sentences of some lines; case, punctuation and line breaks don't count."""
    plain = F.transform(F.split(F.array_join(bodies, " "), _SENTENCE_END),
                        lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    return F.filter(plain, lambda s: s != "")


def hash_passages(messages: DataFrame) -> DataFrame:
    """``conv``, ``turn``, ``level``, ``hash`` and ``size`` of each sentence
    that a message says (level 0) or quotes, and of all sentences of a level
    together, so that a message quoted in full outweighs later ones that
    repeat some of it."""
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    passages = (messages.where("conv IS NOT NULL AND turn IS NOT NULL")
                        .select("conv", "turn", "lines", F.explode(levels).alias("level"))
                        .select("conv", "turn", "level", _sentences(_at_level(F.col("lines"), F.col("level"))).alias("own")))
    whole = F.array(F.array_join("own", " "))
    return (passages.select("conv", "turn", "level", F.explode(F.array_union("own", whole)).alias("s")).where("s != ''")
                    .select("conv", "turn", "level", F.xxhash64("s").alias("hash"), F.length("s").alias("size")))


def link_answers(messages: DataFrame) -> DataFrame:
    """``conv``, ``turn``, ``parent`` and ``levels``.  The parent is the earlier
    message of the same conversation that holds most of what a message quotes,
    by characters; of equals the latest.  The first level with a match decides.
    ``levels`` are all levels whose quotes were found in earlier messages.

    A quoted sentence belongs to the latest earlier message that says it.  One
    pass in order of turns finds it, so a passage that very many messages
    repeat makes no pairs.
    """
    is_said = F.col("level") == 0
    so_far = (Window.partitionBy("conv", "hash").orderBy("turn", is_said)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (hash_passages(messages)
             .withColumn("parent", F.last(F.when(is_said, F.col("turn")), ignorenulls=True).over(so_far))
             .where(~is_said & F.col("parent").isNotNull()))
    votes = found.groupBy("conv", "turn", "level", "parent").agg(F.sum("size").alias("size"))
    return votes.groupBy("conv", "turn").agg(
        F.max(F.struct(-F.col("level"), "size", "parent"))["parent"].alias("parent"),
        F.collect_set("level").alias("levels"))


def follow_up(links: DataFrame, staging: Staging) -> DataFrame:
    """``thread`` (the first message upwards) and ``depth`` for each message of
    ``links``.  Each round doubles the number of answers that are followed, for
    the messages that haven't reached their first one."""
    ahead = staging.keep(links.select("conv", "turn", F.col("parent").alias("thread"), F.lit(1).alias("depth"),
                                      F.lit(True).alias("moved")))
    while True:
        above = ahead.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("next"),
                             F.col("depth").alias("more"))
        joined = ahead.where("moved").join(above, ["conv", "thread"], "left")
        further = joined.select("conv", "turn", F.coalesce("next", "thread").alias("thread"),
                                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                F.col("next").isNotNull().alias("moved"))
        ahead = staging.keep(further.unionByName(ahead.where("NOT moved")))
        if not ahead.where("moved").limit(1).count():
            return ahead.drop("moved")


def build_threads(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row for each message: ``conv_id``, ``thread`` (turn of its first
    message), ``depth`` (answers between), ``turn``, ``parent``, ``role``, and
    ``text`` without the quotes that earlier messages say.

    An answer always has a later turn than what it answers, so a thread in
    order of ``turn`` is in reply order.  A message whose quotes lead nowhere
    starts a thread.  Null texts stay null, and rows without a conversation or
    turn start threads of their own.  Rows that repeat a conversation and turn
    share their links.  Other columns are ignored.
    """
    staging = Staging(messages.sparkSession, "quotes")
    parsed = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                             F.col(role_col).alias("role"), quote_lines(F.col(text_col)).alias("lines"))
    links = staging.keep(link_answers(parsed))
    threads = follow_up(links, staging)
    text = _without_quotes(F.col("lines"), F.coalesce("levels", F.array().cast("array<int>")))
    return (parsed.join(links.join(threads, ["conv", "turn"]), ["conv", "turn"], "left")
                  .select(F.col("conv").alias("conv_id"), F.coalesce("thread", "turn").alias("thread"),
                          F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "parent", "role", text.alias("text")))
