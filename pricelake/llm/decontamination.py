"""Benchmark items that documents contain, with a few changes allowed.

If an item occurs with at most k edits and is cut into k + 1 pieces, one piece
occurs unchanged.  So all pieces are searched for at once (Aho-Corasick), and
only around the hits is the edit distance computed (Myers' bit-parallel
algorithm).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging

# Edits allowed, as a share of the item's characters.
MAX_ERROR_RATE = 0.05
# Letters from here on are mostly of scripts that put no spaces between words.
_UNSPACED = "\u0e00"
# Items searched for in one pass over the documents, in characters.
BLOCK_CHARS = 8_000_000

_GAP = re.compile(r"[\W_]+")

Items = tuple[tuple[int, str], ...]


def plain(text: str | None) -> str:
    """Lower-case letters and digits, with one space between words."""
    return _GAP.sub(" ", (text or "").lower()).strip()


def edits_allowed(size: int, rate: float) -> int:
    return int(size * rate)


def cuts_word(text: str, at: int) -> bool:
    """Whether a place in a plain text lies inside a word."""
    return 0 < at < len(text) and " " not in text[at - 1:at + 1] and max(text[at - 1:at + 1]) < _UNSPACED


def closest_part(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and
    where the first such part ends.  A column of the distance table is kept as
    two bit sets, of the rows where it steps up and down, so each character
    costs a few operations on whole columns."""
    rows: dict[str, int] = {}
    for i, c in enumerate(pattern):
        rows[c] = rows.get(c, 0) | 1 << i
    ones, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = ones, 0, len(pattern)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        equal = rows.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ones & ~(level | up), up & level
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            if score < best:
                best, end = score, j
        rise, fall = rise << 1 & ones, fall << 1 & ones
        keep = equal | down
        up, down = fall | ones & ~(keep | rise), rise & keep
    return best, end


@lru_cache(maxsize=2)
def _machine(items: Items, rate: float) -> ahocorasick.Automaton:
    """Finds the pieces of all items.  A piece carries its length and every
    place that it has: the item's place in ``items``, and the offset there."""
    places: dict[str, list[tuple[int, int]]] = {}
    for k, (_, text) in enumerate(items):
        pieces = edits_allowed(len(text), rate) + 1
        cuts = [len(text) * i // pieces for i in range(pieces + 1)]
        for a, b in zip(cuts, cuts[1:]):
            places.setdefault(text[a:b], []).append((k, a))
    machine = ahocorasick.Automaton()
    for piece, found in places.items():
        machine.add_word(piece, (len(piece), found))
    machine.make_automaton()
    return machine


def matches_in(text: str, items: Items, rate: float) -> list[tuple[int, int, int, int, int]]:
    """The best match of each item that ``text`` contains: item, strength, edits,
    and the first and last word (from 0) that it touches."""
    windows: dict[int, list[list[int]]] = {}
    for end, (length, places) in _machine(items, rate).iter(text):
        for k, offset in places:
            size = len(items[k][1])
            slack = edits_allowed(size, rate)
            start = end + 1 - length - offset
            if not slack and (cuts_word(text, start) or cuts_word(text, end + 1)):
                continue
            window = [max(0, start - slack), start + size + slack]
            own = windows.setdefault(k, [])
            own.append(window)
    found = []
    for k, own in windows.items():
        item, pattern = items[k]
        slack = edits_allowed(len(pattern), rate)
        best = None
        own.sort()
        merged = [own[0]]
        for start, end in own[1:]:
            if start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        for start, end in merged:
            at = text.find(pattern, start, end)
            edits, stop = (0, at + len(pattern) - start) if at >= 0 else closest_part(pattern, text[start:end])
            if edits <= slack and (best is None or edits < best[0]):
                best = (edits, start + stop)
        if best:
            edits, stop = best
            back = text[max(0, stop - len(pattern) - slack):stop][::-1]
            start = stop - closest_part(pattern[::-1], back)[1]
            found.append((item, len(pattern.encode()), edits, text.count(" ", 0, start), text.count(" ", 0, stop)))
    return found


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, one at a time."""
    block, size = [], 0
    for item, text in items.select(id_col, text_col).distinct().toLocalIterator():
        text = plain(text)
        if not text:
            continue
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def find_leaks(docs: DataFrame, items: DataFrame, max_error_rate: float = MAX_ERROR_RATE, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it contains:
    ``id_col``, ``item_id``, ``strength``, ``edits``, ``first_word`` and ``last_word``.

    Case, punctuation and spacing do not matter, and up to ``max_error_rate``
    of the item's characters may differ.  The items are sent to all tasks in
    blocks of bounded size, and each block is searched for in every whole
    text, without a shuffle.  An item too short for an edit must occur as whole
    words.  Short items also occur by chance, so ``strength`` says how much a
    match means: the item's length in UTF-8 bytes, as letters of scripts with
    many letters say more.  Null and empty texts and items match nothing.
    Repeated documents give repeated rows; other columns are ignored.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "leaks")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = (f"doc {texts.schema['doc'].dataType.simpleString()}, "
              f"item_id {items.schema[item_id_col].dataType.simpleString()}, "
              "strength long, edits long, first_word long, last_word long")
    found = None
    for block in _blocks(items, item_id_col, item_text_col):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *match) for doc, text in zip(batch["doc"], batch["text"])
                        for match in (matches_in(plain(text), sent.value, max_error_rate) if sent.value else ())]
                yield pd.DataFrame(rows, columns=["doc", "item_id", "strength", "edits", "first_word", "last_word"])

        part = staging.keep(texts.mapInPandas(search, schema))
        sent.unpersist()
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("doc", id_col)
