"""Stretches of a text that repeat the same words over and over.

A run is a longest possible stretch of words that equals itself shifted by its
period.  Runs are made of squares, two equal halves side by side, and squares are
caught as a text is read word by word: a square's first half holds a completed
block of 2^k words, aligned to 2^k, at least a quarter of the half long.  Such a
block catches the square when the last 2^k words read equal it at the square's
distance.  Each block waits for distances from 2^(k+1) - 1 to 2^(k+2) - 2 only,
so two blocks of each size wait at any word.  Squares of one distance that follow
one another merge into one run, whose ends are then compared word by word.

Blocks of one size don't depend on one another, so the comparisons of all words
of a text with the blocks that wait for them are made together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words handled at once, in whole texts: bounds a task's memory.
CHUNK_WORDS = 500_000
RUN_SCHEMA = "array<struct<start:long,length:long,period:long>>"

Run = tuple[int, int, int]


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Fingerprints of stretches from those of their halves."""
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + after
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def _same_until(words: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from ``at`` on, going by ``step`` (1 or -1), where a word
    differs from the one a period before it."""
    size = 16
    while True:
        stop = min(at + size, len(words)) if step > 0 else max(at - size, period - 1)
        if stop == at:
            return at
        now, then = slice(at, stop, step), slice(at - period, stop - period if stop >= period else None, step)
        differ = np.flatnonzero(words[now] != words[then])
        if len(differ):
            return at + step * int(differ[0])
        at, size = stop, size * 4


def _caught(prints: np.ndarray, block: int, needed: int) -> Iterator[tuple[int, int]]:
    """Distance and place of the squares that blocks of one size catch, one for
    each series of ``needed`` or more blocks that follow one another.
    ``prints`` has the fingerprint of the last ``block`` words at each word."""
    ends = np.arange(block - 1, len(prints), block)
    words = np.arange(3 * block - 2, len(prints))
    nearest = (words - 2 * block + 2) // block - 1
    places, periods = [], []
    for older in (0, 1):
        waiting = nearest - older
        valid = waiting >= 0
        at, end = words[valid], ends[waiting[valid]]
        hit = prints[at] == prints[end]
        places.append(at[hit])
        periods.append(at[hit] - end[hit])
    place, period = np.concatenate(places), np.concatenate(periods)
    for before in range(1, needed):
        earlier = place - before * block
        good = earlier - period >= block - 1
        place, period, earlier = place[good], period[good], earlier[good]
        same = prints[earlier] == prints[earlier - period]
        place, period = place[same], period[same]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    first = np.ones(len(place), bool)
    first[1:] = (np.diff(period) != 0) | (np.diff(place) != block)
    yield from zip(period[first].tolist(), place[first].tolist())


def find_runs(words: np.ndarray, min_exponent: int = 4, min_length: int = 6, longest: int | None = None) -> list[Run]:
    """All runs of at least ``min_length`` words and ``min_exponent`` periods in
    a sequence of numbered words: start, length and smallest period, in order.
    ``longest`` says that no run has more words."""
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    prints = words.astype(np.uint64)
    block = 1
    while min_exponent * (2 * block - 1) <= longest:
        # A run of the shortest period of this size holds at least so many blocks
        # whose copies it holds, too.
        needed = max(1, ((min_exponent - 1) * (2 * block - 1) - block + 1) // block)
        # In a run of a period up to the block's length, only multiples of the
        # period can be caught, and they give the same run again.
        small = sorted((start, end) for (start, end), period in found.items() if period <= block)
        starts, reach = [s for s, _ in small], list(accumulate((e for _, e in small), max))
        for period, at in _caught(prints, block, needed):
            known = bisect_right(starts, at - period - block + 1)
            if (known and reach[known - 1] > at) or words[at] != words[at - period]:
                continue
            start = _same_until(words, at, period, -1) + 1 - period
            end = _same_until(words, at, period, 1)
            if end - start >= max(min_length, min_exponent * period):
                found[start, end] = min(period, found.get((start, end), period))
        later = np.zeros_like(prints)
        later[block:] = _joined(prints[:-block], prints[block:])
        later[:2 * block - 1] = np.arange(2 * block - 1)
        prints, block = later, 2 * block
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _chunks(keys: pd.Series, texts: pd.Series) -> Iterator[tuple[list, list[list[bytes]]]]:
    keys_, own, size = [], [], 0
    for key, text in zip(keys, texts):
        keys_.append(key)
        own.append((text or "").encode("utf-8", "replace").split())
        size += len(own[-1])
        if size >= CHUNK_WORDS:
            yield keys_, own
            keys_, own, size = [], [], 0
    if keys_:
        yield keys_, own


def runs_of_texts(texts: list[list[bytes]], min_exponent: int, min_length: int) -> list[list[Run]]:
    """The runs of each text.  The texts are read as one sequence, each followed
    by a mark that occurs once, which no run can cross."""
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    inside = np.ones(starts[-1], bool)
    inside[starts[1:] - 1] = False
    sequence = np.empty(len(inside), np.int64)
    words = np.empty(int(lengths.sum()), object)
    words[:] = [w for t in texts for w in t]
    sequence[inside], known = pd.factorize(words)
    sequence[~inside] = len(known) + np.arange(len(texts))
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(sequence, min_exponent, min_length, int(lengths.max())):
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by single spaces, with one period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period: start + length] = False
        words = [w for w, k in zip(words, keep) if k]
    return b" ".join(words).decode("utf-8", "replace")


def find_periodic_runs(docs: DataFrame, min_exponent: int = 4, min_length: int = 6, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, the text's number of words
    ``n_words``, its ``runs`` (start, length and period in words, in order) and
    ``collapsed``, the text with one period of each run.

    Words are runs of characters other than ASCII white space.  A null or empty
    text has no words and no runs.  Repeated rows and rows without an id are
    handled like others; other columns are ignored.  Each text is handled in
    the task that reads it, without a shuffle.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, n_words long, runs {RUN_SCHEMA}, collapsed string"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, own in _chunks(batch["doc"], batch["text"]):
                runs = runs_of_texts(own, min_exponent, min_length)
                yield pd.DataFrame({
                    "doc": pd.Series(keys, dtype=batch["doc"].dtype), "n_words": [len(w) for w in own],
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs],
                    "collapsed": [collapse(w, rs) for w, rs in zip(own, runs)]})

    return texts.mapInPandas(search, schema).withColumnRenamed("doc", id_col)
