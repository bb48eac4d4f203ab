"""Near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints are matched by the general pigeonhole principle: the 64 bits are
dealt into parts, each part gets its own distance threshold, and if the
thresholds add up to ``distance - parts + 1`` every pair within ``distance``
agrees on at least one part up to that part's threshold.  Correlated bits
share a part, so the parts are nearly independent, and dynamic programming on
estimated candidate counts gives the tight thresholds to the parts that
filter least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.staging import Staging

BITS = 64
HASH_SEED = 42
# Fingerprints compared with one another in one task; larger groups are split.
MAX_GROUP = 1024

# Row v: the eight bits of the byte v, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number.

    ASCII letters are lower-cased and words are cut at ASCII white space.  A
    bit is set if it is set in over half of the hashes of the word shingles,
    repeats included.  A text shorter than one shingle is hashed whole; a text
    without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = [e - 1 for e in starts[min(shingle_words, len(words)):]]
    pieces = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), pieces), np.uint64, len(ends))
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(ends), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits i and j set, over
    all of them: partial 64 x 64 sums, added up in two levels."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch["fp"].to_numpy(np.int64))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"n": [n], "pairs": [both.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros(BITS * BITS)
        for batch in batches:
            for k, pairs in zip(batch["n"], batch["pairs"]):
                n, both = n + int(k), both + np.frombuffer(pairs)
        yield pd.DataFrame({"n": [n], "pairs": [both.tobytes()]})

    schema = "n long, pairs binary"
    groups = max(1, int(prints.sparkSession.sparkContext.defaultParallelism ** 0.5))
    rows = prints.mapInPandas(count, schema).repartition(groups).mapInPandas(add, schema).collect()
    total = sum((np.frombuffer(r["pairs"]) for r in rows), np.zeros(BITS * BITS)).reshape(BITS, BITS)
    return sum(r["n"] for r in rows), total


def _agreement(n: int, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For two fingerprints drawn at random: the chance that they agree on bit
    i, and that they agree on both bits i and j."""
    n = max(n, 1)
    one = np.diag(both) / n
    p11 = both / n
    p10, p01 = one[:, None] - p11, one[None, :] - p11
    p00 = 1 - p11 - p10 - p01
    return one**2 + (1 - one) ** 2, p11**2 + p10**2 + p01**2 + p00**2


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` chains of about equal length.  Each chain
    starts with the most telling free pair and goes on with the free bit that
    is most correlated with its last one."""
    single, pair = _agreement(n, both)
    tie = np.abs(pair - single[:, None] * single[None, :])
    np.fill_diagonal(tie, -1)
    free, chains = set(range(BITS)), []
    for left in range(parts, 0, -1):
        width = -(-len(free) // left)
        chain = [max(sorted(free), key=lambda b: max(tie[b, c] for c in free))]
        free.discard(chain[0])
        while len(chain) < width:
            chain.append(max(sorted(free), key=lambda b: tie[chain[-1], b]))
            free.discard(chain[-1])
        chains.append(chain)
    return chains


def candidate_cost(n: int, both: np.ndarray, chain: list[int], distance: int) -> list[float]:
    """Estimated work of probing one part with threshold 0 .. ``distance``:
    its keys plus the pairs that agree up to the threshold.  Disagreement is
    followed along the chain as a Markov chain over neighbouring bits."""
    single, pair = _agreement(n, both)
    first = chain[0]
    # state[d, x]: chance of d differing bits so far, the last one equal (0) or not (1)
    state = np.zeros((distance + 1, 2))
    state[0, 0] = single[first]
    if distance:
        state[1, 1] = 1 - single[first]
    for a, b in zip(chain, chain[1:]):
        same = pair[a, b]
        step = np.array([[same, single[a] - same], [single[b] - same, 1 - single[a] - single[b] + same]])
        step /= np.maximum(np.array([[single[a]], [1 - single[a]]]), 1e-12)
        moved = np.zeros_like(state)
        moved[:, 0] = state @ step[:, 0]
        moved[1:, 1] = (state @ step[:, 1])[:-1]
        state = moved
    near = np.cumsum(state.sum(axis=1))
    return [n * comb(len(chain), t) + n * n / 2 * float(near[t]) for t in range(distance + 1)]


def allot_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """One threshold for each part, -1 for a part that need not be probed,
    adding up to ``distance - parts + 1`` at the least total cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t in range(-1, distance + 1):
                option = (spent + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t not in reached or option < reached[used + t]:
                    reached[used + t] = option
        best = reached
    return best[distance - len(costs) + 1][1]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with each of ``distance + 1`` shares of the other bits added:
    two fingerprints that agree on ``mask`` and differ in at most ``distance``
    bits agree on at least one of the results."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [_mask([b for b in range(BITS) if mask >> b & 1] + rest[k:: distance + 1]) for k in range(distance + 1)]


def _linked(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Within one group: each fingerprint that is linked to a smaller one,
    directly or over others, and the smallest that it reaches."""
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None].view(np.uint64) ^ prints[None, :].view(np.uint64)) <= distance
    root = near.argmax(axis=1)
    while True:
        reach = np.where(near, root[None, :], len(prints)).min(axis=1)
        reach = reach[reach]
        if (reach == root).all():
            break
        root = reach
    moved = root != np.arange(len(prints))
    return prints[moved], prints[root[moved]]


def near_fingerprints(prints: DataFrame, distance: int, staging: Staging, parts: int | None = None) -> DataFrame:
    """Edges ``u``, ``v`` that connect exactly the fingerprints (distinct, in
    column ``fp``) which chains of at most ``distance`` differing bits connect.

    Fingerprints that share a key are compared in one task.  A key shared by
    more than ``MAX_GROUP`` of them is split by further bits, by the pigeonhole
    principle again, until its groups are small; so no group of near copies is
    held or paired off as a whole.
    """
    n, both = _bit_pairs(prints)
    chains = group_bits(n, both, parts or distance + 1)
    thresholds = allot_thresholds([candidate_cost(n, both, c, distance) for c in chains], distance)
    most = max(MAX_GROUP, 2**distance)  # a group that differs in so few bits can't be split
    masks = [_mask([b for b in chain if b not in free])
             for chain, t in zip(chains, thresholds) if t >= 0 for free in combinations(chain, t)]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_linked(np.asarray(group, np.int64), distance) for group in batch["group"]]
            yield pd.DataFrame({"u": np.concatenate([f[0] for f in found]),
                                "v": np.concatenate([f[1] for f in found])})

    keyed = prints.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    edges = None
    while True:
        keyed = keyed.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        shared = staging.keep(keyed.join(shared, ["mask", "key"]))
        found = (shared.where(F.col("n") <= most).groupBy("mask", "key")
                       .agg(F.collect_list("fp").alias("group")).select("group")
                       .mapInPandas(links, "u long, v long"))
        edges = found if edges is None else edges.unionByName(found)
        large = shared.where(F.col("n") > most)
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not masks:
            return edges
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(m).cast("long"), F.array(*[F.lit(f).cast("long") for f in _finer_masks(m, distance)]))])
        keyed = large.select("fp", F.explode(finer[F.col("mask")]).alias("mask"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row for each document: ``id_col``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id among all documents that
    links of at most ``distance`` differing bits connect with it.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with a null id are kept and never name a component, unless all its
    rows have none.  Repeated rows stay repeated.  Other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "simhash")
    hashed = staging.keep(docs.select(F.col(id_col).alias("id"),
                                      fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    prints = staging.keep(hashed.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_fingerprints(prints.select("fp"), distance, staging), staging)
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
