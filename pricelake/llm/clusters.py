"""Exact k-means of integer vectors by progressive search.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps squared
distances up to a factor and gathers what sets vectors apart in few coefficients.
Differences are summed up from the coarsest coefficients to the finest, and a
centroid whose sum exceeds the whole distance of another is out.  Those left are
compared over all coefficients, so the nearest centroid is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging

# Coefficients after which centroids are eliminated, as shares of all.
STEPS = (1 / 8, 1 / 4, 1 / 2, 1)
# Vectors compared at once: bounds a task's memory.
BLOCK_VECTORS = 20_000
# Larger components would overflow the sums of squares.
LARGEST = 2**20
_OUT = np.iinfo(np.int64).max


def walsh_matrix(size: int) -> np.ndarray:
    """Rows of +1 and -1 in order of their sign changes.  ``size`` is a power of two."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    if len(rows) != size:
        raise ValueError(f"{size} is not a power of two")
    return rows[np.argsort((np.diff(rows) != 0).sum(axis=1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of two equally
    near, and the squared distance to it."""
    size = vectors.shape[1]
    walsh = walsh_matrix(size)
    own, other = vectors.astype(np.int64) @ walsh.T, centroids.astype(np.int64) @ walsh.T
    done = max(1, int(size * STEPS[0]))
    a, b = own[:, :done], other[:, :done]
    coarse = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    # The whole distance to the centroid that looks nearest so far.
    rest = own - other[coarse.argmin(axis=1)]
    limit = (rest * rest).sum(axis=1)
    row, col = np.nonzero(coarse <= limit[:, None])
    total = coarse[row, col]
    for step in STEPS[1:]:
        upto = int(size * step)
        gap = own[row, done:upto] - other[col, done:upto]
        total = total + (gap * gap).sum(axis=1)
        left = total <= limit[row]
        row, col, total, done = row[left], col[left], total[left], upto
    found = np.full(coarse.shape, _OUT)
    found[row, col] = total
    best = found.argmin(axis=1)
    return best, found[np.arange(len(found)), best] // size


@dataclass(frozen=True)
class Clustering:
    """``assigned``: each vector's id, ``cluster`` and squared ``distance``.
    ``centroids``: the final ones, by number."""

    assigned: DataFrame
    centroids: list[tuple[int, ...]]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(at, BLOCK_VECTORS)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded
    down.  Tasks send one row of sums for each cluster, and Spark adds them."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, block in _blocks(batches, size):
            best, _ = nearest(block, centroids)
            np.add.at(sums, best, block)
            counts += np.bincount(best, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)},
                                         pa.schema([("cluster", pa.int64()), ("n", pa.int64()),
                                                    ("sums", pa.list_(pa.int64()))]))

    parts = vectors.mapInArrow(add_up, "cluster long, n long, sums array<long>").where("n > 0")
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}")
                                                                 for i in range(size)]).collect()
    moved = centroids.copy()
    for cluster, n, *sums in rows:
        moved[cluster] = [s // n for s in sums]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 1, dims: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Assign every vector to one of ``k`` clusters after ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down to integers.  Only
    vectors of ``dims`` components (a power of two) that are all present and
    finite take part; a component beyond ``LARGEST`` after scaling is an error.
    The first centroids are the vectors whose ids hash smallest with ``seed``,
    in that order; rows without an id are clustered, but none starts a centroid.
    A cluster without vectors keeps its centroid.  Repeated rows count each, and
    other columns are ignored.  An empty table gives no clusters.
    """
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    fits = F.forall(x, lambda v: F.abs(v.cast("double") * scale) <= LARGEST)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    staging = Staging(vectors.sparkSession, "clusters")
    kept = staging.keep(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
               .where((F.size("vector") == dims) & whole)
               .select("id", F.when(fits, scaled).otherwise(F.raise_error(F.lit("vector component too large"))).alias("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id is not null").orderBy(draw, "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(kept, centroids)
    kind = kept.schema["id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, dims):
            best, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(distance, pa.int64())],
                                             ["id", "cluster", "distance"])

    assigned = (kept if len(first) else kept.limit(0)).mapInArrow(assign, f"id {kind}, cluster int, distance long")
    return Clustering(staging.keep(assigned).withColumnRenamed("id", id_col), [tuple(c) for c in centroids.tolist()])
