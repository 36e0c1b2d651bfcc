"""k-means over integer vectors with Ptolemaic lower bounds.

For any four points, the products of opposite distances obey Ptolemy's
inequality. With a pair of fixed pivots p and s it bounds the distance of a
vector x from a centroid c from below:

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s)

The distances of all vectors from the pivots are computed once and kept with
them. In every round a vector is compared exactly, in whole numbers, only with
the centroids whose bound does not rule them out. Rounding can only make a
bound smaller, so the results are those of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import written
from rankflow.sources.tables import read_table

# Squared distances of vectors with 64 components of this size fit 64 bits.
LARGEST = 1 << 26
# Taken off every bound, as a share of the numbers it is made of; far above their rounding errors.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id, x``: ``floor(scale * component)`` of the vectors with ``dims`` finite components.

    Other vectors are left out; so are rows without an id. Repeated rows stay.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dims) & finite)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("x")))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    gap = a - b
    return np.einsum("...d,...d->...", gap, gap)


class Bounds:
    """Lower bounds on distances from ``centroids``, from distances to fixed ``pivots``."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray) -> None:
        apart = np.sqrt(squared(pivots[:, None], pivots[None]).astype(float))
        # Each pivot is paired with the one farthest from it. Equal pivots give no bound.
        self.p, self.s = np.arange(len(pivots)), apart.argmax(axis=1)
        self.width = apart[self.p, self.s]
        used = self.width > 0
        self.p, self.s, self.width = self.p[used], self.s[used], self.width[used]
        self.from_centroids = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))

    def lower(self, from_pivots: np.ndarray) -> np.ndarray:
        """One row per vector, one column per centroid."""
        low = np.zeros((len(from_pivots), len(self.from_centroids)))
        for p, s, width in zip(self.p, self.s, self.width, strict=True):
            a = from_pivots[:, p, None] * self.from_centroids[None, :, s]
            b = from_pivots[:, s, None] * self.from_centroids[None, :, p]
            np.maximum(low, (np.abs(a - b) - SLACK * (a + b)) / width, out=low)
        return low * (1 - SLACK)


def nearest_centroid(x: np.ndarray, low: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid (ties: the smaller number),
    and how many distances were computed."""
    near = squared(x, centroids[low.argmin(axis=1)])
    row, c = np.nonzero(low ** 2 <= near[:, None] * (1 + SLACK))
    d = squared(x[row], centroids[c])
    order = np.lexsort((c, d, row))
    best = order[np.searchsorted(row[order], np.arange(len(x)))]
    return c[best], d[best], len(x) + len(row)


def cluster(points: DataFrame, k: int, rounds: int, seed: str) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` (squared) of every row of ``points`` (``vec_id, x``), and the centroids.

    The first centroids are the ``k`` vectors whose ids have the smallest
    SHA-256 together with ``seed``. A round assigns every vector to its
    nearest centroid and moves each centroid to the mean of its vectors,
    rounded down; a centroid without vectors stays. With fewer than ``k``
    vectors each of them is a centroid; an empty table gives an empty result.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["x"] for r in points.orderBy(order, "x").limit(k).collect()]
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    pivots = centroids = np.array(first, dtype="int64")

    def with_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["x"])
                if np.abs(x).max() > LARGEST:
                    raise ValueError("a vector is too long for distances of 64 bits")
                far = np.stack([np.sqrt(squared(x, p).astype(float)) for p in pivots], axis=1)
                yield b.assign(from_pivots=list(far))

    kept = written(points.mapInPandas(with_pivots, "vec_id bigint, x array<bigint>, from_pivots array<double>"),
                   "cluster-points")

    def assigned(b: pd.DataFrame, centroids: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.stack(b["x"])
        return x, *nearest_centroid(x, bounds.lower(np.stack(b["from_pivots"])), centroids)[:2]

    for _ in range(rounds):
        centroids = _moved(kept, centroids, assigned, Bounds(pivots, centroids))
    bounds = Bounds(pivots, centroids)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                _, c, d = assigned(b, centroids, bounds)
                yield pd.DataFrame({"vec_id": b["vec_id"], "cluster": c, "distance": d})

    return kept.mapInPandas(final, "vec_id bigint, cluster int, distance bigint"), centroids.tolist()


def _moved(kept: DataFrame, centroids: np.ndarray, assigned, bounds: Bounds) -> np.ndarray:
    """The centroids after one round. Every batch is summed where it lies: one row per cluster leaves it."""
    dims = centroids.shape[1]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x, c, _ = assigned(b, centroids, bounds)
                used = np.unique(c)
                yield pd.DataFrame({"cluster": used, "n": [int((c == u).sum()) for u in used],
                                    "sums": [x[c == u].sum(axis=0) for u in used]})

    totals = (kept.mapInPandas(sums, "cluster int, n bigint, sums array<bigint>").groupBy("cluster")
              .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dims)]).alias("sums")))
    moved = centroids.copy()
    for r in totals.collect():  # one row per centroid
        moved[r["cluster"]] = [s // r["n"] for s in r["sums"]]
    return moved


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3, dims: int = 64,
                       scale: int = 64, seed: str = "1") -> DataFrame:
    """Cluster and squared distance of every usable embedding, with the inertia and a checksum of its centroid."""
    points = whole_vectors(read_table(spark, data_dir, "embeddings"), dims, scale)
    found, centroids = cluster(points, k, rounds, seed)
    found = written(found, "clusters")
    # At most k rows.
    sizes = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    named = [(c, d, sum(sizes.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, d in sizes.items()]
    table = spark.createDataFrame(named, "c int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(table), F.col("cluster") == F.col("c"))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
