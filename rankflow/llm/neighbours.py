"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Each vector is scaled to length one, padded with zeros to ``bits`` dimensions
and rotated at random; the signs of the result are its code. Two scalars
correct the code's inner product with a rotated query into an unbiased
estimate, and bound its error. A query compares the estimates of all vectors,
computes the true product of the most promising ones, and then of every other
vector whose estimate plus error bound still reaches the k-th best of those.

Queries and vectors meet in blocks of bounded size, one task for each pair of
blocks, and the best of all blocks are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.llm.common import written
from rankflow.sources.tables import read_table

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
# Queries whose estimates are held at a time.
QUERIES_AT_ONCE = 256


@lru_cache(maxsize=4)
def rotation(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """The first ``dims`` columns of a random rotation of ``bits`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dims)))
    return q * np.sign(np.diag(r))


def encode(x: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes of the rows of ``x``, the factor that corrects a code's product, and the error for a unit query."""
    length = np.linalg.norm(x, axis=1)
    turned = (x / length[:, None]) @ rotation(x.shape[1], bits).T
    fit = np.abs(turned).sum(axis=1) / math.sqrt(bits)  # the code's product with the vector itself
    error = length * np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit / math.sqrt(max(1, bits - 1))
    return np.packbits(turned > 0, axis=1), length / fit / math.sqrt(bits), error


def nearest_in_block(ids: np.ndarray, x: np.ndarray, codes: np.ndarray, factor: np.ndarray, error: np.ndarray,
                     query_ids: np.ndarray, queries: np.ndarray, k: int, sureness: float) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of a block's vectors for each query, the query's own id left out."""
    bits = codes.shape[1] * 8
    signs = np.unpackbits(codes, axis=1).astype("float32") * 2 - 1
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        own, q = query_ids[at:at + QUERIES_AT_ONCE], queries[at:at + QUERIES_AT_ONCE]
        guess = (q @ rotation(q.shape[1], bits).T).astype("float32") @ signs.T * factor.astype("float32")
        most = guess + sureness * np.linalg.norm(q, axis=1)[:, None].astype("float32") * error.astype("float32")
        same = own[:, None] == ids[None, :]
        most[same] = guess[same] = -np.inf
        if len(ids) > 2 * k:
            first = np.argpartition(-guess, 2 * k, axis=1)[:, :2 * k]
            true = np.einsum("qd,qcd->qc", q, x[first])
            true[np.take_along_axis(same, first, axis=1)] = -np.inf
            bar = np.partition(true, -k, axis=1)[:, -k]
            row, col = np.nonzero(most >= (bar - 1e-6 * np.abs(bar))[:, None])
        else:
            row, col = np.nonzero(~same)
        row, col = row[~same[row, col]], col[~same[row, col]]
        score = np.einsum("id,id->i", q[row], x[col])
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        yield pd.DataFrame({"query_id": own[row[best]], "vec_id": ids[col[best]], "score": score[best]})


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not all zero, and free of null or non-finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int, *, bits: int = 256, sureness: float = 3.0) -> DataFrame:
    """The ``k`` nearest vectors of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows without an id, unusable
    vectors and vectors of another than the most frequent dimension take no
    part. Ties go to the smaller id; repeated rows are candidates of their
    own, but of the query rows with one id only the least vector asks.
    ``sureness`` is the error bound in standard deviations: more finds more and
    computes more.
    """
    x = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("x"), is_query.alias("is_query"))
         .where(F.col("vec_id").isNotNull() & usable(F.col("x"))))
    sizes = (x.groupBy(F.size("x").alias("dims"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"))
             .orderBy(F.desc("n"), "dims").first())
    dims, n, queries = sizes or (1, 0, 0)
    blocks, query_blocks = math.ceil(n / VECTORS_PER_BLOCK) or 1, math.ceil(queries / QUERIES_PER_BLOCK) or 1

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                codes, factor, error = encode(np.stack(b["x"]), bits)
                yield b.assign(code=[c.tobytes() for c in codes], factor=factor, error=error)

    same = x.where(F.size("x") == dims)
    index = written(same.mapInPandas(coded, "vec_id bigint, x array<double>, is_query boolean, code binary, "
                                            "factor double, error double"), "codes")

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    def search(b: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(b) or not len(q):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        codes = np.frombuffer(b"".join(b["code"]), dtype="uint8").reshape(len(b), -1)
        return pd.concat(nearest_in_block(
            b["vec_id"].to_numpy(), np.stack(b["x"]), codes, b["factor"].to_numpy(), b["error"].to_numpy(),
            q["vec_id"].to_numpy(), np.stack(q["x"]), k, sureness))

    left = dealt(index.drop("is_query"), "block", blocks, "query_block", query_blocks)
    asking = index.where("is_query").groupBy("vec_id").agg(F.min("x").alias("x"))
    right = dealt(asking, "query_block", query_blocks, "block", blocks)
    found = (left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20, among all other rows."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0, k)
