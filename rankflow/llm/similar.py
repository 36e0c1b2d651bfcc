"""Near-duplicate vectors by a pivot-permutation index.

A few vectors that lie far apart serve as pivots. Every vector is described by
its nearest pivots, nearest first, and stands in the inverted list of each.
Vectors of nearly the same direction have most of these pivots in common, so
two vectors of a list are compared only if they share enough pivots; then
their cosine decides.

Equal vectors are compared once, with their number. A pair of vectors is
looked at in one list alone, that of the first pivot they share, and long
lists are cut into blocks, one task for each pair of blocks. A task returns a
row for each vector with its number of links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import look_up, written
from rankflow.llm.components import components
from rankflow.llm.neighbours import usable
from rankflow.sources.tables import read_table

# Vectors from which the pivots are chosen.
SAMPLE = 4096
ROWS_PER_BLOCK = 4096
# Rows of a block that are compared at a time.
ROWS_AT_ONCE = 256


def unit(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` scaled to length one. Very large and small numbers do not overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def far_apart(sample: np.ndarray, pivots: int, closest: float = 0.7) -> np.ndarray:
    """Up to ``pivots`` rows of ``sample`` whose cosines with each other stay below ``closest``."""
    chosen = np.zeros((0, sample.shape[1]))
    for v in sample:
        if len(chosen) < pivots and not (chosen @ v >= closest).any():
            chosen = np.vstack([chosen, v])
    return chosen


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the ``n`` nearest pivots of each row, nearest first, and the same as packed bits."""
    near = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :n]
    bits = np.zeros((len(x), -(-len(pivots) // 64) * 64), dtype=bool)
    np.put_along_axis(bits, near, True, axis=1)
    return near.astype("int32"), np.packbits(bits, axis=1, bitorder="little")


def linked_rows(x: np.ndarray, bits: np.ndarray, side: np.ndarray, pivot: int, shared: int, least: float,
                copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a list's blocks: how many vectors it is linked to here, and the first row of its group.

    Rows with an equal ``side`` have met elsewhere, unless all sides are equal.
    """
    words = bits.view("uint64")
    before = np.packbits(np.arange(words.shape[1] * 64) < pivot, bitorder="little").view("uint64")
    found, group = np.zeros(len(x), dtype="int64"), np.arange(len(x))
    one_block = (side == side[0]).all()
    for at in range(0, len(x), ROWS_AT_ONCE):
        mine = slice(at, at + ROWS_AT_ONCE)
        common = words[mine, None, :] & words[None, at:, :]
        near = np.bitwise_count(common).sum(axis=2) >= shared
        near &= ~(common & before).any(axis=2)
        near &= np.arange(len(near))[:, None] < np.arange(near.shape[1])[None, :]
        if not one_block:
            near &= side[mine, None] != side[None, at:]
        cols = np.flatnonzero(near.any(axis=0))
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            continue
        near = near[np.ix_(rows, cols)] & (x[at + rows] @ x[at + cols].T >= least)
        found[at + rows] += near @ copies[at + cols]
        found[at + cols] += copies[at + rows] @ near
        for i, hits in zip(at + rows, near, strict=True):
            others = group[at + cols[hits]]
            if (others != group[i]).any():
                joined = np.unique([group[i], *np.unique(others)])
                group[np.isin(group, joined)] = joined[0]
    return found, group


def near_vectors(vectors: DataFrame, least: float, *, pivots: int = 256, nearest: int = 8, shared: int = 2,
                 ) -> DataFrame:
    """``vec_id, n_links, component_id``: how many vectors each one is linked to, and the least id reachable over links.

    ``vectors`` has ``vec_id, embedding, label``. Vectors are linked if their
    labels are equal and not null and their cosine is ``least`` or more. Rows
    without a usable vector or label are linked to nothing; rows without an id
    are left out, and repeated rows count as vectors of their own. ``pivots``
    should grow with the table: a list holds about ``nearest / pivots`` of a
    label's vectors. They are chosen from ``SAMPLE`` vectors; every vector is
    in the index.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label",
                                                             F.col("embedding").alias("x"))
    fit = usable(F.col("x")) & F.col("label").isNotNull()
    kind, label = (vectors.schema[c].dataType.simpleString() for c in ("embedding", "label"))
    distinct = written(rows.where(fit).groupBy("label", "x")
                       .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = distinct.select("label", "x", "rep", "copies", F.lit(0).cast("bigint").alias("others"),
                            F.col("rep").alias("component"))
    sample = [r["x"] for r in distinct.select("x").orderBy(F.xxhash64("x"), "x").limit(SAMPLE).collect()]
    if sample:
        links = _links(distinct, sample, kind, label, least, pivots, nearest, shared)
        groups = components(links.select(F.col("rep").alias("u"), F.col("root").alias("v")))
        counts = links.groupBy("rep").agg(F.sum("others").alias("others"))
        named = counts.join(groups, F.col("rep") == F.col("id"), "left").select(
            F.col("rep").alias("r"), F.col("others").alias("o"), F.col("component").alias("c"))
        found = distinct.join(named, F.col("rep") == F.col("r"), "left").select(
            "label", "x", "rep", "copies", F.coalesce("o", F.lit(0)).alias("others"),
            F.coalesce("c", "rep").alias("component"))
    # Only vectors with links have anything to look up.
    linked = written(found.where("others > 0 or copies > 1"), "linked")
    return look_up(rows, linked, ["label", "x"], "copies").select(
        "vec_id", F.coalesce(F.col("others") + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))


def _links(distinct: DataFrame, sample: list, kind: str, label: str, least: float, pivots: int, nearest: int,
           shared: int) -> DataFrame:
    """``rep, others, root`` for the vectors of every list that are linked to any in it."""
    dims = {len(x) for x in sample}
    chosen = {d: far_apart(unit(np.array([x for x in sample if len(x) == d], dtype=float)), pivots) for d in dims}

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, same in b.groupby(b["x"].map(len)):
                x = unit(np.stack(same["x"]).astype(float))
                # Vectors of a size that the sample lacks are all compared with each other.
                own = chosen.get(x.shape[1], np.zeros((1, x.shape[1])))
                near, bits = nearest_pivots(x, own, nearest)
                yield same.assign(near=list(near), bits=[r.tobytes() for r in bits])

    columns = f"label {label}, x {kind}, rep bigint, copies bigint"
    index = written(distinct.mapInPandas(described, f"{columns}, near array<int>, bits binary"), "pivot-index")
    listed = index.withColumn("pivot", F.explode("near")).withColumn("size", F.size("x"))
    key = ["label", "size", "pivot"]
    blocks = (listed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(*key, F.ceil(F.col("n") / ROWS_PER_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (listed.join(blocks, key).withColumn("side", own).withColumn("met", met)
             .withColumns({"a": F.least("side", "met"), "b": F.greatest("side", "met")}))

    def search(b: pd.DataFrame) -> pd.DataFrame:
        # A block meets itself in a task of its own.
        bits = np.frombuffer(b"".join(b["bits"]), dtype="uint8").reshape(len(b), -1)
        enough = min(shared, len(b["near"].iloc[0]))
        others, group = linked_rows(unit(np.stack(b["x"]).astype(float)), bits, b["side"].to_numpy(),
                                    int(b["pivot"].iloc[0]), enough, least, b["copies"].to_numpy())
        some, rep = others > 0, b["rep"].to_numpy()
        return pd.DataFrame({"rep": rep[some], "others": others[some], "root": rep[group[some]]})

    return written(dealt.groupBy(*key, "a", "b").applyInPandas(search, "rep bigint, others bigint, root bigint"),
                   "vector-links")


def similar_embeddings(spark: SparkSession, data_dir: str, least: float = 0.98) -> DataFrame:
    """Links and component of every embedding among those of its label; the least of a component is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), least)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
