"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.common import written


def _hung_on_least(edges: DataFrame, with_self: bool) -> DataFrame:
    """Links from every neighbour of each node ``u`` (and ``u`` itself) to the least of them all."""
    least = edges.groupBy(F.col("u").alias("at")).agg(F.least(F.min("v"), F.col("at")).alias("least"))
    moved = edges.join(least, F.col("u") == F.col("at")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select(F.col("at").alias("u"), F.col("least").alias("v"))) if with_self else moved


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``u, v``, numbers or structs of them): the least it is linked to.

    Alternates two steps until nothing changes: hang the larger neighbours of
    every node on its least one, then the smaller ones. The number of rounds
    grows with the logarithm of the longest path. Every round is written to
    the shared folder. Ids linked only to themselves are left out.
    """
    now, mark = edges.select("u", "v").where("u != v").distinct(), None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Only links from the larger end are kept, so each step halves what it reads.
        large = _hung_on_least(both, with_self=False).where("u > v").unionByName(
            both.groupBy("u").agg(F.min("v").alias("v")).where("u > v")).distinct()
        large = written(large, "links")
        now = written(_hung_on_least(large, with_self=True).where("u > v").distinct(), "links")
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == mark:
            break
        mark = seen
    return (now.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
