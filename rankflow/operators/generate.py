"""Chain-graph generator.

A spec value k describes k chains of k vertices with ids 1..k²: vertex i
links to i + 1, except that the tail of each chain (every i divisible by k)
links to the sink 0. Every vertex therefore has out-degree 1, the k chain
heads have no in-link and the k tails dangle into the sink.

Generation is two explodes: one row per chain first, then a hash repartition
of the chains, then one row per position. A single large k (up to 46340, so
about 2.1 billion edges) is thereby spread over all tasks instead of being
produced by the one task that read its spec line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.session import default_partitions

SINK = 0


def chain_edges(specs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Edges ``spec_file, line_no, src, dst`` for every usable spec row (columns ``spec_file, line_no, k``).

    Lines are independent: ids overlap across lines, and the same k on two
    lines yields each edge twice.
    """
    partitions = partitions or default_partitions(specs.sparkSession)
    k = F.col("k").cast("bigint")
    chains = (specs.select("spec_file", "line_no", k.alias("k"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), k - 1)).alias("chain"))
              .repartition(partitions, "spec_file", "line_no", "chain"))
    positions = chains.select("spec_file", "line_no", "k", "chain",
                              F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k"))).alias("pos"))
    src = F.col("chain") * F.col("k") + F.col("pos")
    dst = F.when(F.col("pos") == F.col("k"), F.lit(SINK).cast("bigint")).otherwise(src + 1)
    return positions.select("spec_file", "line_no", src.alias("src"), dst.alias("dst"))


def chain_graph(spark: SparkSession, k: int, partitions: int | None = None) -> DataFrame:
    """Edges ``src, dst`` of the chain graph for one k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spec = spark.createDataFrame([("k", 1, k)], "spec_file STRING, line_no BIGINT, k BIGINT")
    return chain_edges(spec, partitions).select("src", "dst")
