"""Link graphs derived from order data, and their rankings.

Part, supplier and customer keys start at 0, so both graphs shift their ids
to leave 0 unused.

- Parts graph: within each order, the low-quantity lines (quantity <= 10)
  ordered by line number then part key; each line links its part to the
  next line's part. Ranking it shows which parts sit at the centre of
  consecutive small purchases.
- Trade graph: each customer (odd id 2c + 1) links to every supplier (even
  id 2s + 2) it bought from; distinct pairs only. Suppliers never link out,
  so all of them are dangling and a few receive very many links.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.operators.graph import graph_profile
from rankflow.operators.ranking import STANDARD, rank_edges
from rankflow.session import default_partitions, new_work_dir
from rankflow.sources.tables import read_table

# Order lines of at most this quantity take part in the parts graph.
LOW_QUANTITY = 10
# Line numbers of an order that are linked in one task.
LINES_PER_BLOCK = 10_000
# Order lines for each task that joins them or looks for distinct trades; it holds them in memory.
LINES_PER_TASK = 1_000_000


def parts_graph(lineitem: DataFrame, max_quantity: float = LOW_QUANTITY,
                partitions: int | None = None) -> DataFrame:
    """Edges ``src, dst`` from each low-quantity order line to the next one in its order.

    Orders are cut into blocks of LINES_PER_BLOCK line numbers, so an order
    with very many lines is split over several tasks. Within a block each line
    links to the next one; the last line of a block links to the first line of
    the order's next block.
    """
    partitions = partitions or default_partitions(lineitem.sparkSession)
    keys = ["l_orderkey", "l_linenumber", "l_partkey"]
    lines = (lineitem.select(*keys, "l_quantity")
             .where((F.col("l_quantity") <= max_quantity)
                    & F.col("l_orderkey").isNotNull()
                    & F.col("l_partkey").isNotNull()
                    & F.col("l_linenumber").isNotNull())
             .select("l_orderkey", F.floor(F.col("l_linenumber") / LINES_PER_BLOCK).alias("block"), "l_linenumber",
                     (F.col("l_partkey") + 1).cast("bigint").alias("part"))
             .repartition(partitions, "l_orderkey", "block"))
    within = Window.partitionBy("l_orderkey", "block").orderBy("l_linenumber", "part")
    inner = lines.select(F.col("part").alias("src"), F.lead("part").over(within).alias("dst"))
    line = F.struct("l_linenumber", "part")
    ends = lines.groupBy("l_orderkey", "block").agg(F.min(line).alias("first"), F.max(line).alias("last"))
    following = Window.partitionBy("l_orderkey").orderBy("block")
    bridges = ends.select(F.col("last.part").alias("src"), F.lead("first.part").over(following).alias("dst"))
    return inner.unionByName(bridges).where(F.col("dst").isNotNull())


def trade_graph(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct edges customer ``2c + 1`` -> supplier ``2s + 2`` over orders and their lines.

    The number of tasks grows with the number of lines, so that none holds more than its share of them.
    """
    partitions = max(default_partitions(lineitem.sparkSession), math.ceil(lineitem.count() / LINES_PER_TASK))
    o = orders.select("o_orderkey", "o_custkey").where(
        F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull())
    li = lineitem.select("l_orderkey", "l_suppkey").where(
        F.col("l_orderkey").isNotNull() & F.col("l_suppkey").isNotNull()).repartition(partitions, "l_orderkey")
    return (o.join(li, o.o_orderkey == li.l_orderkey)
            .select((2 * F.col("o_custkey") + 1).cast("bigint").alias("src"),
                    (2 * F.col("l_suppkey") + 2).cast("bigint").alias("dst"))
            .repartition(partitions, "src", "dst").distinct())


def _rank_derived(edges: DataFrame, rounds: int, label: str) -> DataFrame:
    # A derived edge list is written once, so preparing the ranking (which
    # reads its edges twice) does not derive it twice.
    spark = edges.sparkSession
    work_dir = new_work_dir(spark, label)
    edges.write.mode("error").parquet(f"{work_dir}/edges")
    return rank_edges(spark.read.parquet(f"{work_dir}/edges"), rounds, STANDARD, work_dir=f"{work_dir}/run").ranks


def parts_graph_ranks(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Standard ranks ``id, rank`` of the parts graph (id = part key + 1)."""
    return _rank_derived(parts_graph(read_table(spark, data_dir, "lineitem")), rounds, "parts-ranks")


def trade_graph_ranks(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Standard ranks ``id, rank`` of the customer-to-supplier trade graph."""
    edges = trade_graph(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"))
    return _rank_derived(edges, rounds, "trade-ranks")


def parts_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row structural profile of the parts graph."""
    return graph_profile(parts_graph(read_table(spark, data_dir, "lineitem")))


def trade_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row structural profile of the trade graph."""
    return graph_profile(trade_graph(read_table(spark, data_dir, "orders"),
                                     read_table(spark, data_dir, "lineitem")))
