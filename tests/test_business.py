"""The order-data graphs, including an order far larger than a partition."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankflow.plans import business
from rankflow.plans.business import parts_graph, trade_graph

SCHEMA = "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE"


def brute_force_parts_graph(lineitem):
    lines = lineitem.where((F.col("l_quantity") <= 10) & F.col("l_orderkey").isNotNull()
                           & F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull())
    w = Window.partitionBy("l_orderkey").orderBy("l_linenumber", "l_partkey")
    return (lines.select((F.col("l_partkey") + 1).alias("src"), F.lead(F.col("l_partkey") + 1).over(w).alias("dst"))
            .where(F.col("dst").isNotNull()))


def test_hot_order_split_over_partitions(spark):
    rows = []
    # Order 7 holds most lines; the others are small, with repeated and null keys.
    for i in range(600):
        rows.append((7, (i * 37) % 101, 1, i // 3, float(i % 12)))
    for o in range(1, 40):
        for j in range(o % 5):
            rows.append((o * 100, o + j, 1, j, 3.0))
    rows += [(5, 1, 1, 1, 1.0), (5, 1, 1, 1, 1.0), (5, None, 1, 2, 1.0), (None, 3, 1, 1, 1.0), (5, 9, 1, 3, 50.0)]
    lineitem = spark.createDataFrame(rows, SCHEMA)
    expected = Counter(tuple(r) for r in brute_force_parts_graph(lineitem).collect())
    for partitions in (1, 3, 8, 64):
        got = Counter(tuple(r) for r in parts_graph(lineitem, partitions=partitions).collect())
        assert got == expected, partitions


def test_trade_graph_takes_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(business, "LINES_PER_TASK", 5)
    orders = spark.createDataFrame([(o, o % 7) for o in range(50)] + [(None, 1), (51, None)],
                                   "o_orderkey BIGINT, o_custkey BIGINT")
    lines = [(o, o % 3) for o in range(60)] * 2 + [(None, 1), (4, None)]
    edges = trade_graph(orders, spark.createDataFrame(lines, "l_orderkey BIGINT, l_suppkey BIGINT"))
    assert edges.rdd.getNumPartitions() == 25
    assert sorted(map(tuple, edges.collect())) == sorted({(2 * (o % 7) + 1, 2 * (o % 3) + 2) for o in range(50)})
