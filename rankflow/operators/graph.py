"""Structural operators on directed edge tables.

An edge table has columns ``src`` and ``dst`` (bigint). Repeated rows are
repeated links and count everywhere; self-links count too. Every operator is
a lazy DataFrame plan. Degree counts use one aggregation whose partial
(map-side) stage collapses hub keys before the shuffle, so a vertex that
receives a large share of all links does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions import is_sink


def link_edges(links: DataFrame) -> DataFrame:
    """Links with a resolved target: the rows of ``links`` whose ``dst`` is not null."""
    return links.select("src", "dst").where(F.col("dst").isNotNull() & F.col("src").isNotNull())


def vertex_degrees(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """One row per vertex: ``id, out_degree, in_degree``.

    Vertices are the ids that are the source or target of an edge, except the
    sink. ``out_degree`` counts all of a vertex's edges, those to the sink
    included; ``in_degree`` counts edges entering it.
    """
    out_side = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    in_side = (edges.where(~is_sink(F.col("dst"), sink_id))
                    .select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return (out_side.unionByName(in_side)
            .where(~is_sink(F.col("id"), sink_id))
            .groupBy("id")
            .agg(F.sum("o").cast("bigint").alias("out_degree"),
                 F.sum("i").cast("bigint").alias("in_degree")))


def vertex_set(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """Distinct vertices with ``has_out`` and ``has_in`` flags."""
    return vertex_degrees(edges, sink_id).select(
        "id",
        (F.col("out_degree") > 0).alias("has_out"),
        (F.col("in_degree") > 0).alias("has_in"),
    )


def out_degrees(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """Out-degree of every vertex, 0 for vertices that only receive links."""
    return vertex_degrees(edges, sink_id).select("id", "out_degree")


def in_degrees(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """In-degree of every vertex, 0 for vertices no link enters."""
    return vertex_degrees(edges, sink_id).select("id", "in_degree")


def dangling_vertices(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """Vertices that receive links but send none: ``id, in_degree``."""
    return (vertex_degrees(edges, sink_id)
            .where(F.col("out_degree") == 0)
            .select("id", "in_degree"))


def no_inlink_vertices(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """Vertices that send links but receive none: ``id, out_degree``."""
    return (vertex_degrees(edges, sink_id)
            .where(F.col("in_degree") == 0)
            .select("id", "out_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """``id, neighbors``: each source with all its targets sorted ascending.

    Repeats and self-links are kept, so the total list length equals the edge
    count. A source's list is one row by definition, so the longest list must
    fit in one task's memory; ``collect_list`` is combined map-side first.
    """
    return (edges.groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def close_dangling(edges: DataFrame, sink_id: int = 0) -> DataFrame:
    """Every edge plus one edge ``v -> sink`` per dangling vertex, flagged ``added``.

    The result has ``src, dst, added``; after closing, every vertex except the
    sink has out-degree at least 1.
    """
    kept = edges.select("src", "dst", F.lit(False).alias("added"))
    extra = (dangling_vertices(edges, sink_id)
             .select(F.col("id").alias("src"), F.lit(sink_id).cast("bigint").alias("dst"),
                     F.lit(True).alias("added")))
    return kept.unionByName(extra)


def graph_profile(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """One-row profile: sizes, repeats, self-links, dangling and unlinked vertices, max degrees.

    Columns: ``vertices, edges, duplicates, self_loops, dangling, no_inlink,
    max_out, max_in``; all 0 for an empty edge table.
    """
    pairs = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
             .agg(F.count(F.lit(1)).alias("distinct_pairs"),
                  F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("edges"),
                  F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0))
                  .cast("bigint").alias("self_loops")))
    degrees = vertex_degrees(edges, sink_id).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_inlink"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in"),
    )
    # Both sides are single-row aggregates, so the cross join is of two rows.
    return degrees.crossJoin(pairs).select(
        F.col("vertices").cast("bigint"),
        "edges",
        (F.col("edges") - F.col("distinct_pairs")).cast("bigint").alias("duplicates"),
        "self_loops",
        F.col("dangling").cast("bigint"),
        F.col("no_inlink").cast("bigint"),
        "max_out",
        "max_in",
    )


def initial_state(edges: DataFrame, sink_id: int = 0) -> DataFrame:
    """Starting rank state ``id, neighbors, rank``.

    One row per vertex (sources and targets except the sink): its targets
    sorted ascending, repeats, self-links and sink entries kept, or ``[sink]``
    when it has none; and the uniform rank 1/N. One aggregation builds the
    lists: every edge contributes its target to its source, and every entered
    vertex contributes a null (which ``collect_list`` skips) so that it gets
    a row. N is counted in a second pass over the edges.
    """
    targets = edges.where(~is_sink(F.col("src"), sink_id)).select(F.col("src").alias("id"), F.col("dst").alias("t"))
    entered = (edges.where(~is_sink(F.col("dst"), sink_id))
               .select(F.col("dst").alias("id"), F.lit(None).cast("bigint").alias("t")))
    lists = (targets.unionByName(entered).groupBy("id")
             .agg(F.sort_array(F.collect_list("t")).alias("lst")))
    n = lists.agg(F.count(F.lit(1)).alias("n"))
    return (lists.crossJoin(F.broadcast(n))  # one row
            .select(
                "id",
                F.when(F.size("lst") == 0, F.array(F.lit(sink_id).cast("bigint"))).otherwise(F.col("lst"))
                .alias("neighbors"),
                (F.lit(1.0) / F.col("n")).alias("rank"),
            ))


def drop_sink(df: DataFrame, sink_id: int | None, column: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``column`` is not the sink."""
    return df.where(~is_sink(F.col(column), sink_id))


def edge_contributions(edges: DataFrame, ranks: DataFrame, split: bool = True) -> DataFrame:
    """``id, contrib``: each edge re-keyed by its target with its source's rank.

    With ``split`` the rank is divided by the source's out-degree (repeats
    counted); without, the whole rank travels along every edge.
    """
    sent = ranks.select(F.col("id").alias("src"), "rank")
    if split:
        degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
        sent = sent.join(degree, "src").select("src", (F.col("rank") / F.col("out_degree")).alias("rank"))
    return edges.join(sent, "src").select(F.col("dst").alias("id"), F.col("rank").alias("contrib"))


def with_sink_row(ranks: DataFrame, sink_id: int = 0) -> DataFrame:
    """Ranks without any sink row, plus the sink with rank 0."""
    sink = ranks.sparkSession.createDataFrame([(sink_id, 0.0)], "id BIGINT, rank DOUBLE")
    return drop_sink(ranks.select("id", "rank"), sink_id).unionByName(sink)


def filter_vertices(ranks: DataFrame, max_id: int = 100) -> DataFrame:
    """Ranks of the vertices with ``id <= max_id``: a cut by id, never a top-k."""
    return ranks.where(F.col("id") <= max_id)
