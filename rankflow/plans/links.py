"""Jobs over the crawl graph (the ``links`` table of a data folder).

A link is a row of ``links`` with a resolved target (non-null ``dst``);
repeated rows are repeated links and self-links count. The vertices are the
ids that are the source or target of a link; 0 never occurs, so it is free to
serve as the sink where a job needs one.

Jobs that write take an ``out_dir``; without one they write to a fresh folder
under the session's shared working folder.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import graph as g
from rankflow.operators.ranking import (
    LOSSY,
    STANDARD,
    UNDAMPED,
    RankGraph,
    RankResult,
    Variant,
    iterate,
    prepare_graph,
    trace_frame,
)
from rankflow.session import free_path, kept_table, new_work_dir
from rankflow.sources.edge_text import read_edge_text, write_edge_text
from rankflow.sources.rank_text import read_rank_text, read_total_text, total_frame, write_rank_text, write_total_text
from rankflow.sources.state_text import LIST_DDL, round_text_writer, write_state_text
from rankflow.sources.tables import read_table

log = logging.getLogger(__name__)

SINK = 0


def crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of the crawl graph: ``src, dst`` rows with a resolved target."""
    return g.link_edges(read_table(spark, data_dir, "links"))


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, has_out, has_in`` for every page of the crawl graph."""
    return g.vertex_set(crawl_links(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, out_degree`` for every page, repeats and self-links counted."""
    return g.out_degrees(crawl_links(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, in_degree`` for every page; the hubs have the largest values."""
    return g.in_degrees(crawl_links(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, neighbors`` for every page that links out."""
    return g.adjacency(crawl_links(spark, data_dir))


def dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that receive links but send none: ``id, in_degree``."""
    return g.dangling_vertices(crawl_links(spark, data_dir))


def no_inlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages no link points at: ``id, out_degree``."""
    return g.no_inlink_vertices(crawl_links(spark, data_dir))


def closed_edges(spark: SparkSession, data_dir: str, sink_id: int = SINK) -> DataFrame:
    """Every link plus an edge to the sink from each dangling page: ``src, dst, added``."""
    return g.close_dangling(crawl_links(spark, data_dir), sink_id)


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the crawl graph, with the count of unresolved link rows."""
    links = read_table(spark, data_dir, "links")
    nulls = links.agg(F.count(F.when(F.col("dst").isNull(), 1)).cast("bigint").alias("null_dst_rows"))
    return g.graph_profile(g.link_edges(links)).crossJoin(nulls)  # two one-row aggregates


def initial_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Starting state ``id, neighbors, rank`` of the crawl graph, written as state text lines.

    Returns the rows as computed; the text lines go to ``out_dir/state``.
    """
    out_dir = out_dir or new_work_dir(spark, "initial-state")
    state = g.initial_state(crawl_links(spark, data_dir), SINK)
    write_state_text(state, free_path(spark, f"{out_dir}/state"))
    return state


def closed_lists(edges: DataFrame, graph: RankGraph) -> DataFrame:
    """Sorted out-lists, ``[sink]`` for dangling vertices, bucketed like the graph's rank tables; built once per run."""
    return kept_table(edges.sparkSession, graph.work_dir, "lists", LIST_DDL, "id",
                      lambda: (g.initial_state(edges, SINK).select("id", "neighbors"), graph.buckets))


def rank_links(
    spark: SparkSession,
    data_dir: str,
    variant: Variant,
    rounds: int = 10,
    *,
    work_dir: str | None = None,
    write_state_rounds: bool = False,
    buckets: int | None = None,
    tolerance: float = 0.0,
    keep_rounds: bool = False,
) -> RankResult:
    """Rank the crawl graph. The last rounds' rank tables stay in ``work_dir`` for a restart, all with ``keep_rounds``;
    with ``write_state_rounds`` each round is also written as state text lines."""
    work_dir = work_dir or new_work_dir(spark, "links-rank")
    edges = crawl_links(spark, data_dir)
    graph = prepare_graph(edges, buckets=buckets, work_dir=work_dir)
    hook = round_text_writer(closed_lists(edges, graph), f"{graph.work_dir}/state") if write_state_rounds else None
    result = iterate(graph, rounds, variant, on_round=hook, tolerance=tolerance,
                     keep_rounds=keep_rounds)
    result.ranks = result.ranks.select("id", "rank")
    for i, total in result.trace:
        log.info("total rank after round %d: %r", i, total)
    return result


def standard_ranks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard ranks of the crawl graph, written as ``(id,rank)`` lines and read back."""
    out_dir = out_dir or new_work_dir(spark, "standard-ranks")
    result = rank_links(spark, data_dir, STANDARD, work_dir=f"{out_dir}/run")
    ranks = free_path(spark, f"{out_dir}/ranks")
    write_rank_text(result.ranks, ranks)
    return read_rank_text(spark, ranks)


def undamped_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undamped ranks of the crawl graph; the total after each round is logged."""
    return rank_links(spark, data_dir, UNDAMPED).ranks


def lossy_ranks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lossy ranks of the crawl graph; every round is written as state text lines."""
    out_dir = out_dir or new_work_dir(spark, "lossy-ranks")
    return rank_links(spark, data_dir, LOSSY, work_dir=out_dir, write_state_rounds=True).ranks


def mass_trace(spark: SparkSession, data_dir: str, variant: Variant, rounds: int = 10) -> DataFrame:
    """``iteration, total``: the total rank after each round."""
    return trace_frame(spark, rank_links(spark, data_dir, variant, rounds).trace)


def standard_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank after each of ten standard rounds (every total should be 1)."""
    return mass_trace(spark, data_dir, STANDARD)


def undamped_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank after each of ten undamped rounds."""
    return mass_trace(spark, data_dir, UNDAMPED)


def lossy_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank after each of ten lossy rounds, showing the mass the losses drain."""
    return mass_trace(spark, data_dir, LOSSY)


def lossy_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten lossy rounds with per-round state text, then the ``final PR`` total line."""
    out_dir = out_dir or new_work_dir(spark, "lossy-total")
    result = rank_links(spark, data_dir, LOSSY, work_dir=out_dir, write_state_rounds=True)
    total = free_path(spark, f"{out_dir}/total")
    write_total_text(total_frame(result.ranks), total)
    return read_total_text(spark, total)


def configured_ranks(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 10,
    damping: float = 0.85,
    teleport_all: bool = True,
    share_scale: int | None = None,
) -> DataFrame:
    """Ranks of the crawl graph with every option of the iterated ranking."""
    return rank_links(spark, data_dir, Variant(damping, teleport_all, share_scale), rounds).ranks


def converged_ranks(spark: SparkSession, data_dir: str, tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """Standard ranks of the crawl graph, iterated until they hardly move.

    Stops after the first round in which the ranks' absolute changes add up to
    less than ``tolerance``, or after ``max_rounds``; ``rounds`` and
    ``converged`` say which.
    """
    if tolerance <= 0 or max_rounds < 1:
        raise ValueError("need tolerance > 0 and max_rounds >= 1")
    result = rank_links(spark, data_dir, STANDARD, max_rounds, tolerance=tolerance)
    return result.ranks.select("id", "rank", F.lit(result.rounds_run).alias("rounds"),
                               F.lit(result.changes[-1] < tolerance).alias("converged"))


def most_linked(edges: DataFrame) -> DataFrame:
    """One row ``id``: the page that most links enter, the lowest id on ties."""
    return g.in_degrees(edges).orderBy(F.desc("in_degree"), "id").limit(1).select("id")


def chosen_pages(edges: DataFrame, seeds: DataFrame | list[int] | None) -> DataFrame:
    """``seeds`` as a table ``id``; None stands for the page that most links enter."""
    if seeds is None:
        return most_linked(edges)
    return seeds if isinstance(seeds, DataFrame) else edges.sparkSession.createDataFrame([(s,) for s in seeds],
                                                                                         "id bigint")


def seeded_ranks(spark: SparkSession, data_dir: str, seeds: DataFrame | list[int] | None = None,
                 rounds: int = 10) -> DataFrame:
    """How close each page is to the ``seeds``: ranks of a walk that always returns to them.

    ``seeds`` are ids or a table of them, pages of the graph and at least one.
    By default the seed is the page that most links enter, the lowest id on ties.
    """
    edges = crawl_links(spark, data_dir)
    graph = prepare_graph(edges, work_dir=new_work_dir(spark, "seeded-ranks"))
    if graph.n == 0 and seeds is None:
        return graph.vertices.select("id", F.lit(0.0).alias("rank"))
    return iterate(graph, rounds, STANDARD, seeds=chosen_pages(edges, seeds)).ranks.select("id", "rank")


def rank_changes(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """``iteration, id, change``: how far each page's standard rank moved in every round."""
    if rounds < 1:
        raise ValueError("need rounds >= 1")
    ranks = rank_links(spark, data_dir, STANDARD, rounds, keep_rounds=True).round_ranks
    # All rounds have the same buckets, so each pair of rounds is joined where it lies.
    tables = [after.select("id", "rank").join(before.select("id", F.col("rank").alias("previous")).hint("shuffle_hash"),
                                              "id")
              .select(F.lit(i).alias("iteration"), "id", (F.col("rank") - F.col("previous")).alias("change"))
              for i, (before, after) in enumerate(pairwise(ranks), 1)]
    return reduce(DataFrame.unionByName, tables)


def edge_lines_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the links as headerless ``src,dst`` lines and read the folder back."""
    out_dir = out_dir or new_work_dir(spark, "edge-lines")
    path = free_path(spark, f"{out_dir}/edges")
    write_edge_text(read_table(spark, data_dir, "links"), path)
    return read_edge_text(spark, path)
