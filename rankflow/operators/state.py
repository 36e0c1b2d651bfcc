"""Operators on saved rank state ``id, neighbors, rank``.

A state row names a vertex, its out-list and its current rank. 0 is the sink:
it has no row of its own and appears in the lists of dangling vertices.
Rows identical in all columns count once; a null rank counts as 0 and a null
list as empty. For ranking, an empty list behaves as ``[0]`` (its rank
dangles), and a vertex named in a list without a row of its own has rank 0
and list ``[0]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.ranking import RankResult, Variant, iterate, prepare_graph
from rankflow.session import checksum, default_partitions, kept_table, new_work_dir, run_dir, saved_table
from rankflow.sources.state_text import LIST_DDL, STATE_DDL, round_text_writer

SINK = 0


def distinct_state(state: DataFrame) -> DataFrame:
    """Rows of ``state`` with verbatim copies removed.

    Saved state holds one row per vertex plus verbatim copies left by retried
    writers, so rows with the same id are copies and keeping one per id removes
    them. Deduplicating on the id (combined map-side) leaves the rows
    hash-partitioned by id, which the joins on id that follow reuse.
    """
    return state.select("id", "neighbors", "rank").dropDuplicates(["id"])


def _clean(state: DataFrame) -> DataFrame:
    return distinct_state(state).select(
        "id",
        F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")).alias("neighbors"),
        F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"),
    )


def scatter(state: DataFrame) -> DataFrame:
    """``from_id, id, contrib``: each vertex's rank split evenly over its list entries."""
    s = _clean(state).where(F.size("neighbors") > 0)
    return s.select(
        F.col("id").alias("from_id"),
        F.explode("neighbors").alias("id"),
        (F.col("rank") / F.size("neighbors")).alias("contrib"),
    )


def out_degrees(state: DataFrame) -> DataFrame:
    """``id, out_degree``: length of each vertex's list (0 for an empty or null list)."""
    return _clean(state).select("id", F.size("neighbors").cast("bigint").alias("out_degree"))


def inflow(state: DataFrame) -> DataFrame:
    """``id, inflow``: rank received in one round by every id named in a list, the sink included."""
    return scatter(state).groupBy("id").agg(F.sum("contrib").alias("inflow"))


def inflow_merge(state: DataFrame) -> DataFrame:
    """Structure merged with one round's inflow: ``id, neighbors, inflow``.

    One row per id with a row or named in a list, except the sink; neighbors
    sorted ([] for a null list or a vertex without a row); inflow null when no
    list names the vertex. A full outer join of the two keyed inputs.
    """
    s = _clean(state).select("id", F.sort_array("neighbors").alias("neighbors"))
    received = inflow(state).where(F.col("id") != SINK)
    return (s.join(received, "id", "full")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"),
                    "inflow"))


def dangling_mass(state: DataFrame, share_scale: int = 10000) -> DataFrame:
    """One row ``mass, n, share, share_truncated`` for one round from saved state.

    mass is the rank reaching the sink (an empty or null list counts as
    ``[0]``); n counts the vertices, rows plus ids named only in lists.
    """
    s = _clean(state)
    lists = F.when(F.size("neighbors") == 0, F.array(F.lit(SINK).cast("bigint"))).otherwise(F.col("neighbors"))
    s = s.select("id", "rank", lists.alias("l"))
    zeros = F.size(F.filter("l", lambda x: x == SINK))
    mass = s.agg(F.coalesce(F.sum(F.col("rank") * zeros / F.size("l")), F.lit(0.0)).alias("mass"))
    ids = s.select("id").unionByName(
        s.select(F.explode("l").alias("id")).where(F.col("id") != SINK))
    n = ids.distinct().agg(F.count(F.lit(1)).alias("n"))
    return (mass.crossJoin(n)  # two one-row aggregates
            .select("mass", "n",
                    F.when(F.col("n") > 0, F.col("mass") / F.col("n")).otherwise(F.lit(0.0)).alias("share"),
                    F.when(F.col("n") > 0, F.floor(F.col("mass") / F.col("n") * share_scale) / share_scale)
                    .otherwise(F.lit(0.0)).alias("share_truncated")))


def state_edges(state: DataFrame) -> DataFrame:
    """Edges ``src, dst`` of the state's lists; an empty list becomes one edge to the sink."""
    return _list_edges(_clean(state))


def _list_edges(clean: DataFrame) -> DataFrame:
    lists = F.when(F.size("neighbors") == 0, F.array(F.lit(SINK).cast("bigint"))).otherwise(F.col("neighbors"))
    return clean.select(F.col("id").alias("src"), F.explode(lists).alias("dst"))


def _holds_state(spark: SparkSession, work_dir: str, state: DataFrame) -> bool | None:
    saved = saved_table(spark, work_dir, "clean", STATE_DDL, "id")
    columns = ["id", "neighbors", "rank"]
    return None if saved is None else checksum(saved, columns) == checksum(_clean(state), columns)


def run_state_rounds(
    state: DataFrame,
    rounds: int,
    variant: Variant,
    *,
    work_dir: str | None = None,
    buckets: int | None = None,
    text_dir: str | None = None,
) -> tuple[DataFrame, RankResult]:
    """Apply ``rounds`` rounds to saved state; returns ``(id, neighbors, rank)`` and the run.

    The vertex set and N are fixed by the first round. Output lists are
    sorted; a vertex without a row gets ``[]``. The state is cleaned and
    written once, bucketed by id, and everything after reads that table. With
    ``text_dir`` every round is also written there as state lines. A run on
    the same state in the same ``work_dir`` goes on where the last one stopped;
    one on another state starts anew, with folders of its own for its tables
    and its text.
    """
    spark = state.sparkSession
    base = work_dir = work_dir or new_work_dir(spark, "state")
    work_dir = run_dir(spark, work_dir, lambda folder: _holds_state(spark, folder, state))
    if text_dir is not None and work_dir != base:
        text_dir = f"{text_dir}-{work_dir.rpartition('/')[2]}"
    clean = kept_table(spark, work_dir, "clean", STATE_DDL, "id", lambda: (_clean(state), default_partitions(spark)))
    graph = prepare_graph(_list_edges(clean), sink_id=SINK, buckets=buckets, work_dir=work_dir)
    empty = F.array().cast("array<bigint>")
    lists = (graph.vertices.select("id").join(clean.select("id", "neighbors"), "id", "left")
             .select("id", F.sort_array(F.coalesce("neighbors", empty)).alias("neighbors")))
    hook = None
    if text_dir is not None:
        unsorted = lists
        lists = kept_table(spark, work_dir, "lists", LIST_DDL, "id", lambda: (unsorted, graph.buckets))
        hook = round_text_writer(lists, text_dir)
    result = iterate(graph, rounds, variant, start=clean.select("id", "rank"), on_round=hook)
    out = result.ranks.select("id", "rank").join(lists, "id").select("id", "neighbors", "rank")
    return out, result


def step(state: DataFrame, variant: Variant, **kwargs) -> DataFrame:
    """One round from saved state: ``id, neighbors, rank``."""
    out, _ = run_state_rounds(state, 1, variant, **kwargs)
    return out
