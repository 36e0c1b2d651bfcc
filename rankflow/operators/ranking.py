"""Iterated random-walk ranking over an edge table.

With N vertices and damping d, every round computes

    S(v)  = sum of r(u) * mult(u, v) / outdeg(u) over edges u -> v
    D     = rank held by dangling vertices (and rank sent to the sink)
    share = D / N, or floor(scale * D / N) / scale when a share scale is set
    base  = (1 - d) / N + d * S(v)     (0 for unreached v unless teleport_all)
    r'(v) = base + d * share

Three named variants cover the common cases: ``STANDARD`` (d = 0.85), the
``UNDAMPED`` walk (d = 1), and ``LOSSY`` (no teleport term for vertices no
edge enters, dangling share truncated to four decimals).

Physical plan per round. The graph is prepared once:

- ``vertices``: one row per vertex with its out-degree, the fraction of its
  rank that dangles (1 for a vertex without edges, the share of its edges
  that point at the sink otherwise) and whether any edge enters it; written
  as a table bucketed by ``id``.
- ``local_edges``: distinct ``(src, dst)`` pairs with their multiplicity,
  bucketed by ``src`` into the same number of buckets. Rank tables are
  bucketed by ``id`` too, so the edge/rank join is a bucket-local merge with
  no shuffle.
- ``hot_edges``: the edges of the few sources whose out-degree exceeds
  ``links / buckets``. There are at most ``buckets`` such sources, so their
  ranks are broadcast, and their edges stay spread over all tasks instead of
  piling into one bucket.

A round then shuffles only the map-side-combined partial sums of S by
target (a hub target collapses to one row per task before the shuffle), joins
them back to the bucketed ranks, and writes the next rank table bucketed by
``id`` into the shared working folder. That write cuts the lineage, survives
executor loss, and records the round for a restart. Its Observation yields the
round's total rank and dangling mass, so the scalars D and the trace cost no
extra pass.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow.functions import is_sink
from rankflow.functions.rank import next_rank
from rankflow.session import (
    checksum,
    default_partitions,
    free_path,
    new_work_dir,
    open_bucketed,
    path_exists,
    read_small_texts,
    remove_own,
    run_dir,
    shuffle_partitions,
    write_bucketed,
    write_small_text,
)

VERTEX_DDL = "id BIGINT, out_degree BIGINT, link_degree BIGINT, dangle_frac DOUBLE, has_in BOOLEAN"
EDGE_DDL = "src BIGINT, dst BIGINT, mult BIGINT"
RANK_DDL = VERTEX_DDL + ", rank DOUBLE"


@dataclass(frozen=True)
class Variant:
    """Options of the iterated ranking."""

    damping: float = 0.85
    teleport_all: bool = True
    share_scale: int | None = None

    def __post_init__(self) -> None:
        if not 0.0 <= self.damping <= 1.0:
            raise ValueError("damping must lie in [0, 1]")
        if self.share_scale is not None and self.share_scale <= 0:
            raise ValueError("share_scale must be a positive integer")


STANDARD = Variant()
UNDAMPED = Variant(damping=1.0)
# The damped variant of earlier batch runs: d = 0.85, no teleport share
# for vertices nothing links to, and the dangling share cut to 4 decimals.
LOSSY = Variant(damping=0.85, teleport_all=False, share_scale=10000)


@dataclass
class RankGraph:
    """A graph prepared for ranking; see the module docstring."""

    vertices: DataFrame
    local_edges: DataFrame
    hot_edges: DataFrame
    n: int
    links: int
    dangle_sum: float
    hot_threshold: int
    hot_sources: int
    buckets: int
    work_dir: str


@dataclass
class RankResult:
    """Ranks after the last round and the total rank after each round."""

    ranks: DataFrame
    trace: list[tuple[int, float]] = field(default_factory=list)
    rounds_run: int = 0
    # Per round: the sum of all ranks' absolute changes, and the folder of its rank table.
    changes: list[float] = field(default_factory=list)
    round_paths: list[str] = field(default_factory=list)
    # With ``keep_rounds``: the ranks at the start and after every round, bucketed by ``id`` alike.
    round_ranks: list[DataFrame] = field(default_factory=list)


# Edges per bucket aimed at when the bucket count is derived from the input:
# a bucket's edges stream through one task, and its vertices (a fraction of
# that) form the hash table of the round's joins.
EDGES_PER_BUCKET = 16_000_000


def _bucket_ready(df: DataFrame, key: str, buckets: int) -> DataFrame:
    # Output of an aggregation on `key` is already hash-partitioned on it into
    # spark.sql.shuffle.partitions parts; only repartition when the counts differ,
    # so that each write task produces exactly one bucket file.
    if buckets != default_partitions(df.sparkSession):
        return df.repartition(buckets, key)
    return df


def prepare_graph(
    edges: DataFrame,
    *,
    sink_id: int | None = None,
    buckets: int | None = None,
    hot_threshold: int | None = None,
    work_dir: str | None = None,
) -> RankGraph:
    """Write the bucketed vertex and edge tables a ranking run iterates over.

    ``edges`` has ``src, dst``; rows with a null end are ignored, and so are
    edges that leave the sink. Edges into the sink make their source partly
    dangling. When ``work_dir`` already holds the prepared graph of the same
    edges (a restart), it is reopened instead of rebuilt; after a run on other
    edges the graph gets a folder of its own inside ``work_dir``.
    """
    spark = edges.sparkSession
    edges = _counted_edges(edges, sink_id)
    work_dir = (new_work_dir(spark, "rank") if work_dir is None else
                run_dir(spark, work_dir, lambda folder: _holds_edges(spark, folder, edges, sink_id)))
    manifest_path = f"{work_dir}/graph/manifest.json"
    if path_exists(spark, manifest_path):
        return _reopen_graph(spark, work_dir, sink_id)
    grow = buckets is None
    buckets = buckets or default_partitions(spark)
    with shuffle_partitions(spark, buckets):
        return _build_graph(spark, edges, sink_id, buckets, grow, hot_threshold, work_dir, manifest_path)


def _counted_edges(edges: DataFrame, sink_id: int | None) -> DataFrame:
    e = edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))
    return e.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & ~is_sink(F.col("src"), sink_id))


def _holds_edges(spark: SparkSession, work_dir: str, edges: DataFrame, sink_id: int | None) -> bool | None:
    if not path_exists(spark, f"{work_dir}/graph/manifest.json"):
        return None
    graph = _reopen_graph(spark, work_dir, sink_id)
    into_sink = graph.vertices.where("out_degree > link_degree").select(
        F.col("id").alias("src"), F.lit(sink_id).cast("bigint").alias("dst"),
        (F.col("out_degree") - F.col("link_degree")).alias("mult"))
    saved = graph.local_edges.unionByName(graph.hot_edges).unionByName(into_sink)
    return checksum(saved, ["src", "dst"], F.col("mult")) == checksum(edges, ["src", "dst"])


def _build_graph(spark: SparkSession, e: DataFrame, sink_id: int | None, buckets: int, grow: bool,
                 hot_threshold: int | None, work_dir: str, manifest_path: str) -> RankGraph:
    # A fresh folder per attempt: an attempt that stopped half-way is never
    # overwritten, and the manifest written last names the finished one.
    graph_dir = f"{work_dir}/graph/attempt-{uuid.uuid4().hex[:12]}"

    to_sink = is_sink(F.col("dst"), sink_id)

    out_side = e.select(F.col("src").alias("id"), F.lit(1).alias("o"),
                        to_sink.cast("int").alias("s"), F.lit(0).alias("i"))
    in_side = e.where(~to_sink).select(F.col("dst").alias("id"), F.lit(0).alias("o"),
                                       F.lit(0).alias("s"), F.lit(1).alias("i"))
    stats = (out_side.unionByName(in_side).groupBy("id")
             .agg(F.sum("o").cast("bigint").alias("out_degree"),
                  F.sum("s").cast("bigint").alias("sink_degree"),
                  F.sum("i").cast("bigint").alias("in_degree")))
    vertices = stats.select(
        "id",
        "out_degree",
        (F.col("out_degree") - F.col("sink_degree")).alias("link_degree"),
        F.when(F.col("out_degree") == 0, F.lit(1.0))
         .otherwise(F.col("sink_degree") / F.col("out_degree")).alias("dangle_frac"),
        (F.col("in_degree") > 0).alias("has_in"),
    )
    obs = Observation("rank_graph")
    vertices = write_bucketed(
        _bucket_ready(vertices, "id", buckets).observe(
            obs,
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("link_degree"), F.lit(0)).cast("bigint").alias("links"),
            F.coalesce(F.sum("dangle_frac"), F.lit(0.0)).alias("dangle_sum"),
            F.coalesce(F.max("link_degree"), F.lit(0)).cast("bigint").alias("max_links"),
        ),
        f"{graph_dir}/vertices", "id", buckets, "vertices")
    m = obs.get
    n, links, dangle_sum = int(m["n"]), int(m["links"]), float(m["dangle_sum"])
    max_links = int(m["max_links"])
    vertices_path = f"{graph_dir}/vertices"
    needed = math.ceil(max(links, n) / EDGES_PER_BUCKET)
    if grow and needed > buckets:
        # Too many links or vertices per bucket: re-bucket the vertex table
        # and build everything after it with the larger bucket count.
        buckets = needed
        vertices_path = f"{graph_dir}/vertices-{buckets}"
        with shuffle_partitions(spark, buckets):
            vertices = write_bucketed(vertices.repartition(buckets, "id"), vertices_path, "id", buckets,
                                      "vertices")
    with shuffle_partitions(spark, buckets):
        return _build_edges(spark, e, to_sink, vertices, vertices_path, n, links, dangle_sum, max_links,
                            buckets, hot_threshold, graph_dir, manifest_path, work_dir, sink_id)


def _build_edges(spark: SparkSession, e: DataFrame, to_sink, vertices: DataFrame, vertices_path: str, n: int,
                 links: int, dangle_sum: float, max_links: int, buckets: int, hot_threshold: int | None,
                 graph_dir: str, manifest_path: str, work_dir: str, sink_id: int | None) -> RankGraph:
    if hot_threshold is None:
        hot_threshold = max(1, math.ceil(links / buckets))

    # At most links / hot_threshold <= buckets sources exceed the threshold,
    # so this broadcast side has a proven size bound.
    hot_ids = vertices.where(F.col("link_degree") > hot_threshold).select(F.col("id").alias("hot_id"))
    linked = e.where(~to_sink)
    local = (linked.join(F.broadcast(hot_ids), linked.src == hot_ids.hot_id, "left_anti")
             .repartition(buckets, "src")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")))
    local_edges = write_bucketed(local, f"{graph_dir}/local_edges", "src", buckets, "local_edges")
    hot_sources = hot_ids.count() if max_links > hot_threshold else 0
    if hot_sources > 0:
        hot = (linked.join(F.broadcast(hot_ids), linked.src == hot_ids.hot_id, "left_semi")
               .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")))
        hot.write.mode("error").parquet(f"{graph_dir}/hot_edges", compression="zstd")
    hot_edges = _hot_edges(spark, graph_dir, hot_sources)

    write_small_text(spark, manifest_path, json.dumps({
        "n": n, "links": links, "dangle_sum": dangle_sum, "hot_threshold": hot_threshold,
        "hot_sources": hot_sources, "buckets": buckets, "dir": graph_dir, "vertices": vertices_path,
        "sink": sink_id}))
    return RankGraph(vertices, local_edges, hot_edges, n, links, dangle_sum,
                     hot_threshold, hot_sources, buckets, work_dir)


def _hot_edges(spark: SparkSession, graph_dir: str, hot_sources: int) -> DataFrame:
    if hot_sources == 0:
        return spark.createDataFrame([], EDGE_DDL)
    return spark.read.parquet(f"{graph_dir}/hot_edges")


def _reopen_graph(spark: SparkSession, work_dir: str, sink_id: int | None) -> RankGraph:
    m = json.loads(read_small_texts(spark, f"{work_dir}/graph")["manifest.json"])
    if m["sink"] != sink_id:
        raise ValueError(f"{work_dir} holds a graph with sink {m['sink']}, not {sink_id}")
    buckets = int(m["buckets"])
    graph_dir = m["dir"]
    vertices = open_bucketed(spark, m["vertices"], VERTEX_DDL, "id", buckets, "vertices")
    local_edges = open_bucketed(spark, f"{graph_dir}/local_edges", EDGE_DDL, "src", buckets,
                                "local_edges")
    hot_edges = _hot_edges(spark, graph_dir, int(m["hot_sources"]))
    return RankGraph(vertices, local_edges, hot_edges, int(m["n"]), int(m["links"]),
                     float(m["dangle_sum"]), int(m["hot_threshold"]), int(m["hot_sources"]),
                     buckets, work_dir)


def dangling_share(mass: float, n: int, share_scale: int | None) -> float:
    """D / N, truncated to ``1 / share_scale`` steps when a scale is given."""
    if n == 0:
        return 0.0
    share = mass / n
    if share_scale is not None:
        share = math.floor(share * share_scale) / share_scale
    return share


def edge_flows(graph: RankGraph, ranks: DataFrame, share: Column) -> DataFrame:
    """``dst, w, mult`` for every distinct edge: the ``share`` that its source sends along each of its links.

    ``share`` is an expression over the columns of ``ranks``, which is bucketed by ``id``.
    """
    # Hash joins: the rank side of each bucket is hashed and the edges stream
    # past it, so neither side is sorted (bucketed scans carry no sort order).
    sending = ranks.select("id", share.alias("w")).hint("shuffle_hash")
    e = graph.local_edges
    flows = e.join(sending, e.src == sending.id).select("dst", "w", "mult")
    if graph.hot_sources > 0:
        hot = ranks.where(F.col("link_degree") > graph.hot_threshold).select(F.col("id").alias("hot_id"),
                                                                            share.alias("w"))
        h = graph.hot_edges
        flows = flows.unionByName(h.join(F.broadcast(hot), h.src == hot.hot_id).select("dst", "w", "mult"))
    return flows


def rank_round(graph: RankGraph, ranks: DataFrame, mass: float, variant: Variant) -> DataFrame:
    """The plan of one round: next ``ranks`` (same columns) from the current ones.

    ``ranks`` holds the vertex columns plus ``rank`` and is bucketed by ``id``;
    ``mass`` is the dangling mass of ``ranks``. ``previous`` is each vertex's current rank.
    With a column ``jump``, jumps and dangling rank go to the vertices in these shares.
    """
    d = variant.damping
    n = max(graph.n, 1)  # an empty graph has no rows to update
    per_link = F.when(F.col("out_degree") > 0, F.col("rank") / F.col("out_degree"))
    inflow = (edge_flows(graph, ranks, per_link).groupBy("dst")
              .agg(F.sum(F.col("w") * F.col("mult")).alias("inflow")).hint("shuffle_hash"))

    new_rank = next_rank(F.col("inflow"), F.col("has_in"), n, d, variant.teleport_all,
                         dangling_share(mass, n, variant.share_scale))
    jump = [c for c in ranks.columns if c == "jump"]
    if jump:
        new_rank = F.coalesce(F.col("inflow"), F.lit(0.0)) * d + F.col("jump") * ((1 - d) + d * mass)
    return (ranks.join(inflow, ranks.id == inflow.dst, "left")
            .select("id", "out_degree", "link_degree", "dangle_frac", "has_in", new_rank.alias("rank"),
                    F.col("rank").alias("previous"), *jump))


def _uniform_start(graph: RankGraph) -> tuple[DataFrame, float]:
    rank = 1.0 / graph.n if graph.n else 0.0
    return graph.vertices.withColumn("rank", F.lit(rank)), graph.dangle_sum * rank


def _given_start(graph: RankGraph, start: DataFrame) -> tuple[DataFrame, float, list[int]]:
    """The given ranks on all vertices, their dangling mass, and their checksum."""
    given = (start.select(F.col("id").cast("bigint").alias("id"), F.col("rank").cast("double").alias("rank"))
             .groupBy("id").agg(F.first("rank", ignorenulls=True).alias("rank")))
    ranks = (graph.vertices.join(given, "id", "left")
             .withColumn("rank", F.coalesce(F.col("rank"), F.lit(0.0))))
    m = ranks.agg(F.coalesce(F.sum(F.col("rank") * F.col("dangle_frac")), F.lit(0.0)).alias("m")).first()
    return ranks, float(m["m"]), list(checksum(ranks, ["id", "rank"]))


def _seed_ranks(graph: RankGraph, seeds: DataFrame) -> DataFrame:
    """``id, rank``: equal shares for the distinct ids in ``seeds``."""
    seeds = seeds.select(F.col("id").cast("bigint").alias("id")).distinct()
    n, known = seeds.count(), seeds.join(graph.vertices, "id", "left_semi").count()
    if n == 0 or known < n:
        raise ValueError("there is no seed" if n == 0 else "a seed is not a vertex of the graph")
    return seeds.withColumn("rank", F.lit(1.0 / n))


def iterate(
    graph: RankGraph,
    rounds: int,
    variant: Variant = STANDARD,
    *,
    start: DataFrame | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    tolerance: float = 0.0,
    accuracy: float = 0.0,
    seeds: DataFrame | None = None,
    keep_rounds: bool = False,
) -> RankResult:
    """Run ``rounds`` rounds; each round is written under the graph's work folder.

    Stops early after a round in which the ranks' absolute changes add up to
    less than ``tolerance``, or in which no rank changed by more than
    ``accuracy * (1 - damping) / N``: every rank of a standard run then lies
    within that share of the value it would settle at, since what a vertex
    still lacks is at most ``accuracy`` times the rank that jumps alone give it.

    With ``seeds`` (a table of ``id``) the walk starts at these vertices and
    always jumps back to them, which ranks vertices by closeness to them; of
    the variant only the damping then counts.

    ``start`` optionally gives initial ``id, rank`` (vertices without a row
    start at 0); otherwise every vertex starts at 1/N. ``on_round(i, ranks)``
    runs after round i is written, e.g. to export it as text state. A round
    already recorded in the work folder (from a stopped run with the same
    start) is not recomputed. The run removes each of its round tables once two
    later ones are recorded, unless ``keep_rounds`` is set.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    spark = graph.vertices.sparkSession
    progress_path = f"{graph.work_dir}/progress"
    if seeds is not None:
        start = _seed_ranks(graph, seeds)
    ranks, mass, mark = (*_uniform_start(graph), None) if start is None else _given_start(graph, start)
    schema = RANK_DDL
    if seeds is not None:
        ranks, schema = ranks.withColumn("jump", F.col("rank")), f"{RANK_DDL}, jump DOUBLE"
    first = ranks
    options = [variant.damping, variant.teleport_all, variant.share_scale, seeds is not None]
    done = _completed_rounds(spark, progress_path, mark)
    for r in done.values():
        if r["variant"] != options:
            raise ValueError(f"{graph.work_dir} holds rounds of another variant: {r['variant']}")
    last = _last_usable(spark, done, rounds, keep_rounds)
    if last > 0:
        ranks = open_bucketed(spark, done[last]["path"], schema, "id", graph.buckets, f"round_{last}")
        mass = done[last]["mass"]
    trace: list[tuple[int, float]] = [(i, done[i]["total"]) for i in range(1, last + 1)]

    # Per-round bookkeeping (the on_round export and the progress record) runs in order on one background
    # thread, overlapping with the next round's Spark job, which needs none of
    # it. A round is recorded only after its export, and after the first
    # failure nothing further is recorded, so the records always describe an
    # unbroken run of finished rounds.
    changes = [done[i]["change"] for i in range(1, last + 1)]
    largest = done[last].get("largest", math.inf) if last else math.inf
    enough = accuracy * (1 - variant.damping) / max(graph.n, 1)
    paths = [done[i]["path"] for i in range(1, last + 1)]
    bookkeeper = _Bookkeeper(spark, progress_path, on_round, keep_rounds)
    try:
        with shuffle_partitions(spark, graph.buckets):
            for i in range(last + 1, rounds + 1):
                if changes and (changes[-1] < tolerance or accuracy > 0 and largest <= enough):
                    break
                bookkeeper.raise_if_failed()
                obs = Observation(f"round_{i}")
                moved = F.abs(F.col("rank") - F.col("previous"))
                nxt = rank_round(graph, ranks, mass, variant).observe(
                    obs,
                    F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"),
                    F.coalesce(F.sum(F.col("rank") * F.col("dangle_frac")), F.lit(0.0)).alias("mass"),
                    F.coalesce(F.sum(moved), F.lit(0.0)).alias("change"),
                    F.coalesce(F.max(moved), F.lit(0.0)).alias("largest"),
                )
                round_dir = f"{graph.work_dir}/rounds/round-{i:05d}-{uuid.uuid4().hex[:8]}"
                # The round before has these ranks in its own table.
                ranks = write_bucketed(nxt.drop("previous"), round_dir, "id", graph.buckets, f"round_{i}")
                total, mass = float(obs.get["total"]), float(obs.get["mass"])
                largest = float(obs.get["largest"])
                trace.append((i, total))
                changes.append(float(obs.get["change"]))
                paths.append(round_dir)
                bookkeeper.submit(i, ranks,
                                  {"round": i, "total": total, "mass": mass, "path": round_dir, "change": changes[-1],
                                   "largest": largest, "variant": options, "start": mark})
    finally:
        bookkeeper.close()
    kept = [first, *(open_bucketed(spark, path, schema, "id", graph.buckets, f"round_{i}")
                     for i, path in enumerate(paths, 1))] if keep_rounds else []
    return RankResult(ranks=ranks, trace=trace, rounds_run=len(trace), changes=changes, round_paths=paths,
                      round_ranks=kept)


class _Bookkeeper:
    """Runs the per-round export and records in order on one background thread."""

    def __init__(self, spark: SparkSession, progress_path: str,
                 on_round: Callable[[int, DataFrame], None] | None, keep_rounds: bool) -> None:
        self._spark = spark
        self._keep_rounds = keep_rounds
        self._written: dict[int, str] = {}
        self._progress_path = progress_path
        self._on_round = on_round
        self._pool = ThreadPoolExecutor(max_workers=1, thread_name_prefix="rankflow-rounds")
        self._futures = []
        self._failed = threading.Event()

    def submit(self, i: int, ranks: DataFrame, record: dict) -> None:
        if self._on_round is None:
            # Only records to write: cheap enough to do in line.
            self._finish(i, ranks, record)
            return
        self._futures.append(self._pool.submit(self._finish, i, ranks, record))

    def _finish(self, i: int, ranks: DataFrame, record: dict) -> None:
        if self._failed.is_set():
            return
        try:
            if self._on_round is not None:
                self._on_round(i, ranks)
            record_path = free_path(self._spark, f"{self._progress_path}/round-{i:05d}.json")
            write_small_text(self._spark, record_path, json.dumps(record))
            self._written[i] = record["path"]
            if not self._keep_rounds and i - 2 in self._written:
                # Round i - 1 is recorded too, and nothing reads this table any more.
                remove_own(self._spark, self._written.pop(i - 2))
        except BaseException:
            self._failed.set()
            raise

    def raise_if_failed(self) -> None:
        if self._failed.is_set():
            for f in self._futures:
                if f.done() and f.exception() is not None:
                    raise f.exception()

    def close(self) -> None:
        self._pool.shutdown(wait=True)
        for f in self._futures:
            if f.exception() is not None:
                raise f.exception()


def _completed_rounds(spark: SparkSession, progress_path: str, mark: list[int] | None) -> dict[int, dict]:
    """The records of the rounds that began with the start ``mark`` stands for, by round."""
    # A round's record is written only after its rank table is complete.
    found: dict[int, dict] = {}
    for r in map(json.loads, read_small_texts(spark, progress_path).values()):
        i = int(r["round"])
        if r.get("start") == mark and (i not in found or path_exists(spark, r["path"])):
            found[i] = r
    return found


def _last_usable(spark: SparkSession, done: dict[int, dict], rounds: int, whole: bool) -> int:
    """The last finished round up to ``rounds`` whose table is still there, with ``whole`` also those before it."""
    there = (i for i in range(min(rounds, len(done)), 0, -1) if path_exists(spark, done[i]["path"]))
    last = next(there, 0)
    return last if not whole or sum(1 for _ in there) == last - 1 else 0


def rank_edges(
    edges: DataFrame,
    rounds: int = 10,
    variant: Variant = STANDARD,
    *,
    sink_id: int | None = None,
    buckets: int | None = None,
    hot_threshold: int | None = None,
    work_dir: str | None = None,
    start: DataFrame | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> RankResult:
    """Prepare ``edges`` and run the iterated ranking; ``ranks`` has ``id, rank``."""
    graph = prepare_graph(edges, sink_id=sink_id, buckets=buckets, hot_threshold=hot_threshold,
                          work_dir=work_dir)
    result = iterate(graph, rounds, variant, start=start, on_round=on_round)
    result.ranks = result.ranks.select("id", "rank")
    return result


def pagerank(edges: DataFrame, *, iterations: int = 10, damping: float = 0.85,
             sink_id: int | None = None, teleport_all: bool = True,
             share_scale: int | None = None, **kwargs) -> DataFrame:
    """Ranks ``id, rank`` after ``iterations`` rounds; defaults give standard PageRank."""
    variant = Variant(damping, teleport_all, share_scale)
    return rank_edges(edges, iterations, variant, sink_id=sink_id, **kwargs).ranks


def trace_frame(spark: SparkSession, trace: list[tuple[int, float]]) -> DataFrame:
    """The per-round totals as a DataFrame ``iteration int, total double``."""
    return spark.createDataFrame(trace, "iteration INT, total DOUBLE")


def pagerank_undamped(edges: DataFrame, iterations: int = 10, sink_id: int | None = None,
                      **kwargs) -> DataFrame:
    """Ranks ``id, rank`` after ``iterations`` undamped rounds (dangling rank spread evenly)."""
    return rank_edges(edges, iterations, UNDAMPED, sink_id=sink_id, **kwargs).ranks
