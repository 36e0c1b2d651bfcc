"""The lossy spec-driven run in the mixed 32/64-bit arithmetic of an earlier batch job.

Earlier batch ranking runs kept ranks as text between their stages and mixed
float and double arithmetic, so its saved totals differ from an all-double
run in the last digits. This job reproduces that arithmetic per round:

- a vertex's rank text (a double's decimal form) is parsed as a float and
  divided by its out-degree in float arithmetic; the share travels as the
  float's decimal text;
- a reached vertex's new rank is ``(1 - 0.85f) / N + 0.85f * sum`` in float,
  with the shares summed as floats; an unreached vertex's is 0;
- the shares reaching the sink are summed as doubles, divided by N and cut
  to a long count of 1e-4 steps;
- the float rank, read back as a double, gets ``0.85f * steps / 10000``
  added in double arithmetic.

A float operation is computed in double and rounded to float, which gives
exactly the IEEE single-precision result for +, -, * and /.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.generate import chain_edges
from rankflow.operators.ranking import RankGraph, edge_flows, prepare_graph
from rankflow.plans.pipelines import spec_lines
from rankflow.session import free_path, new_work_dir, shuffle_partitions, write_bucketed
from rankflow.sources.rank_text import read_total_text, total_frame, write_total_text
from rankflow.sources.spec_text import parse_spec_lines

SINK = 0
ROUNDS = 10
# The job's damping factor, a 32-bit float constant.
DAMPING_F = 0.85


def _f(c):
    """Round a double expression to float."""
    return c.cast("float")


def _d(c):
    return c.cast("double")


def _float_text_as_double(c):
    """Double value of a float's decimal text, as the job re-parses it."""
    return c.cast("string").cast("double")


def _share(rank_d, out_degree):
    """The float share a vertex sends along each of its edges."""
    as_float = rank_d.cast("string").cast("float")
    return _f(_d(as_float) / _d(out_degree))


def _sink_mass(ranks: DataFrame):
    sink_edges = F.col("out_degree") - F.col("link_degree")
    share = _float_text_as_double(_share(F.col("rank"), F.col("out_degree")))
    return F.coalesce(F.sum(F.when(sink_edges > 0, share * sink_edges)), F.lit(0.0))


def float32_round(graph: RankGraph, ranks: DataFrame, sink_mass: float) -> DataFrame:
    """Next ``ranks`` under the job's mixed arithmetic; ``sink_mass`` is the current rank into the sink."""
    n = graph.n
    d32 = F.lit(DAMPING_F).cast("float")
    flows = edge_flows(graph, ranks, _share(F.col("rank"), F.col("out_degree")))
    inflow = (flows.groupBy("dst").agg(_f(F.sum(_d(F.col("w")) * F.col("mult"))).alias("inflow"))
              .hint("shuffle_hash"))
    teleport = _f(_d(_f(F.lit(1.0) - _d(d32))) / F.lit(float(n)))
    reached = _f(_d(teleport) + _d(_f(_d(d32) * _d(F.col("inflow")))))
    base = F.when(F.col("inflow").isNotNull(), _float_text_as_double(reached)).otherwise(F.lit(0.0))
    steps = int((sink_mass / n) * 10000)  # the job's (long) cast of a non-negative value
    correction = float(_java_float(DAMPING_F)) * (float(steps) / 10000)
    return (ranks.join(inflow, ranks.id == inflow.dst, "left")
            .select("id", "out_degree", "link_degree", "dangle_frac", "has_in",
                    (base + F.lit(correction)).alias("rank")))


def _java_float(x: float) -> float:
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def float32_total(edges: DataFrame, rounds: int = ROUNDS, work_dir: str | None = None) -> float:
    """Total rank after ``rounds`` rounds of the mixed-arithmetic lossy run (0 is the sink)."""
    return float32_ranks(edges, rounds, work_dir)[1]


def float32_ranks(edges: DataFrame, rounds: int = ROUNDS, work_dir: str | None = None) -> tuple[DataFrame, float]:
    """``id, rank`` after ``rounds`` rounds of the mixed-arithmetic lossy run, and their total."""
    spark = edges.sparkSession
    work_dir = work_dir or new_work_dir(spark, "float32")
    graph = prepare_graph(edges, sink_id=SINK, work_dir=work_dir)
    if graph.n == 0:
        raise ValueError("no usable spec line")
    start = 1.0 / graph.n  # the initial rank is computed in double
    ranks = graph.vertices.withColumn("rank", F.lit(start))
    mass = ranks.agg(_sink_mass(ranks).alias("m")).first()["m"]
    total = 0.0
    with shuffle_partitions(spark, graph.buckets):
        for i in range(1, rounds + 1):
            obs = Observation(f"float32_round_{i}")
            nxt = float32_round(graph, ranks, mass)
            nxt = nxt.observe(obs, F.sum("rank").alias("total"), _sink_mass(nxt).alias("mass"))
            ranks = write_bucketed(nxt, f"{work_dir}/rounds/round-{i:05d}", "id", graph.buckets, f"f32_{i}")
            total, mass = float(obs.get["total"]), float(obs.get["mass"])
    return ranks.select("id", "rank"), total


def lossy_specs_float32_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``label, total`` of the spec-driven lossy run under the job's mixed arithmetic.

    The total is written as one text line and read back. Spec lines that hold
    no usable k go to ``out_dir/rejects``.
    """
    out_dir = out_dir or new_work_dir(spark, "float32-total")
    valid, rejects = parse_spec_lines(spec_lines(spark, data_dir))
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    ranks, _ = float32_ranks(chain_edges(valid).select("src", "dst"))
    path = free_path(spark, f"{out_dir}/total")
    write_total_text(total_frame(ranks), path)
    return read_total_text(spark, path)
