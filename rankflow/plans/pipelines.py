"""The batch stages of a ranking run, chained on landed text files.

- Generator: spec lines -> chain-graph edge lines.
- Graph builder: edge lines -> starting rank state.
- Ranking: ten rounds, each written as state text lines.
- Total: the labelled total line.

Each stage quarantines the lines it cannot read into a ``rejects`` table
beside its output instead of failing the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.generate import chain_edges, chain_graph
from rankflow.operators.graph import filter_vertices, initial_state, with_sink_row
from rankflow.operators.ranking import LOSSY, STANDARD, UNDAMPED, iterate, prepare_graph, rank_edges
from rankflow.plans.links import closed_lists
from rankflow.plans.state_jobs import run_rounds_with_state
from rankflow.session import free_path, new_work_dir
from rankflow.sources.edge_text import first_deliveries, ingest_edge_lines, write_classified, write_edge_text
from rankflow.sources.rank_text import read_rank_text, read_total_text, total_frame, write_rank_text, write_total_text
from rankflow.sources.spec_text import parse_spec_lines
from rankflow.sources.state_text import read_state_text, round_text_writer, write_state_text
from rankflow.sources.tables import read_table
from rankflow.sources.text_folder import read_lines

SINK = 0
ROUNDS = 10


def spec_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator spec lines ``spec_file, line_no, line``."""
    return read_table(spark, data_dir, "graph_specs").select("spec_file", "line_no", "line")


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed edge lines ``file_name, line_no, landed_at, line``."""
    return read_table(spark, data_dir, "link_lines").select("file_name", "line_no", "landed_at", "line")


def _rank_lines(ranks: DataFrame, out_dir: str) -> DataFrame:
    """``ranks``, written as ``(id,rank)`` lines and read back."""
    path = free_path(ranks.sparkSession, f"{out_dir}/ranks")
    write_rank_text(ranks, path)
    return read_rank_text(ranks.sparkSession, path)


def _total_line(ranks: DataFrame, out_dir: str) -> DataFrame:
    """The labelled total of ``ranks``, written as one text line and read back."""
    path = free_path(ranks.sparkSession, f"{out_dir}/total")
    write_total_text(total_frame(ranks), path)
    return read_total_text(ranks.sparkSession, path)


def usable_specs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``spec_file, line_no, k`` of every usable spec line; the quarantine goes to ``out_dir/rejects``."""
    out_dir = out_dir or new_work_dir(spark, "spec-parse")
    valid, rejects = parse_spec_lines(spec_lines(spark, data_dir))
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    return valid


def spec_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec lines that hold no usable k, with the reason."""
    return parse_spec_lines(spec_lines(spark, data_dir))[1]


def generate_edge_files(specs: DataFrame, out_dir: str) -> DataFrame:
    """Write the chain graph of every usable spec line as ``src,dst`` lines in ``out_dir/edges``.

    Rejected spec lines go to ``out_dir/rejects``. Returns the generated
    edges with the spec line each came from.
    """
    spark = specs.sparkSession
    valid, rejects = parse_spec_lines(specs)
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    edges = chain_edges(valid)
    write_edge_text(edges, free_path(spark, f"{out_dir}/edges"))
    return edges


def specs_to_edge_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generator entry point over the spec lines of ``data_dir``."""
    out_dir = out_dir or new_work_dir(spark, "generate")
    return generate_edge_files(spec_lines(spark, data_dir), out_dir)


def lossy_specs_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate from spec lines, run ten lossy rounds (state text each round), write the total.

    Vertices are 1..N with N the largest k squared; every generated edge
    counts, so overlapping lines raise out-degrees. Fails when no spec line
    is usable.
    """
    out_dir = out_dir or new_work_dir(spark, "specs-lossy")
    # Regenerating the chains is cheaper than parsing the written lines back.
    edges = generate_edge_files(spec_lines(spark, data_dir), out_dir).select("src", "dst")
    graph = prepare_graph(edges, sink_id=SINK, work_dir=f"{out_dir}/run")
    if graph.n == 0:
        raise ValueError("no usable spec line")
    result = iterate(graph, ROUNDS, LOSSY,
                     on_round=round_text_writer(closed_lists(edges, graph), f"{graph.work_dir}/state"))
    return _total_line(result.ranks, out_dir)


def edge_files_to_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph-building entry point: validate edge lines, write the starting state as text, read it back."""
    out_dir = out_dir or new_work_dir(spark, "build-state")
    edges, _ = ingest_edge_lines(edge_lines(spark, data_dir), free_path(spark, f"{out_dir}/ingest"))
    lines = free_path(spark, f"{out_dir}/state")
    write_state_text(initial_state(edges.select("src", "dst"), SINK), lines)
    state, _ = read_state_text(spark, lines)
    return state


def edge_files_standard_ranks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate edge lines, rank them (standard, 0 as sink) and write ``(id,rank)`` lines."""
    out_dir = out_dir or new_work_dir(spark, "edge-files-ranks")
    edges, _ = ingest_edge_lines(edge_lines(spark, data_dir), free_path(spark, f"{out_dir}/ingest"))
    result = rank_edges(edges.select("src", "dst"), ROUNDS, STANDARD, sink_id=SINK, work_dir=f"{out_dir}/run")
    return _rank_lines(result.ranks, out_dir)


def rank_edge_folder(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Standard ranks of all ``src,dst`` text files below ``in_dir``, with 0 as the sink.

    Bad lines go to ``out_dir/ingest`` with the name of their file and the
    reason; the ranks are written to ``out_dir/ranks`` as ``(id,rank)`` lines
    and read back. Lines end at LF, CR or CRLF.
    """
    lines = read_lines(spark, in_dir).select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line",
                                             F.lit(None).cast("timestamp").alias("first_landed_at"))
    edges = write_classified(lines, free_path(spark, f"{out_dir}/ingest"))[0]
    result = rank_edges(edges.select("src", "dst"), ROUNDS, STANDARD, sink_id=SINK, work_dir=f"{out_dir}/run")
    return _rank_lines(result.ranks, out_dir)


def edge_files_rank_refresh(spark: SparkSession, data_dir: str, landed_since: str = "2026-10-25T00:00:00Z",
                            out_dir: str | None = None) -> DataFrame:
    """Ranks before and after the edge files that landed at ``landed_since`` or later: ``id, old_rank, new_rank``.

    The edges that landed earlier are ranked and the ranking saved. The refresh
    starts from it, scaled to the new number of vertices; new vertices start
    at 1/N.
    """
    out_dir = out_dir or new_work_dir(spark, "rank-refresh")
    landed = write_classified(first_deliveries(edge_lines(spark, data_dir)), free_path(spark, f"{out_dir}/ingest"))[0]
    earlier = landed.where(F.col("first_landed_at") < F.lit(landed_since).cast("timestamp")).select("src", "dst")
    before = prepare_graph(earlier, sink_id=SINK, work_dir=f"{out_dir}/before")
    old = iterate(before, ROUNDS, STANDARD).ranks.select("id", F.col("rank").alias("old_rank"))
    after = prepare_graph(landed.select("src", "dst"), sink_id=SINK, work_dir=f"{out_dir}/after")
    n = max(after.n, 1)
    start = after.vertices.select("id").join(old, "id", "left").select(
        "id", F.coalesce(F.col("old_rank") * (before.n / n), F.lit(1.0 / n)).alias("rank"))
    new = iterate(after, ROUNDS, STANDARD, start=start).ranks.select("id", F.col("rank").alias("new_rank"))
    return new.join(old, "id", "left").select("id", "old_rank", "new_rank")


def edge_files_lossy_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch stages on landed edge files: build state, ten lossy rounds, total line."""
    out_dir = out_dir or new_work_dir(spark, "edge-files-lossy")
    edges, _ = ingest_edge_lines(edge_lines(spark, data_dir), free_path(spark, f"{out_dir}/ingest"))
    state = initial_state(edges.select("src", "dst"), SINK)
    final = run_rounds_with_state(state, ROUNDS, LOSSY, out_dir)
    return _total_line(final, out_dir)


def edge_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid edges of the landed lines, written to a table beside the quarantine."""
    out_dir = out_dir or new_work_dir(spark, "edge-parse")
    return ingest_edge_lines(edge_lines(spark, data_dir), free_path(spark, f"{out_dir}/ingest"))[0]


def edge_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined landed edge lines with the reason."""
    out_dir = out_dir or new_work_dir(spark, "edge-rejects")
    return ingest_edge_lines(edge_lines(spark, data_dir), free_path(spark, f"{out_dir}/ingest"))[1]


def chain_ranks(spark: SparkSession, k: int, out_dir: str | None = None, max_id: int = 100) -> DataFrame:
    """The undamped ranking program: chain graph of k, ten undamped rounds with 0 as the
    sink, the sink row added with rank 0, ids up to ``max_id`` written as ``(id,rank)`` lines."""
    out_dir = out_dir or new_work_dir(spark, "chain-ranks")
    result = rank_edges(chain_graph(spark, k), ROUNDS, UNDAMPED, sink_id=SINK, work_dir=f"{out_dir}/run")
    return _rank_lines(filter_vertices(with_sink_row(result.ranks, SINK), max_id), out_dir)


def undamped_specs_ranks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_id: int = 100) -> DataFrame:
    """The undamped ranking program on the spec lines: chain graphs of every usable
    line (every edge counts, N = largest k squared), ten undamped rounds with 0
    as the sink, the sink row added with rank 0, and ids up to ``max_id``
    written as ``(id,rank)`` lines and read back."""
    out_dir = out_dir or new_work_dir(spark, "specs-undamped")
    edges = generate_edge_files(spec_lines(spark, data_dir), out_dir).select("src", "dst")
    result = rank_edges(edges, ROUNDS, UNDAMPED, sink_id=SINK, work_dir=f"{out_dir}/run")
    return _rank_lines(filter_vertices(with_sink_row(result.ranks, SINK), max_id), out_dir)


def chain_total(spark: SparkSession, k: int, out_dir: str | None = None) -> DataFrame:
    """The damped ranking job for one k: chain graph, ten lossy rounds with 0 as the
    sink, and the ``final PR`` total written as one line and read back."""
    out_dir = out_dir or new_work_dir(spark, "chain-total")
    result = rank_edges(chain_graph(spark, k), ROUNDS, LOSSY, sink_id=SINK, work_dir=f"{out_dir}/run")
    return _total_line(result.ranks, out_dir)


def graph_from_specs(spark: SparkSession, path: str) -> DataFrame:
    """Edges ``src, dst`` of every usable k in the spec text files at ``path``
    (one k per line); unusable lines produce nothing."""
    lines = spark.read.text(path).select(F.input_file_name().alias("spec_file"),
                                         F.lit(None).cast("bigint").alias("line_no"),
                                         F.col("value").alias("line"))
    valid, _ = parse_spec_lines(lines)
    return chain_edges(valid).select("src", "dst")
