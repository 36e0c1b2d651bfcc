"""Command line: run a rankflow job and write its result.

    python -m rankflow chain-total K OUT          # chain graph of K, ten lossy rounds, total line
    python -m rankflow chain-ranks K OUT          # chain graph of K, ten undamped rounds, ids <= 100
    python -m rankflow rank-edges IN OUT          # standard ranks of the src,dst text files below IN
    python -m rankflow job NAME DATA_DIR OUT      # any job of the table below on a data folder

The same module works with ``spark-submit rankflow/cli.py ...``. Output
folders must not exist yet; results are written as parquet (jobs whose
contract is a text file also write that text under OUT).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rankflow.plans import business, float32, link_structure, links, pipelines, state_jobs

# Job name -> function of (spark, data_dir).
JOBS = {
    "link_vertex_set": links.vertex_set,
    "link_out_degrees": links.out_degrees,
    "link_in_degrees": links.in_degrees,
    "link_adjacency": links.adjacency,
    "dangling_vertices": links.dangling,
    "no_inlink_vertices": links.no_inlink,
    "closed_link_edges": links.closed_edges,
    "link_graph_profile": links.profile,
    "standard_links_ranks": links.standard_ranks,
    "undamped_links_ranks": links.undamped_ranks,
    "lossy_links_ranks": links.lossy_ranks,
    "links_convergence": links.converged_ranks,
    "link_rank_changes": links.rank_changes,
    "seeded_links_ranks": links.seeded_ranks,
    "link_seed_distance": link_structure.seed_distances,
    "link_core_numbers": link_structure.core_numbers,
    "link_clustering": link_structure.clustering,
    "link_bow_tie": link_structure.bow_tie,
    "link_hubs_authorities": link_structure.hub_scores,
    "edge_files_rank_refresh": pipelines.edge_files_rank_refresh,
    "lossy_links_total": links.lossy_total,
    "standard_links_mass_trace": links.standard_mass_trace,
    "undamped_links_mass_trace": links.undamped_mass_trace,
    "lossy_links_mass_trace": links.lossy_mass_trace,
    "edge_line_parse": pipelines.edge_parse,
    "edge_line_rejects": pipelines.edge_rejects,
    "spec_line_parse": pipelines.usable_specs,
    "spec_line_rejects": pipelines.spec_rejects,
    "specs_to_edge_files": pipelines.specs_to_edge_files,
    "lossy_specs_total": pipelines.lossy_specs_total,
    "undamped_specs_ranks": pipelines.undamped_specs_ranks,
    "lossy_specs_float32_total": float32.lossy_specs_float32_total,
    "edge_files_to_state": pipelines.edge_files_to_state,
    "edge_files_standard_ranks": pipelines.edge_files_standard_ranks,
    "edge_files_lossy_total": pipelines.edge_files_lossy_total,
    "state_line_parse": state_jobs.parsed_state,
    "state_line_rejects": state_jobs.state_rejects,
    "state_standard_step": state_jobs.standard_step,
    "state_lossy_step": state_jobs.lossy_step,
    "state_undamped_step": state_jobs.undamped_step,
    "standard_state_resume": state_jobs.standard_resume,
    "resume_lossy_run": state_jobs.resume_lossy,
    "lossy_state_round": state_jobs.lossy_state_round,
    "state_total_line": state_jobs.state_total_line,
    "rank_total_line": state_jobs.rank_total_line,
    "parts_graph_ranks": business.parts_graph_ranks,
    "trade_graph_ranks": business.trade_graph_ranks,
    "parts_graph_profile": business.parts_graph_profile,
    "trade_graph_profile": business.trade_graph_profile,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rankflow", description="Run a rankflow job.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("chain-total", "chain-ranks"):
        p = sub.add_parser(name)
        p.add_argument("k", type=int)
        p.add_argument("out")
    p = sub.add_parser("rank-edges")
    p.add_argument("edges")
    p.add_argument("out")
    p = sub.add_parser("job")
    p.add_argument("name", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rankflow {args.command}").getOrCreate()
    if args.command == "chain-total":
        result = pipelines.chain_total(spark, args.k, out_dir=args.out)
    elif args.command == "chain-ranks":
        result = pipelines.chain_ranks(spark, args.k, out_dir=args.out)
    elif args.command == "rank-edges":
        result = pipelines.rank_edge_folder(spark, args.edges, args.out)
    else:
        result = JOBS[args.name](spark, args.data_dir)
        result.write.mode("error").parquet(args.out)
    for row in result.limit(20).collect():  # a short preview on the console
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
