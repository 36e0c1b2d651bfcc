"""DuckDB SQL stating the expected result of the jobs, used to test them.

Each constant runs over the input tables registered as DuckDB views under
their own names (``links``, ``rank_state``, ``lineitem``, ...). The ranking
oracles iterate with a recursive CTE, which DuckDB accepts and Spark does not
(it rejects an aggregate over the recursive term), so they check the
Spark loop against an independent formulation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankflow.plans import business, links, pipelines, state_jobs

# ---------------------------------------------------------------- crawl graph

CRAWL_LINKS = "SELECT src, dst FROM links WHERE dst IS NOT NULL AND src IS NOT NULL"

CRAWL_DEGREES = f"""
WITH l AS ({CRAWL_LINKS})
SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
FROM (SELECT src AS id, 1 AS o, 0 AS i FROM l UNION ALL SELECT dst, 0, 1 FROM l) t
GROUP BY id"""

CRAWL_VERTEX_SET = f"SELECT id, out_degree > 0 AS has_out, in_degree > 0 AS has_in FROM ({CRAWL_DEGREES})"
CRAWL_OUT_DEGREES = f"SELECT id, out_degree FROM ({CRAWL_DEGREES})"
CRAWL_IN_DEGREES = f"SELECT id, in_degree FROM ({CRAWL_DEGREES})"
CRAWL_DANGLING = f"SELECT id, in_degree FROM ({CRAWL_DEGREES}) WHERE out_degree = 0"
CRAWL_NO_INLINK = f"SELECT id, out_degree FROM ({CRAWL_DEGREES}) WHERE in_degree = 0"

CRAWL_ADJACENCY = f"""
SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM ({CRAWL_LINKS}) l GROUP BY src"""

CRAWL_CLOSED_EDGES = f"""
SELECT src, dst, false AS added FROM ({CRAWL_LINKS}) l
UNION ALL
SELECT id AS src, 0::BIGINT AS dst, true AS added FROM ({CRAWL_DEGREES}) d WHERE out_degree = 0"""

CRAWL_INITIAL_STATE = f"""
WITH d AS ({CRAWL_DEGREES}), a AS ({CRAWL_ADJACENCY})
SELECT d.id, coalesce(a.neighbors, [0::BIGINT]) AS neighbors, 1.0 / (SELECT count(*) FROM d) AS rank
FROM d LEFT JOIN a ON d.id = a.id"""


def _profile(edges: str, with_nulls: str = "") -> str:
    return f"""
WITH e AS ({edges}),
d AS (SELECT id, sum(o) AS out_degree, sum(i) AS in_degree
      FROM (SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) t GROUP BY id)
SELECT (SELECT count(*) FROM d)::BIGINT AS vertices,
       (SELECT count(*) FROM e)::BIGINT AS edges,
       ((SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e) p))::BIGINT
         AS duplicates,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_loops,
       (SELECT count(*) FROM d WHERE out_degree = 0)::BIGINT AS dangling,
       (SELECT count(*) FROM d WHERE in_degree = 0)::BIGINT AS no_inlink,
       coalesce((SELECT max(out_degree) FROM d), 0)::BIGINT AS max_out,
       coalesce((SELECT max(in_degree) FROM d), 0)::BIGINT AS max_in{with_nulls}"""


CRAWL_PROFILE = _profile(
    CRAWL_LINKS, ",\n       (SELECT count(*) FROM links WHERE dst IS NULL)::BIGINT AS null_dst_rows")

# --------------------------------------------------------------- ranking loop

# Rank updates of the three variants; `inflow` is null for a vertex no edge enters.
STANDARD_UPDATE = "(1 - d) / n + d * (coalesce(inflow, 0) + mass / n)"
UNDAMPED_UPDATE = "coalesce(inflow, 0) + mass / n"
LOSSY_UPDATE = "coalesce((1 - d) / n + d * inflow, 0) + d * floor(mass / n * 10000) / 10000"


def _ranking(edges: str, update: str, damping: float, rounds: int = 10,
             start: str = "1 / n", start_from: str = "") -> str:
    """Recursive CTE over ``pr(it, id, rank)``; 0 is the sink; vertices are the other ids."""
    return f"""
WITH RECURSIVE e AS ({edges}),
v AS (SELECT src AS id FROM e WHERE src <> 0 UNION SELECT dst FROM e WHERE dst <> 0),
p AS (SELECT count(*)::DOUBLE AS n, {damping}::DOUBLE AS d FROM v),
closed AS (SELECT src, dst FROM e WHERE src <> 0
           UNION ALL SELECT id, 0 FROM v WHERE id NOT IN (SELECT src FROM e)),
lk AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM closed),
{start_from}pr(it, id, rank) AS (
  SELECT 0, v.id, ({start})::DOUBLE FROM v, p{" LEFT JOIN s0 ON v.id = s0.id" if start_from else ""}
  UNION ALL (
    WITH s AS (SELECT dst AS id, sum(rank / deg) AS inflow FROM lk JOIN pr ON src = pr.id GROUP BY dst),
         m AS (SELECT coalesce(sum(inflow), 0) AS mass FROM s WHERE id = 0)
    SELECT it + 1, pr.id, {update}
    FROM pr LEFT JOIN s ON pr.id = s.id CROSS JOIN m CROSS JOIN p
    WHERE it < {rounds}))"""


def _ranks(edges: str, update: str, damping: float, rounds: int = 10) -> str:
    return _ranking(edges, update, damping, rounds) + f"\nSELECT id, rank FROM pr WHERE it = {rounds}"


def _trace(edges: str, update: str, damping: float, rounds: int = 10) -> str:
    return _ranking(edges, update, damping, rounds) + (
        "\nSELECT it::INTEGER AS iteration, sum(rank) AS total FROM pr WHERE it >= 1 GROUP BY it")


def _total(edges: str, update: str, damping: float, rounds: int = 10) -> str:
    return _ranking(edges, update, damping, rounds) + (
        f"\nSELECT 'final PR' AS label, sum(rank) AS total FROM pr WHERE it = {rounds}")


CRAWL_STANDARD_RANKS = _ranks(CRAWL_LINKS, STANDARD_UPDATE, 0.85)
CRAWL_UNDAMPED_RANKS = _ranks(CRAWL_LINKS, UNDAMPED_UPDATE, 1.0)
CRAWL_LOSSY_RANKS = _ranks(CRAWL_LINKS, LOSSY_UPDATE, 0.85)
CRAWL_STANDARD_TRACE = _trace(CRAWL_LINKS, STANDARD_UPDATE, 0.85)
CRAWL_UNDAMPED_TRACE = _trace(CRAWL_LINKS, UNDAMPED_UPDATE, 1.0)
CRAWL_LOSSY_TRACE = _trace(CRAWL_LINKS, LOSSY_UPDATE, 0.85)
CRAWL_LOSSY_TOTAL = _total(CRAWL_LINKS, LOSSY_UPDATE, 0.85)

# ------------------------------------------------------------ business graphs

PARTS_GRAPH = """
SELECT src, dst
FROM (SELECT l_partkey + 1 AS src,
             lead(l_partkey + 1) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey) AS dst
      FROM lineitem
      WHERE l_quantity <= 10 AND l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
        AND l_linenumber IS NOT NULL) t
WHERE dst IS NOT NULL"""

TRADE_GRAPH = """
SELECT DISTINCT 2 * o_custkey + 1 AS src, 2 * l_suppkey + 2 AS dst
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL"""

PARTS_STANDARD_RANKS = _ranks(PARTS_GRAPH, STANDARD_UPDATE, 0.85)
TRADE_STANDARD_RANKS = _ranks(TRADE_GRAPH, STANDARD_UPDATE, 0.85)
PARTS_PROFILE = _profile(PARTS_GRAPH)
TRADE_PROFILE = _profile(TRADE_GRAPH)

# ---------------------------------------------------------------- typed state

STATE_ROWS = "SELECT DISTINCT id, neighbors, rank FROM rank_state"
STATE_CLEAN = f"""
SELECT id, coalesce(neighbors, []::BIGINT[]) AS neighbors, coalesce(rank, 0.0) AS rank FROM ({STATE_ROWS})"""

STATE_SCATTER = f"""
SELECT id AS from_id, unnest(neighbors) AS id, rank / len(neighbors) AS contrib
FROM ({STATE_CLEAN}) s WHERE len(neighbors) > 0"""

STATE_OUT_DEGREES = f"SELECT id, len(neighbors)::BIGINT AS out_degree FROM ({STATE_CLEAN})"
STATE_INFLOW = f"SELECT id, sum(contrib) AS inflow FROM ({STATE_SCATTER}) GROUP BY id"

STATE_INFLOW_MERGE = f"""
WITH s AS (SELECT id, list_sort(neighbors) AS neighbors FROM ({STATE_CLEAN})),
i AS (SELECT * FROM ({STATE_INFLOW}) WHERE id <> 0)
SELECT coalesce(s.id, i.id) AS id, coalesce(s.neighbors, []::BIGINT[]) AS neighbors, i.inflow
FROM s FULL JOIN i ON s.id = i.id"""

STATE_EDGES = f"""
SELECT id AS src, unnest(CASE WHEN len(neighbors) = 0 THEN [0::BIGINT] ELSE neighbors END) AS dst
FROM ({STATE_CLEAN})"""

STATE_DANGLING_MASS = f"""
WITH s AS ({STATE_CLEAN}),
l AS (SELECT id, rank, CASE WHEN len(neighbors) = 0 THEN [0::BIGINT] ELSE neighbors END AS l FROM s),
v AS (SELECT id FROM s UNION SELECT unnest(l) FROM l),
m AS (SELECT coalesce(sum(rank * len(list_filter(l, lambda x: x = 0)) / len(l)), 0.0) AS mass FROM l),
c AS (SELECT count(*) AS n FROM v WHERE id <> 0)
SELECT mass, n::BIGINT AS n, CASE WHEN n > 0 THEN mass / n ELSE 0.0 END AS share,
       CASE WHEN n > 0 THEN floor(mass / n * 10000) / 10000 ELSE 0.0 END AS share_truncated
FROM m, c"""


def _state_rounds(state: str, update: str, damping: float, rounds: int) -> str:
    """``rounds`` rounds from a state query; output lists sorted, [] without a row."""
    edges = f"""
SELECT id AS src, unnest(CASE WHEN len(neighbors) = 0 THEN [0::BIGINT] ELSE neighbors END) AS dst
FROM ({state})"""
    start_from = f"s0 AS (SELECT id, rank FROM ({state})),\n"
    return _ranking(edges, update, damping, rounds, start="coalesce(s0.rank, 0)",
                    start_from=start_from) + f"""
SELECT pr.id, coalesce(list_sort(st.neighbors), []::BIGINT[]) AS neighbors, pr.rank
FROM pr LEFT JOIN ({state}) st ON pr.id = st.id WHERE it = {rounds}"""


STATE_STANDARD_STEP = _state_rounds(STATE_CLEAN, STANDARD_UPDATE, 0.85, 1)
STATE_LOSSY_STEP = _state_rounds(STATE_CLEAN, LOSSY_UPDATE, 0.85, 1)
STATE_UNDAMPED_STEP = _state_rounds(STATE_CLEAN, UNDAMPED_UPDATE, 1.0, 1)
STATE_STANDARD_TEN_ROUNDS = _state_rounds(STATE_CLEAN, STANDARD_UPDATE, 0.85, 10)

STATE_RANK_PROJECTION = f"SELECT id, rank FROM ({STATE_ROWS})"
STATE_RANKS_UP_TO_100 = "SELECT DISTINCT id, rank FROM rank_state WHERE id <= 100"
STATE_RANK_TOTAL = f"SELECT 'final PR' AS label, coalesce(sum(coalesce(rank, 0.0)), 0.0) AS total FROM ({STATE_ROWS})"
STATE_RANK_LINES = "SELECT DISTINCT id, rank FROM rank_state WHERE rank IS NOT NULL"
STATE_TEXT_ROUNDTRIP = f"""
SELECT id, coalesce(neighbors, []::BIGINT[]) AS neighbors, rank FROM ({STATE_ROWS}) WHERE rank IS NOT NULL"""
CRAWL_EDGE_LINES = CRAWL_LINKS

# ------------------------------------------------------------------ text lines

EDGE_LINES_CLASSIFIED = """
WITH d AS (SELECT file_name, line_no, arg_min(line, landed_at) AS line, min(landed_at) AS first_landed_at
           FROM link_lines GROUP BY file_name, line_no),
t AS (SELECT *, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM d),
c AS (SELECT *,
        CASE WHEN regexp_full_match(coalesce(tok[1], ''), '[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
        CASE WHEN regexp_full_match(coalesce(tok[2], ''), '[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
      FROM t)
SELECT file_name, line_no, line, first_landed_at, src, dst,
  CASE WHEN len(tok) < 2 THEN 'too few fields'
       WHEN NOT regexp_full_match(tok[1], '[0-9]+') OR NOT regexp_full_match(tok[2], '[0-9]+') THEN 'bad number'
       WHEN src IS NULL OR dst IS NULL THEN 'number out of range'
       WHEN src = 0 THEN 'leaves the sink' END AS reason
FROM c"""

EDGE_LINES_VALID = f"SELECT file_name, line_no, src, dst FROM ({EDGE_LINES_CLASSIFIED}) WHERE reason IS NULL"
# What the streaming ingest holds once every line has landed.
STREAM_INGEST_RESULT = f"""
SELECT file_name, line_no, src, dst, first_landed_at::TIMESTAMP AS first_landed_at
FROM ({EDGE_LINES_CLASSIFIED}) WHERE reason IS NULL"""
EDGE_LINES_REJECTED = f"""
SELECT file_name, line_no, line, reason FROM ({EDGE_LINES_CLASSIFIED}) WHERE reason IS NOT NULL"""
LANDED_EDGES = f"SELECT src, dst FROM ({EDGE_LINES_VALID})"

LANDED_INITIAL_STATE = f"""
WITH e AS ({LANDED_EDGES}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e WHERE dst <> 0),
a AS (SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src)
SELECT v.id, coalesce(a.neighbors, [0::BIGINT]) AS neighbors, 1.0 / (SELECT count(*) FROM v) AS rank
FROM v LEFT JOIN a ON v.id = a.id"""

LANDED_STANDARD_RANKS = _ranks(LANDED_EDGES, STANDARD_UPDATE, 0.85)
LANDED_LOSSY_TOTAL = _ranking(
    f"SELECT id AS src, unnest(neighbors) AS dst FROM ({LANDED_INITIAL_STATE})", LOSSY_UPDATE, 0.85) + (
    "\nSELECT 'final PR' AS label, sum(rank) AS total FROM pr WHERE it = 10")

STATE_LINES_CLASSIFIED = r"""
WITH h AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS halves FROM state_lines),
b AS (SELECT *, halves[1] AS id_text, string_split(coalesce(halves[2], ''), ';') AS parts FROM h),
t AS (SELECT *, list_filter(string_split(coalesce(parts[1], ''), '#'), lambda x: x <> '') AS tok,
             coalesce(parts[2], '') AS rank_text FROM b),
c AS (SELECT *,
        CASE WHEN regexp_full_match(coalesce(id_text, ''), '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
        list_transform(tok, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END)
          AS neighbors,
        CASE WHEN regexp_full_match(rank_text, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(rank_text AS DOUBLE)) THEN TRY_CAST(rank_text AS DOUBLE) END AS rank
      FROM t)
SELECT file_name, line_no, line, id, neighbors, rank,
  CASE WHEN line = '' THEN 'blank line'
       WHEN len(halves) <> 2 THEN 'not exactly one tab'
       WHEN id IS NULL THEN 'bad id'
       WHEN id = 0 THEN 'id is the sink'
       WHEN len(parts) <> 2 THEN 'not exactly one '';'''
       WHEN len(list_filter(neighbors, lambda x: x IS NULL)) > 0 THEN 'bad neighbour'
       WHEN rank IS NULL THEN 'missing or bad rank' END AS reason
FROM c"""

STATE_LINES_PER_ID = f"""
SELECT id, count(DISTINCT {{'n': neighbors, 'r': rank}}) AS versions, any_value(neighbors) AS neighbors,
       any_value(rank) AS rank
FROM ({STATE_LINES_CLASSIFIED}) WHERE reason IS NULL GROUP BY id"""

STATE_LINES_PARSED = f"SELECT id, neighbors, rank FROM ({STATE_LINES_PER_ID}) WHERE versions = 1"

STATE_LINES_REJECTED = f"""
SELECT file_name, line_no, line, reason FROM ({STATE_LINES_CLASSIFIED}) WHERE reason IS NOT NULL
UNION ALL
SELECT c.file_name, c.line_no, c.line, 'conflicts with another line of the same id' AS reason
FROM ({STATE_LINES_CLASSIFIED}) c JOIN ({STATE_LINES_PER_ID}) p ON c.id = p.id
WHERE c.reason IS NULL AND p.versions > 1"""

STATE_LINES_TOTAL = f"SELECT 'final PR' AS label, coalesce(sum(rank), 0.0) AS total FROM ({STATE_LINES_PARSED})"
STATE_LINES_LOSSY_ROUND = _state_rounds(STATE_LINES_PARSED, LOSSY_UPDATE, 0.85, 1)
STATE_LINES_LOSSY_THREE_ROUNDS = _state_rounds(STATE_LINES_PARSED, LOSSY_UPDATE, 0.85, 3)

SPEC_LINES_CLASSIFIED = r"""
SELECT spec_file, line_no, line,
  CASE WHEN regexp_full_match(line, '\+?[0-9]+') THEN TRY_CAST(ltrim(line, '+') AS BIGINT) END AS k0,
  CASE WHEN line = '' THEN 'empty line'
       WHEN NOT regexp_full_match(line, '\+?[0-9]+') THEN 'not a number'
       WHEN k0 IS NULL OR k0 < 1 OR k0 > 46340 THEN 'out of range' END AS reason
FROM graph_specs"""

SPEC_LINES_VALID = f"SELECT spec_file, line_no, k0 AS k FROM ({SPEC_LINES_CLASSIFIED}) WHERE reason IS NULL"
SPEC_LINES_REJECTED = f"SELECT spec_file, line_no, line, reason FROM ({SPEC_LINES_CLASSIFIED}) WHERE reason IS NOT NULL"

SPEC_CHAIN_EDGES = f"""
SELECT spec_file, line_no, i AS src, CASE WHEN i % k = 0 THEN 0 ELSE i + 1 END AS dst
FROM ({SPEC_LINES_VALID}) s, range(1, k * k + 1) r(i)"""

SPEC_LOSSY_TOTAL = _total(f"SELECT src, dst FROM ({SPEC_CHAIN_EDGES})", LOSSY_UPDATE, 0.85)
SPEC_UNDAMPED_RANKS_UP_TO_100 = _ranking(f"SELECT src, dst FROM ({SPEC_CHAIN_EDGES})", UNDAMPED_UPDATE, 1.0) + """
SELECT id, rank FROM pr WHERE it = 10 AND id <= 100
UNION ALL SELECT 0::BIGINT AS id, 0.0::DOUBLE AS rank"""

# Job -> (function of (spark, data_dir), SQL stating its result).
ORACLES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "link_vertex_set": (links.vertex_set, CRAWL_VERTEX_SET),
    "link_out_degrees": (links.out_degrees, CRAWL_OUT_DEGREES),
    "link_in_degrees": (links.in_degrees, CRAWL_IN_DEGREES),
    "link_adjacency": (links.adjacency, CRAWL_ADJACENCY),
    "dangling_vertices": (links.dangling, CRAWL_DANGLING),
    "no_inlink_vertices": (links.no_inlink, CRAWL_NO_INLINK),
    "closed_link_edges": (links.closed_edges, CRAWL_CLOSED_EDGES),
    "link_initial_state": (links.initial_state, CRAWL_INITIAL_STATE),
    "link_graph_profile": (links.profile, CRAWL_PROFILE),
    "edge_line_parse": (pipelines.edge_parse, EDGE_LINES_VALID),
    "edge_line_rejects": (pipelines.edge_rejects, EDGE_LINES_REJECTED),
    "state_line_parse": (state_jobs.parsed_state, STATE_LINES_PARSED),
    "state_line_rejects": (state_jobs.state_rejects, STATE_LINES_REJECTED),
    "spec_line_parse": (pipelines.usable_specs, SPEC_LINES_VALID),
    "spec_line_rejects": (pipelines.spec_rejects, SPEC_LINES_REJECTED),
    "edge_lines_write": (links.edge_lines_roundtrip, CRAWL_EDGE_LINES),
    "state_lines_write": (state_jobs.state_lines_roundtrip, STATE_TEXT_ROUNDTRIP),
    "rank_lines_write": (state_jobs.rank_lines_roundtrip, STATE_RANK_LINES),
    "lossy_links_ranks": (links.lossy_ranks, CRAWL_LOSSY_RANKS),
    "standard_links_mass_trace": (links.standard_mass_trace, CRAWL_STANDARD_TRACE),
    "undamped_links_mass_trace": (links.undamped_mass_trace, CRAWL_UNDAMPED_TRACE),
    "lossy_links_mass_trace": (links.lossy_mass_trace, CRAWL_LOSSY_TRACE),
    "standard_state_resume": (state_jobs.standard_resume, STATE_STANDARD_TEN_ROUNDS),
    "state_scatter": (state_jobs.scatter, STATE_SCATTER),
    "state_out_degrees": (state_jobs.out_degrees, STATE_OUT_DEGREES),
    "state_inflow": (state_jobs.inflow, STATE_INFLOW),
    "state_dangling_mass": (state_jobs.dangling_mass, STATE_DANGLING_MASS),
    "state_inflow_merge": (state_jobs.inflow_merge, STATE_INFLOW_MERGE),
    "state_standard_step": (state_jobs.standard_step, STATE_STANDARD_STEP),
    "state_lossy_step": (state_jobs.lossy_step, STATE_LOSSY_STEP),
    "state_undamped_step": (state_jobs.undamped_step, STATE_UNDAMPED_STEP),
    "state_rank_projection": (state_jobs.rank_projection, STATE_RANK_PROJECTION),
    "rank_total_line": (state_jobs.rank_total_line, STATE_RANK_TOTAL),
    "rank_id_filter": (state_jobs.rank_id_filter, STATE_RANKS_UP_TO_100),
    "lossy_specs_total": (pipelines.lossy_specs_total, SPEC_LOSSY_TOTAL),
    "specs_to_edge_files": (pipelines.specs_to_edge_files, SPEC_CHAIN_EDGES),
    "undamped_specs_ranks": (pipelines.undamped_specs_ranks, SPEC_UNDAMPED_RANKS_UP_TO_100),
    "edge_files_to_state": (pipelines.edge_files_to_state, LANDED_INITIAL_STATE),
    "lossy_state_round": (state_jobs.lossy_state_round, STATE_LINES_LOSSY_ROUND),
    "state_total_line": (state_jobs.state_total_line, STATE_LINES_TOTAL),
    "lossy_links_total": (links.lossy_total, CRAWL_LOSSY_TOTAL),
    "resume_lossy_run": (state_jobs.resume_lossy, STATE_LINES_LOSSY_THREE_ROUNDS),
    "undamped_links_ranks": (links.undamped_ranks, CRAWL_UNDAMPED_RANKS),
    "standard_links_ranks": (links.standard_ranks, CRAWL_STANDARD_RANKS),
    "parts_graph_ranks": (business.parts_graph_ranks, PARTS_STANDARD_RANKS),
    "trade_graph_ranks": (business.trade_graph_ranks, TRADE_STANDARD_RANKS),
    "parts_graph_profile": (business.parts_graph_profile, PARTS_PROFILE),
    "trade_graph_profile": (business.trade_graph_profile, TRADE_PROFILE),
    "edge_files_standard_ranks": (pipelines.edge_files_standard_ranks, LANDED_STANDARD_RANKS),
    "edge_files_lossy_total": (pipelines.edge_files_lossy_total, LANDED_LOSSY_TOTAL),
    "configured_links_ranks": (links.configured_ranks, CRAWL_STANDARD_RANKS),
}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {name: sql for name, (_, sql) in ORACLES.items()}
