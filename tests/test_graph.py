"""Structural operators on a small graph whose answers are counted by hand."""

from __future__ import annotations

from rankflow.operators import graph as g

# A repeated link (1->2 twice), a self-link (3->3), a page nothing links to (4)
# and a page that links nowhere (5).
PAIRS = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 5), (4, 3)]


def edges(spark, pairs=PAIRS):
    return spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")


def test_degrees_and_vertex_sets(spark):
    e = edges(spark)
    assert {r["id"]: r["out_degree"] for r in g.out_degrees(e).collect()} == {1: 3, 2: 1, 3: 3, 4: 1, 5: 0}
    assert {r["id"]: r["in_degree"] for r in g.in_degrees(e).collect()} == {1: 1, 2: 2, 3: 4, 4: 0, 5: 1}
    assert [tuple(r) for r in g.dangling_vertices(e).collect()] == [(5, 1)]
    assert [tuple(r) for r in g.no_inlink_vertices(e).collect()] == [(4, 1)]
    flags = {r["id"]: (r["has_out"], r["has_in"]) for r in g.vertex_set(e).collect()}
    assert flags[3] == (True, True) and flags[4] == (True, False) and flags[5] == (False, True)


def test_profile_and_empty_profile(spark):
    row = g.graph_profile(edges(spark)).first().asDict()
    assert row == {"vertices": 5, "edges": 8, "duplicates": 1, "self_loops": 1, "dangling": 1,
                   "no_inlink": 1, "max_out": 3, "max_in": 4}
    empty = g.graph_profile(edges(spark, [])).first().asDict()
    assert set(empty.values()) == {0}


def test_closed_edges_and_initial_state_laws(spark):
    e = edges(spark)
    closed = g.close_dangling(e, 0).collect()
    assert len(closed) == len(PAIRS) + 1
    assert [tuple(r) for r in closed if r["added"]] == [(5, 0, True)]
    state = {r["id"]: (r["neighbors"], r["rank"]) for r in g.initial_state(e, 0).collect()}
    assert state[1][0] == [2, 2, 3] and state[3][0] == [1, 3, 5] and state[5][0] == [0]
    assert abs(sum(r for _, r in state.values()) - 1.0) < 1e-12
    assert sum(len(n) for n, _ in state.values()) == len(PAIRS) + 1
    adjacency = {r["id"]: r["neighbors"] for r in g.adjacency(e).collect()}
    assert sum(len(v) for v in adjacency.values()) == len(PAIRS) and 5 not in adjacency


def test_edge_contributions_and_sink_row(spark):
    e = edges(spark)
    ranks = spark.createDataFrame([(v, 0.2) for v in range(1, 6)], "id BIGINT, rank DOUBLE")
    got = {}
    for r in g.edge_contributions(e, ranks).collect():
        got[r["id"]] = got.get(r["id"], 0.0) + r["contrib"]
    assert abs(got[3] - (0.2 / 3 + 0.2 + 0.2 / 3 + 0.2)) < 1e-12
    whole = g.edge_contributions(e, ranks, split=False).collect()
    assert all(r["contrib"] == 0.2 for r in whole)
    with_sink = {r["id"]: r["rank"] for r in g.with_sink_row(ranks, 0).collect()}
    assert with_sink[0] == 0.0 and len(with_sink) == 6
    assert sorted(r["id"] for r in g.filter_vertices(ranks, 3).collect()) == [1, 2, 3]
