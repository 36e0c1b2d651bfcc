"""The iterated ranking on small graphs with values derived by hand from the recurrences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankflow.operators.generate import chain_graph
from rankflow.operators.ranking import LOSSY, STANDARD, UNDAMPED, Variant, prepare_graph, iterate, rank_edges
from rankflow.operators import state as st
from rankflow.session import new_work_dir

# Irregular graph: a repeated edge (1->2 twice), a self-link (3->3), a vertex
# nothing links to (4) and a target-only vertex (5).
IRREGULAR = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 5), (4, 3)]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")


def ranks_of(result):
    return {r["id"]: r["rank"] for r in result.ranks.collect()}


# Chain graph k = 3 (N = 9, sink 0): expected ranks of the three chain
# positions and the total, per variant and round count.
CHAIN3 = {
    ("standard", 1): (0.0481481481, 0.1425925926, 0.1425925926, 1.0),
    ("standard", 10): (0.0614325667, 0.1137330634, 0.1581677032, 1.0),
    ("undamped", 1): (0.0370370370, 0.1481481481, 0.1481481481, 1.0),
    ("undamped", 10): (0.0553288135, 0.1111525080, 0.1668520118, 1.0),
    ("lossy", 1): (0.0314500000, 0.1425611111, 0.1425611111, 0.9497166667),
    ("lossy", 10): (0.0357000000, 0.0833619167, 0.1244272583, 0.7304675250),
}
VARIANTS = {"standard": STANDARD, "undamped": UNDAMPED, "lossy": LOSSY}


@pytest.mark.parametrize("variant,rounds", sorted(CHAIN3))
def test_chain_k3(spark, variant, rounds):
    result = rank_edges(chain_graph(spark, 3), rounds, VARIANTS[variant], sink_id=0)
    ranks = ranks_of(result)
    assert sorted(ranks) == list(range(1, 10))
    head, middle, tail, total = CHAIN3[(variant, rounds)]
    for chain in range(3):
        assert ranks[3 * chain + 1] == pytest.approx(head, abs=1e-9)
        assert ranks[3 * chain + 2] == pytest.approx(middle, abs=1e-9)
        assert ranks[3 * chain + 3] == pytest.approx(tail, abs=1e-9)
    assert sum(ranks.values()) == pytest.approx(total, abs=1e-9)
    assert result.trace[-1][1] == pytest.approx(total, abs=1e-9)


IRREGULAR_EXPECTED = {
    1: {1: 0.1206666667, 2: 0.1773333333, 3: 0.5173333333, 4: 0.0640000000, 5: 0.1206666667},
    10: {1: 0.1791241043, 2: 0.1622019364, 3: 0.4190417157, 4: 0.0605081392, 5: 0.1791241043},
}


@pytest.mark.parametrize("rounds", [1, 10])
def test_irregular_standard(spark, rounds):
    ranks = ranks_of(rank_edges(edges_df(spark, IRREGULAR), rounds, STANDARD))
    assert ranks == pytest.approx(IRREGULAR_EXPECTED[rounds], abs=1e-9)


def test_relabelled_with_zero_as_vertex(spark):
    shifted = [(s - 1, d - 1) for s, d in IRREGULAR]
    ranks = ranks_of(rank_edges(edges_df(spark, shifted), 10, STANDARD))
    assert {k + 1: v for k, v in ranks.items()} == pytest.approx(IRREGULAR_EXPECTED[10], abs=1e-9)


def test_cycle_and_single_vertex(spark):
    cycle = ranks_of(rank_edges(edges_df(spark, [(1, 2), (2, 3), (3, 1)]), 10, STANDARD))
    assert cycle == pytest.approx({1: 1 / 3, 2: 1 / 3, 3: 1 / 3}, abs=1e-12)
    single = ranks_of(rank_edges(chain_graph(spark, 1), 10, STANDARD, sink_id=0))
    assert single == pytest.approx({1: 1.0}, abs=1e-12)


def test_hot_sources_give_the_same_ranks(spark):
    # A star plus the irregular graph: with threshold 1 nearly every source is
    # treated as hot and joined through the broadcast path.
    pairs = IRREGULAR + [(9, v) for v in range(10, 40)] + [(9, 10)] * 5
    e = edges_df(spark, pairs)
    plain = ranks_of(rank_edges(e, 10, LOSSY, hot_threshold=10 ** 9))
    hot = rank_edges(e, 10, LOSSY, hot_threshold=1)
    assert ranks_of(hot) == pytest.approx(plain, rel=1e-12)


def test_lossy_unreached_vertex_gets_only_the_share(spark):
    # Vertex 4 has no in-link, so it ends at d times a share cut to 1e-4 steps.
    ranks = ranks_of(rank_edges(edges_df(spark, IRREGULAR), 3, LOSSY))
    steps = ranks[4] / 0.85 * 10000
    assert steps > 0 and abs(steps - round(steps)) < 1e-6


def test_resume_continues_after_last_round(spark):
    e = edges_df(spark, IRREGULAR)
    straight = ranks_of(rank_edges(e, 10, STANDARD))
    work = new_work_dir(spark, "resume-test")
    first = rank_edges(e, 4, STANDARD, work_dir=work)
    assert first.rounds_run == 4
    resumed = rank_edges(e, 10, STANDARD, work_dir=work)
    assert ranks_of(resumed) == pytest.approx(straight, rel=1e-12)
    assert [i for i, _ in resumed.trace] == list(range(1, 11))


def test_state_steps_equal_iterations(spark):
    rows = [(1, [2, 2, 3], 0.2), (2, [3], 0.3), (3, [1, 3, 5], 0.4), (4, [3], 0.1), (6, [], 0.0), (7, None, None)]
    state = spark.createDataFrame(rows, "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE")
    once = st.step(state, STANDARD)
    twice = st.step(once, STANDARD)
    two, _ = st.run_state_rounds(state, 2, STANDARD)
    a = {r["id"]: r["rank"] for r in twice.collect()}
    b = {r["id"]: r["rank"] for r in two.collect()}
    assert a == pytest.approx(b, rel=1e-12)
    # vertex 5 has no row: it is added with an empty list
    assert {r["id"]: r["neighbors"] for r in two.collect()}[5] == []


def test_zero_rounds_and_variant_checks(spark):
    ranks = ranks_of(rank_edges(edges_df(spark, IRREGULAR), 0, STANDARD))
    assert ranks == pytest.approx({v: 0.2 for v in range(1, 6)})
    with pytest.raises(ValueError):
        Variant(damping=1.5)
    with pytest.raises(ValueError):
        Variant(share_scale=0)


def test_round_plan_has_one_exchange(spark):
    # The edge/rank join is bucket-local: the only shuffle of a round is the
    # partial-sum exchange by target.
    from rankflow.operators.ranking import rank_round
    g = prepare_graph(edges_df(spark, IRREGULAR))
    ranks = g.vertices.withColumn("rank", F.lit(0.2))
    plan = rank_round(g, ranks, 0.0, STANDARD)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_source_with_a_third_of_the_links_is_hot(spark):
    # Source 1 holds 300 of 900 links; with 8 buckets the default threshold is 113.
    pairs = [(1, 100 + i % 50) for i in range(300)] + [(2 + i % 150, 100 + (i * 7) % 60) for i in range(600)]
    e = edges_df(spark, pairs)
    g = prepare_graph(e, buckets=8)
    assert g.hot_sources == 1 and g.hot_threshold == 113
    hot = {r["id"]: r["rank"] for r in iterate(g, 10, STANDARD).ranks.collect()}
    plain = ranks_of(rank_edges(e, 10, STANDARD, buckets=8, hot_threshold=10 ** 9))
    assert hot == pytest.approx(plain, rel=1e-12)
    assert sum(hot.values()) == pytest.approx(1.0, abs=1e-12)


def test_empty_graph_gives_no_ranks(spark):
    result = rank_edges(edges_df(spark, []), 3, STANDARD)
    assert result.ranks.count() == 0
    assert [t for _, t in result.trace] == [0.0, 0.0, 0.0]


def test_restart_after_a_stop_inside_a_round(spark):
    e = edges_df(spark, IRREGULAR)
    straight = ranks_of(rank_edges(e, 6, LOSSY))
    work = new_work_dir(spark, "stop-test")

    def stop_at_round_three(i, _ranks):
        if i == 3:
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        rank_edges(e, 6, LOSSY, work_dir=work, on_round=stop_at_round_three)
    resumed = rank_edges(e, 6, LOSSY, work_dir=work)
    assert ranks_of(resumed) == pytest.approx(straight, rel=1e-12)
    assert [i for i, _ in resumed.trace] == list(range(1, 7))


def test_export_hook_sees_every_round_in_order(spark):
    seen = []

    def export(i, ranks):
        seen.append((i, ranks.count()))

    result = rank_edges(edges_df(spark, IRREGULAR), 5, STANDARD, on_round=export)
    assert seen == [(i, 5) for i in range(1, 6)]
    assert [i for i, _ in result.trace] == [1, 2, 3, 4, 5]


def test_rounds_keep_a_given_bucket_count(spark):
    e = edges_df(spark, [(i, i + 1) for i in range(1000)])
    g = prepare_graph(e, buckets=20)
    assert g.buckets == 20
    ranks = iterate(g, 2, STANDARD).ranks
    assert ranks.count() == 1001
    from rankflow.operators.ranking import rank_round
    from rankflow.session import shuffle_partitions
    with shuffle_partitions(spark, g.buckets):
        plan = rank_round(g, ranks, 0.0, STANDARD)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(dst#" in plan and ", 20)" in plan
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_buckets_grow_when_links_per_bucket_would_be_too_many(spark, monkeypatch):
    import rankflow.operators.ranking as ranking
    e = edges_df(spark, IRREGULAR + [(10 + i, 11 + i) for i in range(400)])
    plain = ranks_of(rank_edges(e, 4, STANDARD))
    monkeypatch.setattr(ranking, "EDGES_PER_BUCKET", 25)
    work = new_work_dir(spark, "grow-test")
    grown = rank_edges(e, 4, STANDARD, work_dir=work)
    assert ranking.prepare_graph(e, work_dir=work).buckets == 17
    assert ranks_of(grown) == pytest.approx(plain, rel=1e-12)


def test_a_round_is_written_without_the_ranks_of_the_round_before(spark):
    e, work = edges_df(spark, IRREGULAR), new_work_dir(spark, "narrow-test")
    iterate(prepare_graph(e, work_dir=work), 2, STANDARD)
    # This run reopens the rounds of the one before.
    kept = iterate(prepare_graph(e, work_dir=work), 3, STANDARD, keep_rounds=True)
    for path in kept.round_paths:
        assert [c for c in spark.read.parquet(path).columns if c in ("rank", "previous")] == ["rank"]
    totals = [r.agg(F.sum("rank")).first()[0] for r in kept.round_ranks]
    assert totals == pytest.approx([1.0] * 4)
    assert {r["id"]: r["rank"] for r in kept.round_ranks[3].collect()} == ranks_of(kept)
