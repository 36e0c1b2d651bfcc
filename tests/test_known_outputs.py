"""Parity with outputs saved by earlier runs of the two ranking programs."""

from __future__ import annotations

import pytest

from rankflow.plans.pipelines import chain_ranks, chain_total, graph_from_specs
from rankflow.session import new_work_dir

# Undamped ranks saved for k = 100 after ten rounds (32-bit floats): ids 0-10;
# every id from 11 to 100 holds the same value.
SAVED_K100 = {0: 0.0, 1: 1.0936861e-6, 2: 2.1765436e-6, 3: 3.2486791e-6, 4: 4.3102004e-6, 5: 5.36121e-6,
              6: 6.4018136e-6, 7: 7.4321147e-6, 8: 8.452214e-6, 9: 9.4622155e-6, 10: 1.0462213e-5}
SAVED_K100_TAIL = 1.104622e-4


def test_chain_ranks_k100_match_saved_output(spark):
    ranks = {r["id"]: r["rank"] for r in chain_ranks(spark, 100).collect()}
    assert sorted(ranks) == list(range(0, 101))
    for vid, saved in SAVED_K100.items():
        assert ranks[vid] == pytest.approx(saved, rel=2e-6, abs=1e-15)
    for vid in range(11, 101):
        assert ranks[vid] == pytest.approx(SAVED_K100_TAIL, rel=2e-6)


def test_chain_total_k100_matches_the_closed_form(spark):
    # Ten lossy rounds at k = 100: the truncated dangling share is 0 and the
    # total is 1 - (1 - 0.85**10) / (0.15 * 100).
    row = chain_total(spark, 100).first()
    assert row["label"] == "final PR"
    assert abs(row["total"] - 0.9464582936) < 1e-9


def test_graph_from_spec_text_files(spark):
    out = new_work_dir(spark, "spec-text-test")
    # Made-up spec file: two usable lines, one unusable.
    spark.createDataFrame([("2",), ("x",), ("3",)], "value STRING").coalesce(1).write.text(out)
    edges = graph_from_specs(spark, out).collect()
    assert len(edges) == 13
