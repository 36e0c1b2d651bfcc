"""Laws of whole jobs on the test tables and on small tables the tests write."""

from __future__ import annotations

import datetime as dt

import pytest

from rankflow.plans import business, pipelines
from rankflow.session import new_work_dir

SCHEMA = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING"
T0, T1 = dt.datetime(2026, 10, 2, 1), dt.datetime(2026, 10, 6, 1)


def _ranks(spark, rows):
    data_dir = new_work_dir(spark, "laws")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/link_lines.parquet")
    return {r["id"]: r["rank"] for r in pipelines.edge_files_standard_ranks(spark, data_dir).collect()}


def test_delivering_a_file_again_changes_no_rank(spark):
    a = "edges/dt=2026-10-02/part-0.csv"
    b = "edges/dt=2026-10-02/part-1.csv"
    # Made-up landed lines, one of them malformed.
    first = [(a, 1, T0, "1,2"), (a, 2, T0, "2,3"), (a, 3, T0, "3,0"), (b, 1, T0, "4,3"), (b, 2, T0, "x,1")]
    again = first + [(a, 1, T1, "1,2"), (a, 2, T1, "2,3"), (a, 3, T1, "3,0")]
    once = _ranks(spark, first)
    assert sorted(once) == [1, 2, 3, 4]
    assert sum(once.values()) == pytest.approx(1.0, abs=1e-12)
    assert _ranks(spark, again) == pytest.approx(once, rel=1e-12)


def test_customers_share_one_rank_in_the_trade_graph(spark, data_root):
    ranks = {r["id"]: r["rank"] for r in business.trade_graph_ranks(spark, f"{data_root}/sf0.001").collect()}
    customers = [r for i, r in ranks.items() if i % 2 == 1]
    assert customers and max(customers) - min(customers) < 1e-15
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)
