"""The mixed 32/64-bit lossy run against what an earlier batch run saved for k = 1000."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankflow.operators.generate import chain_graph
from rankflow.plans.float32 import float32_ranks, lossy_specs_float32_total

# Total rank an earlier batch run saved for k = 1000 after ten lossy rounds.
SAVED_TOTAL_K1000 = 0.9946458287277518
# The same run in double arithmetic throughout (closed form).
DOUBLE_TOTAL_K1000 = 0.9946458293622715
# Ranks by place in a chain, from its head; all later places have the last one.
RANKS_K1000 = [0, 1.4999998e-7, 2.7749996e-7, 3.8587496e-7, 4.779937e-7, 5.562946e-7, 6.228504e-7, 6.794228e-7,
               7.2750936e-7, 7.6838296e-7, 1e-6]


def test_ranks_and_total_of_the_saved_run(spark):
    ranks, total = float32_ranks(chain_graph(spark, 1000))
    assert abs(total - SAVED_TOTAL_K1000) < 1e-10
    assert abs(total - SAVED_TOTAL_K1000) < abs(DOUBLE_TOTAL_K1000 - SAVED_TOTAL_K1000) / 10
    place = F.least((F.col("id") - 1) % 1000, F.lit(10))
    by_place = ranks.groupBy(place.alias("place")).agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    got = [(r["lo"], r["hi"]) for r in by_place.orderBy("place").collect()]
    assert [lo for lo, _ in got] == pytest.approx(RANKS_K1000, rel=1e-7)
    assert [hi for _, hi in got] == pytest.approx(RANKS_K1000, rel=1e-7)


def test_total_line_and_unusable_specs(spark, tmp_path):
    rows = [("a", 1, "30"), ("a", 2, "k=3"), ("a", 3, "")]
    spark.createDataFrame(rows, "spec_file string, line_no bigint, line string").write.parquet(
        f"{tmp_path}/graph_specs.parquet")
    total = lossy_specs_float32_total(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [r["label"] for r in total] == ["final PR"]
    assert [r["value"] for r in spark.read.text(f"{tmp_path}/out/total").collect()] == [f"final PR\t{total[0]['total']}"]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()) == [2, 3]
