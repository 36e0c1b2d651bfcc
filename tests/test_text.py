"""Validation of the text formats, including deliberately malformed lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from rankflow.session import new_work_dir
from rankflow.sources.spec_text import parse_spec_lines
from rankflow.sources.state_text import parse_state_lines, read_state_text, write_round_text
from rankflow.operators.generate import chain_edges

T0 = dt.datetime(2026, 10, 2, 1, 0, 0)
T1 = dt.datetime(2026, 10, 5, 1, 0, 0)


def edge_lines(spark, lines):
    rows = [("f.csv", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING")


def test_state_line_rules(spark):
    lines = ["1\t2#2#3;1.0E-6", "5\t;0", "1\t2", "", "7\t8#;0.5", " 9\t1;0.1", "10 1;0.1", "11\t1;NaN",
             "12\t1;", "13x\t1;0.2", "0\t1;0.1", "14\t1;0.1;2", "15\t1;-0.1", "16\ta;0.1", "17\t1;1E999",
             "18\t1;0.25", "18\t1;0.25", "19\t1;0.25", "19\t2;0.25", "20\t3#;0.5", "20\t3;0.50"]
    rows = [("s", i + 1, line) for i, line in enumerate(lines)]
    state, rejects = parse_state_lines(spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING"))
    got = {r["id"]: (r["neighbors"], r["rank"]) for r in state.collect()}
    assert got == {1: ([2, 2, 3], 1e-6), 5: ([], 0.0), 7: ([8], 0.5), 18: ([1], 0.25), 20: ([3], 0.5)}
    rejected = {r["line_no"] for r in rejects.collect()}
    assert rejected == {3, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 18, 19}


def test_spec_line_rules(spark):
    lines = ["3", "+14", "0049", "", "0", "-3", "k=3", "36.0", "1e3", "１２", "# 30", " 239", "46340", "46341",
             "99999999999999999999999"]
    rows = [("specs.txt", i + 1, line) for i, line in enumerate(lines)]
    valid, rejects = parse_spec_lines(spark.createDataFrame(rows, "spec_file STRING, line_no BIGINT, line STRING"))
    assert {r["line_no"]: r["k"] for r in valid.collect()} == {1: 3, 2: 14, 3: 49, 13: 46340}
    reasons = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert reasons[4] == "empty line" and reasons[5] == "out of range" and reasons[14] == "out of range"
    assert reasons[15] == "out of range" and reasons[6] == "not a number" and reasons[12] == "not a number"


def test_two_spec_lines_overlap(spark):
    specs = spark.createDataFrame([("s", 1, 2), ("s", 2, 3)], "spec_file STRING, line_no BIGINT, k BIGINT")
    edges = chain_edges(specs).collect()
    assert len(edges) == 13
    assert sum(1 for e in edges if e["dst"] == 0) == 5
    assert all(e["src"] != 0 for e in edges)


def test_spec_job_fails_without_a_usable_line(spark, tmp_path):
    import pytest
    from rankflow.plans import pipelines
    bad = spark.createDataFrame([("s", 1, "0"), ("s", 2, "x")], "spec_file STRING, line_no BIGINT, line STRING")
    data_dir = str(tmp_path)
    bad.write.parquet(f"{data_dir}/graph_specs.parquet")
    with pytest.raises(ValueError):
        pipelines.lossy_specs_total(spark, data_dir)


def test_one_large_spec_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F
    specs = spark.createDataFrame([("s", 1, 200)], "spec_file STRING, line_no BIGINT, k BIGINT")
    edges = chain_edges(specs, partitions=8)
    sizes = [r["n"] for r in edges.groupBy(F.spark_partition_id().alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == 200 * 200
    assert len(sizes) == 8 and max(sizes) <= 2 * (200 * 200) / 8


def test_round_text_is_compressed(spark):
    path = f"{new_work_dir(spark, 'test-text')}/round"
    targets = F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(10 ** 6)))
    lists = spark.range(1000).select("id", targets.alias("neighbors"))
    ranks = lists.select("id", F.lit(0.001).alias("rank"))
    write_round_text(lists, ranks, path)
    lines = spark.read.text(path)
    assert read_state_text(spark, path)[0].exceptAll(lists.join(ranks, "id")).isEmpty()
    stored = sum(os.path.getsize(urlparse(f).path) for f in lines.inputFiles())
    assert stored < lines.agg(F.sum(F.length("value"))).first()[0] * 0.6
