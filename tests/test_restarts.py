"""Stopped runs go on in their work folder and give complete results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankflow.operators import ranking
from rankflow.operators.generate import chain_edges
from rankflow.operators.ranking import LOSSY, STANDARD, rank_edges
from rankflow.operators.state import run_state_rounds
from rankflow.plans.float32 import float32_total
from rankflow.session import new_work_dir, path_exists, read_small_texts, shuffle_partitions, write_small_text
from rankflow.sources.state_text import read_state_text


def ring_state(spark, n=500):
    """A ring of n vertices, each with one more link to a common hub."""
    return spark.range(1, n + 1).select(
        "id", F.array((F.col("id") % n + 1), F.lit(1).cast("bigint")).alias("neighbors"), F.lit(1.0 / n).alias("rank"))


def test_state_text_is_complete_after_a_change_of_partitions(spark):
    state, work = ring_state(spark), new_work_dir(spark, "test")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shuffle_partitions(spark, 4):
            run_state_rounds(state, 1, STANDARD, work_dir=work, text_dir=f"{work}/state")
        # What a stopped attempt may leave behind.
        spark.range(3).select(F.col("id").cast("string")).write.text(f"{work}/state/round-02/half")
        with shuffle_partitions(spark, 7):
            out, _ = run_state_rounds(state, 3, STANDARD, work_dir=work, text_dir=f"{work}/state")
            assert out.count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert read_state_text(spark, f"{work}/state/round-01")[0].count() == 500
    assert read_state_text(spark, f"{work}/state/round-02-*")[0].count() == 500
    last = {r["id"]: r["rank"] for r in read_state_text(spark, f"{work}/state/round-03")[0].collect()}
    assert last == {r["id"]: r["rank"] for r in out.collect()}


def test_half_written_tables_and_records_are_not_used(spark):
    state, work = ring_state(spark, 50), new_work_dir(spark, "test")
    spark.range(3).write.parquet(f"{work}/lists-stopped")
    out = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/progress/round-00001.json.x.unfinished")
    stream = out.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(out, True)
    stream.write(bytearray(b'{"round": 1, "tot'))
    stream.close()
    assert run_state_rounds(state, 2, STANDARD, work_dir=work, text_dir=f"{work}/state")[0].count() == 50


def test_records_appear_complete(spark):
    work = new_work_dir(spark, "test")
    write_small_text(spark, f"{work}/a.json", "text")
    assert path_exists(spark, f"{work}/a.json") and read_small_texts(spark, work) == {"a.json": "text"}


def test_folder_of_another_variant_or_sink_is_refused(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src bigint, dst bigint")
    work = new_work_dir(spark, "test")
    rank_edges(edges, 2, STANDARD, work_dir=work)
    with pytest.raises(ValueError, match="variant"):
        rank_edges(edges, 2, LOSSY, work_dir=work)
    with pytest.raises(ValueError, match="sink"):
        rank_edges(edges, 2, STANDARD, work_dir=work, sink_id=1)


def test_buckets_grow_with_the_vertices_and_lists_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EDGES_PER_BUCKET", 40)
    work = new_work_dir(spark, "test")
    out, _ = run_state_rounds(ring_state(spark), 1, LOSSY, work_dir=work, text_dir=f"{work}/state")
    assert '"buckets": 25' in read_small_texts(spark, f"{work}/graph")["manifest.json"]
    assert '"buckets": 25' in read_small_texts(spark, f"{work}/tables")["lists.json"]
    assert out.count() == read_state_text(spark, f"{work}/state/round-01")[0].count() == 500


def test_mixed_arithmetic_total_does_not_depend_on_the_buckets(spark):
    # Forty equal graphs give every source far more links than a bucket's share.
    specs = spark.createDataFrame([("f", i, 5) for i in range(40)], "spec_file string, line_no long, k long")
    edges = chain_edges(specs)
    totals = []
    for buckets in (8, 64):
        with shuffle_partitions(spark, buckets):
            totals.append(float32_total(edges.select("src", "dst"), rounds=2))
    assert totals[0] == pytest.approx(totals[1], rel=1e-6) and totals[0] > 0.9
