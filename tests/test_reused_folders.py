"""Jobs that run again in a used output folder: the present input counts, and finished rounds are not repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankflow.operators import ranking
from rankflow.operators.ranking import STANDARD, iterate, prepare_graph, rank_edges
from rankflow.plans import links, pipelines, state_jobs
from rankflow.session import new_work_dir, path_exists

LINES = "file_name string, line_no bigint, landed_at timestamp, line string"


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.fixture
def rounds_run(monkeypatch):
    seen = []
    plain = ranking.rank_round
    monkeypatch.setattr(ranking, "rank_round", lambda *a: seen.append(1) or plain(*a))
    return seen


def test_same_degrees_but_other_edges_are_ranked_anew(spark, rounds_run):
    work = new_work_dir(spark, "test")
    # Both graphs have the same vertices with the same degrees.
    one, two = (edges(spark, [*ends, (4, 1), (2, 0)]) for ends in ([(1, 2), (3, 4)], [(1, 4), (3, 2)]))
    first = ranks(rank_edges(one, 3, STANDARD, sink_id=0, work_dir=work).ranks)
    assert ranks(rank_edges(one.repartition(3), 3, STANDARD, sink_id=0, work_dir=work).ranks) == first
    assert len(rounds_run) == 3
    second = ranks(rank_edges(two, 3, STANDARD, sink_id=0, work_dir=work).ranks)
    assert second == pytest.approx(ranks(rank_edges(two, 3, STANDARD, sink_id=0).ranks)) and second != first
    assert ranks(rank_edges(two, 4, STANDARD, sink_id=0, work_dir=work).ranks).keys() == second.keys()
    assert len(rounds_run) == 3 + 3 + 3 + 1


def test_another_start_is_ranked_anew_and_old_rounds_are_removed(spark, rounds_run):
    e, work = edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)]), new_work_dir(spark, "test")
    start = spark.createDataFrame([(1, 1.0)], "id bigint, rank double")
    graph = prepare_graph(e, work_dir=work)
    plain = iterate(graph, 5, STANDARD)
    assert [path_exists(spark, p) for p in plain.round_paths] == [False] * 3 + [True] * 2
    shifted = ranks(iterate(graph, 5, STANDARD, start=start).ranks)
    assert shifted != pytest.approx(ranks(plain.ranks), abs=1e-6)
    assert ranks(iterate(graph, 5, STANDARD, start=start).ranks) == shifted and len(rounds_run) == 10
    # The table of round 2 is gone, so this run begins again.
    assert [t for _, t in iterate(graph, 2, STANDARD).trace] == pytest.approx([1, 1]) and len(rounds_run) == 12
    kept = iterate(prepare_graph(e), 4, STANDARD, keep_rounds=True)
    assert all(path_exists(spark, p) for p in kept.round_paths)


def test_an_added_or_renamed_file_of_a_ranked_folder(spark, tmp_path, rounds_run):
    def ranked():
        return ranks(pipelines.rank_edge_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")))

    (tmp_path / "in" / "sub").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("1,2\n2,1\nbad\n")
    assert set(ranked()) == {1, 2}
    (tmp_path / "in" / "sub" / "b é.txt").write_text("2,3\r3,0\r\nworse")
    before = ranked()
    assert set(before) == {1, 2, 3} and len(rounds_run) == 20
    os.rename(tmp_path / "in" / "sub" / "b é.txt", tmp_path / "in" / "sub" / "_b é.txt")
    os.rename(tmp_path / "in" / "a.txt", tmp_path / "in" / ".a.txt")
    assert ranked() == before and len(rounds_run) == 20
    os.rename(tmp_path / "in" / "sub", tmp_path / "in" / "_metadata")
    assert ranked() == before
    rejects = [r for p in os.listdir(tmp_path / "out") if p.startswith("ingest")
               for r in spark.read.parquet(f"{tmp_path}/out/{p}/lines").where("status = 'rejected'").collect()]
    assert {r["file_name"].rpartition("/")[2] for r in rejects} == {
        "a.txt", ".a.txt", "b%20é.txt", "_b%20é.txt"}


def landed(spark, data_dir, rows):
    (spark.createDataFrame([("edges/dt=2026-10-01/a.csv", i, at, line) for i, (at, line) in enumerate(rows, 1)],
                           "file_name string, line_no bigint, at string, line string")
     .select("file_name", "line_no", F.to_timestamp("at").alias("landed_at"), "line")
     .write.mode("overwrite").parquet(f"{data_dir}/link_lines.parquet"))


def test_newly_landed_edges_appear_in_a_refresh(spark, tmp_path):
    def refreshed(out_dir):
        rows = pipelines.edge_files_rank_refresh(spark, str(tmp_path), out_dir=out_dir).collect()
        return {r["id"]: (r["old_rank"], r["new_rank"]) for r in rows}

    lines = [("2026-10-01", "1,2"), ("2026-10-02", "2,3"), ("2026-10-26", "3,1")]
    landed(spark, tmp_path, lines)
    out = str(tmp_path / "out")
    first = refreshed(out)
    assert refreshed(out) == first and set(first) == {1, 2, 3}
    landed(spark, tmp_path, [*lines, ("2026-10-27", "3,4")])
    assert refreshed(out)[4] == (None, pytest.approx(refreshed(None)[4][1]))


def test_other_saved_state_is_resumed_anew(spark, tmp_path, rounds_run):
    def resumed(*lines):
        (spark.createDataFrame([("state/a", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
         .write.mode("overwrite").parquet(f"{tmp_path}/state_lines.parquet"))
        return ranks(state_jobs.resume_lossy(spark, str(tmp_path), work_dir=str(tmp_path / "run")))

    first = resumed("1\t2;0.5", "2\t1;0.5")
    assert resumed("2\t1;0.5", "1\t2;0.5") == first and len(rounds_run) == 3
    # The same lists with other ranks.
    second = resumed("1\t2;0.9", "2\t1;0.1")
    assert second != pytest.approx(first) and len(rounds_run) == 6
    texts = [p for p in os.listdir(tmp_path / "run") if p.startswith("state")]
    assert sorted(len(os.listdir(tmp_path / "run" / p)) for p in texts) == [3, 3]


@pytest.mark.parametrize("job", [
    pipelines.edge_files_standard_ranks, pipelines.edge_files_to_state, pipelines.undamped_specs_ranks,
    state_jobs.lossy_state_round, state_jobs.state_total_line, links.standard_ranks])
def test_jobs_run_twice_in_one_folder(spark, data_root, tmp_path, job):
    first, second = (sorted(job(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()) for _ in range(2))
    assert first == second and first


def test_the_chain_job_runs_twice_in_one_folder(spark, tmp_path):
    small, large, again = (ranks(pipelines.chain_ranks(spark, k, str(tmp_path))) for k in (3, 4, 4))
    assert len(small) == 10 and len(large) == 17 and again == large
