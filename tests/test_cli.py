"""The command line runs a program and a job end to end."""

from __future__ import annotations

from rankflow.cli import main
from rankflow.session import new_work_dir


def test_chain_total_and_a_job(spark, data_root, capsys):
    out = new_work_dir(spark, "cli-test")
    assert main(["chain-total", "3", f"{out}/total"]) == 0
    assert "final PR" in capsys.readouterr().out
    assert main(["job", "link_graph_profile", f"{data_root}/sf0.001", f"{out}/profile"]) == 0
    assert spark.read.parquet(f"{out}/profile").count() == 1
