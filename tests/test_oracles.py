"""Every job against the DuckDB SQL that states its result, on the smallest data folder."""

from __future__ import annotations

import pytest

from rankflow.plans.oracles import ORACLES
from tests.compare import duckdb_rows, same_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = ORACLES[name]
    data_dir = f"{data_root}/sf0.001"
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols
    ok, why = same_rows(df.collect(), expected)
    assert ok, why
