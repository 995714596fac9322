"""Queries against their DuckDB reference SQL over the same tables."""

import math

import duckdb
import pytest

from panelcraft import jobs
from panelcraft.oracle import oracle_queries

TABLES = ["train_statements", "test_statements", "train_labels", "sample_submission",
          "prediction_files", "eval_history"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_queries_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    for name, sql in oracle_queries().items():
        want = sorted(tuple(map(norm, r)) for r in con.execute(sql).fetchall())
        got = sorted(tuple(map(norm, r)) for r in getattr(jobs, name)(spark, folder).collect())
        assert got == want, name
