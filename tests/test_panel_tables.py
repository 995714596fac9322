"""Per-customer features over the statement tables against brute-force pandas."""

import math

import pandas as pd
import pytest

from brute import column_features, quantize_value, statements, sub, valid_date
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.operators.positions import SkewPolicy
from panelcraft.plans import customer_features as CF
from panelcraft.sources.schemas import statement_schema
from panelcraft.spec import PRESET

CHECKS = [("numeric_stats", ["mean", "min", "max", "std"], "numeric"),
          ("first_last_values", ["first", "last"], "numeric"),
          ("lag_differences", ["diff1", "diff2"], "family"),
          ("middle_statements", ["mid"], "family"),
          ("family_sums", ["sum"], "family"),
          ("last_vs_first", ["last_lag_sub", "last_lag_div"], "numeric"),
          ("latest_vs_mean", ["minus_mean", "div_mean"], "numeric"),
          ("min_max_spread", ["min_div_max", "min_minus_max"], "numeric"),
          ("extreme_vs_latest", ["min_lag_sub", "min_lag_div", "max_lag_sub", "max_lag_div"], "extreme_families")]


def expected(folder):
    pdf = pd.read_parquet(f"{folder}/train_statements.parquet")
    spec = PRESET.bind(statement_schema())
    out = {}
    for key, g in statements(pdf).items():
        dated = sum(valid_date(s) is not None for s in g["S_2"])
        for c in spec.numeric:
            vals = [quantize_value(None if pd.isna(v) else float(v)) for v in g[c]]
            out[(key, c)] = column_features(vals, dated)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("policy", [SkewPolicy(), SkewPolicy(hot_min_rows=100, rows_per_bucket=7)])
def test_long_features_match_brute_force(spark, request, which, policy):
    folder = request.getfixturevalue(which)
    want = expected(folder)
    stmts, spec = jobs.train_statements(spark, folder)
    for name, cols, over in CHECKS:
        got = getattr(CF, name)(stmts, spec, policy).collect()
        n_cols = len(getattr(spec, over))
        assert len(got) == len({k for k, _ in want}) * n_cols, name
        bad = [(name, r["customer_ID"], r["feature"], c, r[c], want[(r["customer_ID"], r["feature"])][c])
               for r in got for c in cols
               if not close(r[c], want[(r["customer_ID"], r["feature"])][c])]
        assert not bad, bad[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_differences_between_columns_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    latest = {}
    for (key, column), values in expected(folder).items():
        latest.setdefault(key, {})[column] = values["latest"]
    spec = PRESET.bind(statement_schema())
    total = lambda row, family: sum(row[c] or 0.0 for c in family)
    gaps = {r.customer_ID: r for r in jobs.family_gaps(spark, folder).collect()}
    pairs = {r.customer_ID: r for r in jobs.after_pay_features(spark, folder).collect()}
    history = {r.customer_ID: r for r in jobs.latest_vs_history(spark, folder).collect()}
    assert latest.keys() == gaps.keys() == pairs.keys() == history.keys()
    for key, row in latest.items():
        assert math.isclose(gaps[key].p_minus_s, total(row, spec.payment) - total(row, spec.spend), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(gaps[key].p_minus_b, total(row, spec.payment) - total(row, spec.balance), rel_tol=1e-9, abs_tol=1e-6)
        for item in ("B_11", "B_14", "B_17", "D_39", "D_131", "S_16", "S_23"):
            for pay in ("P_2", "P_3"):
                assert close(pairs[key][f"{item}_minus_{pay}"], sub(row[item], row[pay])), (key, item, pay)
        assert all(close(history[key][c], row[c]) for c in ("P_2", "B_9", "D_39"))


def test_hot_path_is_used_for_the_pooled_account(spark, sf001):
    stmts, spec = jobs.train_statements(spark, sf001)
    panel = CF.positioned(stmts, spec, ["P_2"], SkewPolicy(hot_min_rows=100, rows_per_bucket=7))
    assert panel.hot is not None
    hot = panel.hot.select("customer_ID").distinct().count()
    assert hot == 1
    buckets = panel.hot.select("bucket").distinct().count()
    assert buckets > 1


def test_statement_views_agree_across_policies(spark, odd):
    stmts, spec = jobs.train_statements(spark, odd)
    from panelcraft.operators import statements as ST
    tiny = SkewPolicy(hot_min_rows=50, rows_per_bucket=5)
    for fn in (ST.positions_of, ST.late_statements):
        a = sorted(map(tuple, fn(stmts, spec).collect()))
        b = sorted(map(tuple, fn(stmts, spec, tiny).collect()))
        assert a == b
    for fn in (CF.latest_statements, CF.after_pay_features, CF.family_gaps,
               CF.extreme_vs_latest, CF.latest_vs_mean, CF.min_max_spread):
        a = sorted(map(repr, fn(stmts, spec).collect()))
        b = sorted(map(repr, fn(stmts, spec, tiny).collect()))
        assert a == b, fn.__name__


def test_hot_customer_with_ids_over_the_whole_range_and_in_clusters(spark, sf001):
    from panelcraft.operators import statements as ST
    stmts, spec = jobs.train_statements(spark, sf001)
    policy = SkewPolicy(hot_min_rows=100, rows_per_bucket=10)
    largest = stmts.agg(F.max("statement_id")).first()[0]
    step = (2**64 - 1) // largest
    spread = stmts.withColumn("statement_id", F.expr(
        f"cast(cast(statement_id as decimal(20, 0)) * {step} - 9223372036854775808 as bigint)"))
    far = stmts.withColumn("statement_id", F.when(F.col("statement_id") == largest, 2**62).otherwise(F.col("statement_id")))
    count = lambda df, policy: sorted((r["customer_ID"], r["rn"], r["n"]) for r in ST.positions_of(df, spec, policy).collect())
    want = count(stmts, SkewPolicy())
    assert count(spread, policy) == want and count(far, policy) == want
    for df in (spread, far):  # one far id must not push the others into one bucket
        sizes = [r["count"] for r in CF.positioned(df, spec, ["P_2"], policy).hot.groupBy("bucket").count().collect()]
        assert len(sizes) > 5 and max(sizes) <= 20


def test_statistics_of_a_large_feed_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    feed = spark.range(6_000).selectExpr(  # made-up statements, three per customer
        "id AS statement_id", "CAST(id % 2000 AS STRING) AS customer_ID", "'2017-03-09' AS S_2", "CAST(id AS FLOAT) AS P_2")
    rows = lambda: CF.positioned(feed, PRESET, ["P_2"]).normal.select("customer_ID", "rn", "n", F.spark_partition_id().alias("task"))
    want = sorted(tuple(r)[:3] for r in rows().collect())
    monkeypatch.setattr(CF, "VALUES_PER_TASK", 200)
    got = rows().collect()
    assert sorted(tuple(r)[:3] for r in got) == want
    assert max(pd.Series([r.task for r in got]).value_counts()) < 400
