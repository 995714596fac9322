"""Calibrated probabilities against pooling neighbours by hand."""

import math

import pytest

from panelcraft import jobs
from panelcraft.operators.calibration import calibrated


def pooled(rows):
    """[(prediction, fitted value)] of the closest non-decreasing function."""
    sums = {}
    for p, y in rows:
        n, total = sums.get(p, (0, 0))
        sums[p] = (n + 1, total + y)
    pools = []
    for p, (n, total) in sorted(sums.items()):
        pools.append(([p], n, total))
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            (a, n, s), (b, m, t) = pools[-2:]
            pools[-2:] = [(a + b, n + m, s + t)]
    return [(p, total / n) for own, n, total in pools for p in own]


def line(fitted, x):
    if x is None or math.isnan(x) or not 0 <= x <= 1 or not fitted:
        return None
    below, above = [f for f in fitted if f[0] <= x], [f for f in fitted if f[0] >= x]
    if not below or not above:
        return (below or above)[-1 if below else 0][1]
    (a, u), (b, v) = below[-1], above[0]
    return u if a == b else u + (v - u) * (x - a) / (b - a)


def test_small_example_and_unusable_predictions(spark):
    observed = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (math.nan, 1), (2.0, 0)], "prediction double, target int")
    scored = spark.createDataFrame([(x,) for x in (0.05, 0.25, 0.35, 0.9, math.nan, -0.1, None)], "prediction double")
    got = [r.probability for r in calibrated(observed, scored).collect()]
    assert got == [0.0, 0.5, pytest.approx(0.75), 1.0, None, None, None]
    assert {r.probability for r in calibrated(observed.limit(0), scored).collect()} == {None}


def test_job_matches_pooling_by_hand(spark, sf001):
    target = {r.customer_ID: r.target for r in jobs.labels(spark, sf001).collect()}
    files = {(r.file_name, r.customer_ID): r.prediction for r in jobs.prediction_files(spark, sf001).collect()}
    fits = {x: pooled([(p, target[c]) for (f, c), p in files.items()
                       if f == f"oof_{x}" and c in target and 0 <= p <= 1]) for x in "ab"}
    got = {(r.file_name, r.customer_ID): r for r in jobs.calibrate_predictions(spark, sf001).collect()}
    assert got.keys() == {at for at in files if at[0] in ("test_a", "test_b")}
    for (name, customer), row in got.items():
        assert row.prediction == files[name, customer]
        assert row.probability == pytest.approx(line(fits[name[-1]], row.prediction), abs=1e-9)
