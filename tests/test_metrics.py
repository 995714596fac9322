"""Ranking metrics on hand-worked label orders, for several bucket counts."""

import random
from fractions import Fraction

import pytest

from panelcraft.operators import metrics as M
from panelcraft.operators.ranking import rank_and_running_sums

# Labels listed from the highest prediction to the lowest, with the expected
# capture, Gini and score.
CASES = [
    ("11100000", 1.0, 1.0, 1.0),
    ("11010000", 2 / 3, 527 / 630, 0.751587),
    ("01110000", 0.0, 107 / 210, 0.254762),
    ("00000111", 0.0, -61 / 42, -0.726190),
    ("1100", 0.5, 1.0, 0.75),
]


def scored(spark, labels, group="f"):
    n = len(labels)
    rows = [(group, f"c{i:03d}", int(y), (n - i) / (n + 1)) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "file_name string, customer_ID string, target int, prediction double")


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_rank_metrics_goldens(spark, buckets):
    for labels, top, gini, score in CASES:
        curve = M.lorenz_curve(scored(spark, labels), ["file_name"], buckets=buckets)
        r = M.rank_metrics(curve, ["file_name"]).collect()[0]
        assert r.top_capture == pytest.approx(top)
        assert r.gini == pytest.approx(gini)
        assert r.score == pytest.approx(score, abs=1e-6)
        fast = M.rank_score_fast(curve, ["file_name"]).collect()[0]
        assert fast.score == pytest.approx(score, abs=1e-6)


def test_one_class_gives_null(spark):
    curve = M.lorenz_curve(scored(spark, "0000"), ["file_name"])
    r = M.rank_metrics(curve, ["file_name"]).collect()[0]
    assert r.top_capture is None and r.gini is None and r.score is None


def test_gini_matches_auc_identity_and_ties_break_by_key(spark):
    rnd = random.Random(5)
    rows = [("f", f"k{i:04d}", int(rnd.random() < 0.3), rnd.random()) for i in range(600)]
    df = spark.createDataFrame(rows, "file_name string, customer_ID string, target int, prediction double")
    r = M.rank_metrics(M.lorenz_curve(df, ["file_name"], buckets=7), ["file_name"]).collect()[0]
    auc = M.auc(df)
    pos = sum(t for _, _, t, _ in rows)
    W = pos + 20 * (len(rows) - pos)
    assert r.gini == pytest.approx(1 - 2 * (1 - auc) * W / (W - 19), rel=1e-9)
    # Exact fractions for the same rows, ranked by prediction then key.
    ranked = sorted(rows, key=lambda t: (-t[3], t[1]))
    cw = cp = 0
    g = Fraction(0)
    for _, _, y, _ in ranked:
        w = 1 if y else 20
        cw += w
        cp += y
        g += w * (Fraction(cp, pos) - Fraction(cw, W))
    neg = len(rows) - pos
    gmax = Fraction(10 * neg * (W - 19), W)
    assert r.gini == pytest.approx(float(g / gmax), rel=1e-12)


def test_rank_helper_is_exact_with_heavy_ties(spark):
    rnd = random.Random(11)
    rows = [(i % 2, f"k{i:05d}", float(rnd.choice([0.0, 0.0, 0.0, 0.5, 1.0]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, key string, v double")
    got = {(r.g, r.key): (r["rank"], r.total) for r in
           rank_and_running_sums(df, ["g"], ["v", "key"], {"total": "v"}, buckets=16).collect()}
    for g in (0, 1):
        part = sorted((t for t in rows if t[0] == g), key=lambda t: (t[2], t[1]))
        run = 0.0
        for i, (_, key, v) in enumerate(part, start=1):
            run += v
            assert got[(g, key)] == (i, pytest.approx(run))


def test_approximate_score_is_within_one_percent(spark):
    rnd = random.Random(2)
    rows = []
    for name in ("oof_a", "oof_b"):
        for i in range(4000):
            y = int(rnd.random() < 0.3)
            p = min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * y, 0.2)))
            if name == "oof_b":
                p = round(p, 2)         # heavy ties
            rows.append((name, f"k{i:05d}", y, p))
    df = spark.createDataFrame(rows, "file_name string, customer_ID string, target int, prediction double")
    exact = {r.file_name: r for r in
             M.rank_metrics(M.lorenz_curve(df, ["file_name"]), ["file_name"]).collect()}
    approx = {r.file_name: r for r in M.approx_rank_metrics(df, ["file_name"]).collect()}
    for name, r in approx.items():
        assert r.customers == exact[name].customers and r.positives == exact[name].positives
        assert abs(r.score - exact[name].score) <= 0.01 * abs(exact[name].score)


def test_log_loss_clips(spark):
    df = spark.createDataFrame([("f", 1, 0.0), ("f", 0, 0.5)],
                               "file_name string, target int, prediction double")
    r = M.log_loss(df, ["file_name"]).collect()[0]
    import math
    assert r.rows == 2
    assert r.log_loss == pytest.approx((-math.log(1e-15) - math.log(0.5)) / 2)
