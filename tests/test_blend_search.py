"""The blend weight search against scores of each blend on its own."""

import random

import pytest

from panelcraft.operators import blend_search as B
from panelcraft.operators import metrics as M

PAIRS = "customer_ID string, target int, a double, b double"


def test_scores_and_best_weight(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        y = int(rnd.random() < 0.3)
        rows.append((f"c{i:03d}", y, round(rnd.random() * 0.7 + 0.3 * y, 2), round(rnd.random() * 0.8 + 0.2 * y, 2)))
    got = {r.percent_b: r for r in B.blend_scores(spark.createDataFrame(rows, PAIRS)).collect()}
    assert sorted(got) == list(range(101))
    for percent in (0, 37, 100):
        w = percent / 100
        alone = spark.createDataFrame([("f", k, y, round((1 - w) * a + w * b, 12)) for k, y, a, b in rows],
                                      "file string, customer_ID string, target int, prediction double")
        want = M.rank_metrics(M.lorenz_curve(alone, ["file"]), ["file"]).first()
        assert got[percent].score == pytest.approx(want.score, abs=1e-12)
        assert got[percent].customers == 300
    top = max(r.score for r in got.values())
    assert [p for p, r in got.items() if r.best] == [min(p for p, r in got.items() if r.score >= top - 1e-9)]


def test_one_class_or_no_rows_has_no_best(spark):
    for rows in ([], [("x", 1, 0.2, 0.3), ("y", 1, 0.4, 0.1)]):
        got = B.blend_scores(spark.createDataFrame(rows, PAIRS)).collect()
        assert len(got) == 101
        assert all(r.customers == len(rows) and r.score is None and r.best is False for r in got)


def test_pairs_need_both_files_and_a_label(spark):
    files = spark.createDataFrame(
        [("oof_a", "x", 0.1), ("oof_a", "x", 0.1), ("oof_b", "x", 0.2), ("oof_a", "y", 0.3),
         ("oof_a", "z", 0.4), ("oof_b", "z", 0.5), ("test_a", "x", 0.9)],
        "file_name string, customer_ID string, prediction double")
    labels = spark.createDataFrame([("x", 1), ("y", 0)], "customer_ID string, target int")
    assert [tuple(r) for r in B.paired_predictions(files, labels).collect()] == [("x", 0.1, 0.2, 1)]
