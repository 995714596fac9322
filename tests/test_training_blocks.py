"""Boosting in stored blocks: stops at any point, and early stopping."""

import random
import tempfile

import pytest

from panelcraft.plans import training as TR
from panelcraft.sources import sinks

SETTINGS = TR.BoostingSettings(max_iter=4, step_size=0.1, max_depth=2, subsampling_rate=1.0, feature_subset="all",
                               min_instances_per_node=5, categorical=False, early_stopping_patience=50,
                               trees_per_fit=2, block_rounds=2)


@pytest.fixture(scope="module")
def inputs(spark):
    rnd = random.Random(3)  # made-up rows: the label follows x
    rows = [(f"c{i:03d}", int(x + rnd.gauss(0, 0.2) > 0.6), float(x), i % 2)
            for i, x in enumerate(rnd.random() for _ in range(120))]
    rows = spark.createDataFrame(rows, "customer_ID string, target tinyint, x float, fold int")
    return rows.drop("fold"), rows.select("customer_ID", "fold")


def fit(inputs, settings, folder):
    return TR.cross_validate(*inputs, ["x"], [], settings, "model_t", folder, n_folds=2)


def predictions(cv):
    return {r.customer_ID: r.prediction for r in cv.oof.collect()}


def test_a_run_stopped_before_any_commit_goes_on_from_there(inputs, monkeypatch):
    whole = predictions(fit(inputs, SETTINGS, tempfile.mkdtemp(prefix="run-")))
    folder, commit, fit_block, blocks = tempfile.mkdtemp(prefix="run-"), sinks.write_text_file, TR._fit_block, []

    def stop_once(spark, path, text):
        if path not in stopped:  # each block and each fold fails on its first commit
            stopped.add(path)
            raise ConnectionError(path)
        commit(spark, path, text)

    def counted(*args):
        blocks.append(args)
        return fit_block(*args)

    stopped = set()
    monkeypatch.setattr(sinks, "write_text_file", stop_once)
    monkeypatch.setattr(TR, "_fit_block", counted)
    for _ in range(3):  # two blocks and the fold itself
        with pytest.raises(ConnectionError):
            fit(inputs, SETTINGS, folder)
    cv = fit(inputs, SETTINGS, folder)
    assert len(stopped) == 6 and len(blocks) == 8  # each block was fitted twice, never more
    assert predictions(cv) == pytest.approx(whole, abs=1e-9)
    assert cv.log.count() == 2 * 4 * 2 * 2  # folds, rounds, datasets, metrics


def test_a_stalled_fit_ends_early(inputs):
    matrix, folds = inputs
    same = matrix.selectExpr("customer_ID", "target", "float(1) as x")  # nothing to learn: no round beats the first
    settings = TR.replace(SETTINGS, max_iter=1000, early_stopping_patience=3)
    cv = fit((same, folds), settings, tempfile.mkdtemp(prefix="run-"))
    assert [m["best_rounds"] for m in cv.meta] == [1, 1]
    assert [len(TR.gbt_of(m).treeWeights) for m in cv.models] == [4, 4]


def test_partitions_of_a_fit_follow_cores_until_tasks_are_full():
    assert TR.fit_partitions(0, 12, 5) == TR.fit_partitions(900, 12, 5) == 1
    assert TR.fit_partitions(90_000, 12, 5) == TR.fit_partitions(300_000, 12, 5) == 3
    assert TR.fit_partitions(1_000_000, 12, 5) == 10
