"""Redundant feature pairs against NumPy's correlation matrix."""

import numpy as np
import pytest

from panelcraft.plans.redundancy import redundant_features


def test_pairs_match_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    columns = np.stack([base, -base + rng.normal(size=400) * 0.05, 1e4 + base * 3, np.full(400, 0.1),
                        base * 1e-14, rng.normal(size=400)], 1).astype(np.float32)
    names = ["b", "a", "Upper", "flat", "tiny", "other"]
    df = spark.createDataFrame(columns.tolist(), ", ".join(f"`{n}` float" for n in names)).repartition(4)
    got = {(r.feature_1, r.feature_2): r.correlation for r in redundant_features(df, names).collect()}
    varying = [i for i, n in enumerate(names) if n != "flat"]
    exact = np.corrcoef(columns[:, varying].astype(np.float64), rowvar=False)
    want = {}
    for i, p in enumerate(varying):
        for j, q in enumerate(varying):
            if names[p] < names[q] and abs(exact[i, j]) >= 0.95:
                want[names[p], names[q]] = exact[i, j]
    assert len(want) == 6
    assert got == pytest.approx(want, abs=1e-9)


def test_too_few_rows(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "a float, b float")
    assert redundant_features(one, ["a", "b"]).collect() == []
    assert redundant_features(one.limit(0), ["a", "b"]).collect() == []
