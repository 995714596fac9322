"""The submission from feeds, with both models' test predictions given."""

import pytest
from pyspark.sql import functions as F

from panelcraft import jobs


def test_blends_own_and_public_predictions(spark, sf0001, monkeypatch):
    for name, value in (("predict_test_categorical", 0.2), ("predict_test_numeric", 0.6)):
        monkeypatch.setattr(jobs, name, lambda spark, folder, rounds, value=value: jobs.submission_template(
            spark, folder).select("customer_ID", F.lit(value).alias("prediction")))
    public = {(r.file_name, r.customer_ID): r.prediction for r in jobs.prediction_files(spark, sf0001).collect()}
    rows = jobs.submission_from_feeds(spark, sf0001).collect()
    assert len(rows) == jobs.submission_template(spark, sf0001).count() > 0
    for r in rows:
        a, b = (public.get((name, r.customer_ID)) for name in ("public_a", "public_b"))
        if a is None or b is None:
            assert r.prediction is None
        else:
            assert r.prediction == pytest.approx(0.32175 * (0.2 + a) + 0.0065 * 0.6 + 0.35 * b)
