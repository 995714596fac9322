"""Predictions turned into probabilities that agree with observed default rates.

The mapping is the non-decreasing function of the prediction closest to the
outcomes (isotonic regression), with straight lines between fitted values.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(prediction: str = "prediction"):
    """Whether a prediction is a number from 0 to 1."""
    return ~F.isnan(prediction) & F.col(prediction).between(0.0, 1.0)


def calibrated(observed: DataFrame, scored: DataFrame, prediction: str = "prediction", target: str = "target") -> DataFrame:
    """Add ``probability`` to ``scored``, fitted on the outcomes of ``observed``.

    Rows with equal predictions are averaged before the fit, so what it sorts
    grows with distinct predictions only.  Predictions beyond the fitted ones
    get the nearest value.  The probability is null for predictions that are
    missing or outside [0, 1], and everywhere if nothing can be fitted.
    """
    rates = (observed.where(usable(prediction)).groupBy(F.col(prediction).alias("given"))
             .agg(F.avg(F.col(target).cast("double")).alias("rate"), F.count("*").cast("double").alias("customers")))
    if rates.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="given", labelCol="rate", weightCol="customers",
                               predictionCol="fitted").fit(rates)
    given = F.when(usable(prediction), F.col(prediction)).otherwise(0.0)
    return (model.transform(scored.withColumn("given", given))
            .withColumn("probability", F.when(usable(prediction), F.col("fitted"))).drop("given", "fitted"))
