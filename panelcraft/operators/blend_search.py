"""Weights for blending two models, judged on their out-of-fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators import metrics as M
from panelcraft.operators.predictions import FILE, KEY, PRED

TIE = 1e-9  # scores this close to the highest count as equal to it


def paired_predictions(pred_files: DataFrame, labels: DataFrame,
                       first: str = "oof_a", second: str = "oof_b") -> DataFrame:
    """(customer, target, a, b) of labelled customers with a prediction in both files."""
    pick = lambda name: F.max(F.when(F.col(FILE) == name, F.col(PRED)))
    wide = (pred_files.where(F.col(FILE).isin(first, second))
            .groupBy(KEY).agg(pick(first).alias("a"), pick(second).alias("b")))
    return wide.where("a is not null and b is not null").join(labels.select(KEY, "target"), KEY)


def blend_scores(pairs: DataFrame) -> DataFrame:
    """The rank score of ``(1 - w) a + w b`` for w of 0 to 100 percent, the best one marked.

    Every weight ranks all customers again, so rows are narrow and all
    weights share one distributed ranking. Blends are rounded to 12 decimals,
    which keeps equal predictions equal under every weight.
    """
    w = F.col("percent_b") / F.lit(100.0)
    blended = F.round((F.lit(1.0) - w) * F.col("a") + w * F.col("b"), 12)
    percents = pairs.sparkSession.range(101).select(F.col("id").cast("int").alias("percent_b"))
    scored = (pairs.withColumn("percent_b", F.explode(F.sequence(F.lit(0), F.lit(100))))
              .select("percent_b", KEY, "target", blended.alias(PRED)))
    scores = M.rank_metrics(M.lorenz_curve(scored, ["percent_b"]), ["percent_b"])
    everyone = Window.partitionBy()  # 101 rows
    return (percents.join(scores, "percent_b", "left")
            .withColumn("_near", F.when(F.col("score") >= F.max("score").over(everyone) - TIE, F.col("percent_b")))
            .select("percent_b", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "score",
                    F.coalesce(F.col("percent_b") == F.min("_near").over(everyone), F.lit(False)).alias("best")))
