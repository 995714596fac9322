"""Ranking metrics of default predictions: Lorenz curve, capture, Gini, score.

Rows are ranked by prediction, highest first, ties by customer key.  A
negative (label 0) weighs ``NEGATIVE_WEIGHT`` and a positive 1; ``W`` is the
total weight and ``Pos`` the number of positives.  All metrics are computed
per group (a prediction file, a fold, a boosting round) from one distributed
ranking (``ranking.rank_and_running_sums``) and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.ranking import rank_and_running_sums, stored_rows

# Weight of a non-default row in the competition metric.
NEGATIVE_WEIGHT = 20
# The capture rate looks at the top 4% of total weight: W div 25.
TOP_SHARE_DIVISOR = 25
TOP_SHARE = 0.04
LOG_LOSS_EPS = 1e-15


def lorenz_curve(scored: DataFrame, group_cols: list[str], key: str = "customer_ID",
                 target: str = "target", prediction: str = "prediction",
                 buckets: int | None = None) -> DataFrame:
    """Per scored row: rank, weight, running weight and positives, and their shares.

    ``scored`` holds one row per (group, key) with a 0/1 target.
    """
    weighted = stored_rows(scored.select(
        *group_cols, key, F.col(target).cast("tinyint").alias("target"),
        F.col(prediction).cast("double").alias("prediction"),
        (-F.col(prediction).cast("double")).alias("_neg_p"),
        F.when(F.col(target) == 0, F.lit(NEGATIVE_WEIGHT)).otherwise(F.lit(1))
        .cast("int").alias("weight"),
        F.col(target).cast("long").alias("_pos")))
    ranked = rank_and_running_sums(
        weighted, group_cols, ["_neg_p", key],
        {"cum_weight": "weight", "cum_positives": "_pos"}, buckets=buckets, is_stored=True)
    totals = weighted.groupBy(*group_cols).agg(
        F.sum("weight").cast("long").alias("W"), F.sum("_pos").alias("Pos"),
        F.count(F.lit(1)).alias("rows"))
    return ranked.join(F.broadcast(totals), group_cols).select(
        *group_cols, key, "rank", "target", "weight", "prediction",
        F.col("cum_weight").cast("long").alias("cum_weight"),
        F.col("cum_positives").cast("long").alias("cum_positives"),
        (F.col("cum_weight") / F.col("W")).alias("weight_share"),
        F.when(F.col("Pos") > 0, F.col("cum_positives") / F.col("Pos")).alias("positive_share"),
        "W", "Pos", "rows")


def _perfect_gini(W, Pos, Neg):
    """Weighted Gini sum of the ranking by label: positives first, then negatives.

    Positives i = 1..Pos have cum_pos = cum_w = i; negatives j = 1..Neg have
    cum_pos = Pos and cum_w = Pos + 20 j.  Summing both closed forms avoids a
    second sort.
    """
    w = F.lit(float(NEGATIVE_WEIGHT))
    pos_part = (Pos + 1) / 2.0 - Pos * (Pos + 1) / (2.0 * W)
    neg_part = w * Neg - w * (Pos * Neg + w * Neg * (Neg + 1) / 2.0) / W
    return pos_part + neg_part


def rank_metrics(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: customers, positives, top capture, normalised Gini, score.

    Capture counts positives with ``cum_w <= W div 25`` (the crossing row is
    out; an empty cut gives 0).  The Gini is normalised by the Gini of a
    perfect ranking; both are null when there are no positives, and the
    Gini also when every row is positive.
    """
    c = F.col
    agg = curve.groupBy(*group_cols).agg(
        F.first("rows").alias("customers"), F.first("Pos").alias("positives"),
        F.first("W").alias("W"),
        F.sum(F.when(c("cum_weight") <= F.floor(c("W") / TOP_SHARE_DIVISOR), c("target"))
              .otherwise(0)).alias("_top"),
        F.sum(c("weight") * (F.try_divide(c("cum_positives"), c("Pos"))
                             - F.try_divide(c("cum_weight"), c("W"))))
        .alias("_g"))
    neg = c("customers") - c("positives")
    g_max = _perfect_gini(c("W").cast("double"), c("positives").cast("double"),
                          neg.cast("double"))
    top = F.when(c("positives") > 0, c("_top") / c("positives"))
    gini = F.when((c("positives") > 0) & (neg > 0), c("_g") / g_max)
    return agg.select(*group_cols, c("customers").cast("long").alias("customers"),
                      c("positives").cast("long").alias("positives"),
                      top.alias("top_capture"), gini.alias("gini"),
                      ((gini + top) / 2).alias("score"))


def rank_score_fast(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """The score with a share cut (``cum_w / W <= 0.04``) and closed-form maximum.

    ``G_max = 10 Neg (W - 19) / W``; equal to ``rank_metrics`` in exact
    arithmetic.  Null when either class is missing.
    """
    c = F.col
    agg = curve.groupBy(*group_cols).agg(
        F.first("rows").alias("rows"), F.first("Pos").alias("Pos"), F.first("W").alias("W"),
        F.sum(F.when(F.try_divide(c("cum_weight"), c("W")) <= TOP_SHARE, c("target"))
              .otherwise(0))
        .alias("_top"),
        F.sum(c("weight") * (F.try_divide(c("cum_positives"), c("Pos"))
                             - F.try_divide(c("cum_weight"), c("W"))))
        .alias("_g"))
    neg = (c("rows") - c("Pos")).cast("double")
    g_max = 10.0 * neg * (c("W") - 19.0) / c("W")
    ok = (c("Pos") > 0) & (neg > 0)
    return agg.select(*group_cols, F.when(ok, (c("_g") / g_max + c("_top") / c("Pos")) / 2)
                      .alias("score"))


def log_loss(scored: DataFrame, group_cols: list[str], target: str = "target",
             prediction: str = "prediction") -> DataFrame:
    """Mean binary cross-entropy with predictions clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(prediction).cast("double"), F.lit(LOG_LOSS_EPS)),
                F.lit(1.0 - LOG_LOSS_EPS))
    y = F.col(target).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"),
                                           F.avg(loss).alias("log_loss"))


def auc(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> float:
    """Area under the ROC curve (ties count half), from per-score class counts."""
    counts = scored.groupBy(prediction).agg(
        F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).alias("q"))
    ranked = rank_and_running_sums(counts, [], [prediction], {"neg_upto": "q"})
    row = ranked.agg(F.sum(F.col("p") * (F.col("neg_upto") - F.col("q") / 2.0)).alias("num"),
                     F.sum("p").alias("P"), F.sum("q").alias("Q")).collect()[0]
    if not row["P"] or not row["Q"]:
        return float("nan")
    return float(row["num"]) / (float(row["P"]) * float(row["Q"]))


def approx_rank_metrics(scored: DataFrame, group_cols: list[str], bins: int = 1 << 20,
                        min_rows: int = 1000, target: str = "target",
                        prediction: str = "prediction") -> DataFrame:
    """The rank score from prediction bins instead of a total ranking of rows.

    Predictions in [0, 1] fall into ``bins`` equal-width bins; only the
    per-(group, bin) class counts are ranked, a table bounded by the bin
    count whatever the data size.  Inside a bin the rows' order is unknown,
    so each bin contributes the Gini terms expected under a random order of
    its positives and negatives, and the 4% cut takes the crossing bin's
    positives pro rata.  Exact when no two rows share a bin.  Groups with
    fewer than ``min_rows`` rows or a single class are left out.
    """
    c = F.col
    b = F.least(F.greatest(F.floor(c(prediction).cast("double") * bins), F.lit(0)),
                F.lit(bins - 1)).cast("long")
    counts = scored.groupBy(*group_cols, b.alias("_bin")).agg(
        F.sum(F.when(c(target) == 1, 1).otherwise(0)).cast("double").alias("a"),
        F.sum(F.when(c(target) == 0, 1).otherwise(0)).cast("double").alias("b"))
    w = F.lit(float(NEGATIVE_WEIGHT))
    counts = counts.withColumn("wbin", c("a") + w * c("b"))
    before = (Window.partitionBy(*group_cols).orderBy(F.desc("_bin"))
              .rowsBetween(Window.unboundedPreceding, -1))
    binned = counts.select(
        "*",
        F.coalesce(F.sum("a").over(before), F.lit(0.0)).alias("CP"),
        F.coalesce(F.sum("wbin").over(before), F.lit(0.0)).alias("CW"))
    totals = counts.groupBy(*group_cols).agg(
        F.sum("a").alias("Pos"), F.sum("b").alias("Neg"), F.sum("wbin").alias("W"))
    j = binned.join(F.broadcast(totals), group_cols)
    a, bb, CP, CW = c("a"), c("b"), c("CP"), c("CW")
    pos_cp = a * CP + a * (a + 1) / 2
    pos_cw = a * (CW + 1 + (a - 1) / 2 + w / 2 * bb)
    neg_cp = bb * (CP + a / 2)
    neg_cw = bb * (CW + w + w / 2 * (bb - 1) + a / 2)
    term = (F.try_divide(pos_cp + w * neg_cp, c("Pos"))
            - F.try_divide(pos_cw + w * neg_cw, c("W")))
    cut = F.floor(c("W") / TOP_SHARE_DIVISOR)
    caught = (F.when(CW + c("wbin") <= cut, a)
              .when(CW < cut, F.try_divide(a * (cut - CW), c("wbin"))).otherwise(F.lit(0.0)))
    agg = j.groupBy(*group_cols).agg(
        F.first("Pos").alias("Pos"), F.first("Neg").alias("Neg"), F.first("W").alias("W"),
        F.sum(term).alias("_g"), F.sum(caught).alias("_top"))
    g_max = _perfect_gini(c("W"), c("Pos"), c("Neg"))
    score = (c("_g") / g_max + c("_top") / c("Pos")) / 2
    return agg.where((c("Pos") + c("Neg") >= min_rows) & (c("Pos") > 0) & (c("Neg") > 0)) \
        .select(*group_cols, (c("Pos") + c("Neg")).cast("long").alias("customers"),
                c("Pos").cast("long").alias("positives"), score.alias("score"))
