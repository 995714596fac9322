"""Default labels: cleaning and coverage against the statement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame, key: str = "customer_ID",
                 target: str = "target") -> DataFrame:
    """One 0/1 target per customer; other targets dropped, repeats counted once.

    Repeated rows are copies, so ``dropDuplicates`` on the key keeps the
    label; its map-side partial aggregate collapses copies before the
    exchange.
    """
    return (labels.where(F.col(key).isNotNull() & F.col(target).isin(0, 1))
            .select(key, F.col(target).cast("tinyint").alias(target))
            .dropDuplicates([key]))


def label_coverage(statement_keys: DataFrame, labels: DataFrame,
                   key: str = "customer_ID") -> DataFrame:
    """Customers with statements but no label, or a label but no statements."""
    have_rows = statement_keys.where(F.col(key).isNotNull()).select(key).distinct() \
        .withColumn("has_statements", F.lit(True))
    have_label = labels.select(key).distinct().withColumn("has_label", F.lit(True))
    both = have_rows.join(have_label, key, "full_outer")
    return (both.select(key,
                        F.coalesce("has_statements", F.lit(False)).alias("has_statements"),
                        F.coalesce("has_label", F.lit(False)).alias("has_label"))
            .where(F.col("has_statements") != F.col("has_label")))
