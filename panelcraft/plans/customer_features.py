"""Per-customer feature queries over a statement feed.

Each function takes the raw statement DataFrame and its bound ``PanelSpec``
and returns a DataFrame; all of them share ``position_statements`` and the
long-form aggregates of ``panel_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.numeric import finite, safe_div
from panelcraft.operators import panel_stats as PS
from panelcraft.operators.positions import (DEFAULT_POLICY, PositionedPanel,
                                            SkewPolicy, position_statements)
from panelcraft.spec import PanelSpec

FEATURE = PS.FEATURE


# Statistics are held per customer and column while a task aggregates its values.
VALUES_PER_TASK = 1_000_000


def positioned(stmts: DataFrame, spec: PanelSpec, columns: list[str],
               policy: SkewPolicy = DEFAULT_POLICY) -> PositionedPanel:
    keep = [spec.order, spec.key, spec.date, *columns]
    return position_statements(stmts.select(*keep), spec, policy, VALUES_PER_TASK // max(len(columns), 1))


def _long(stmts, spec, columns, out_cols, policy) -> DataFrame:
    panel = positioned(stmts, spec, columns, policy)
    return panel.per_customer(
        lambda part: PS.per_feature(part, spec, columns)
        .select(spec.key, FEATURE, *out_cols))


def numeric_stats(stmts, spec, policy=DEFAULT_POLICY):
    """Mean, min, max and sample standard deviation of every numeric column."""
    return _long(stmts, spec, list(spec.numeric), ["mean", "min", "max", "std"], policy)


def family_sums(stmts, spec, policy=DEFAULT_POLICY):
    """Sum of each family column; 0 when the customer has no value."""
    return _long(stmts, spec, list(spec.family), ["sum"], policy)


def first_last_values(stmts, spec, policy=DEFAULT_POLICY):
    """First and last non-missing value of every numeric column."""
    return _long(stmts, spec, list(spec.numeric), ["first", "last"], policy)


def last_vs_first(stmts, spec, policy=DEFAULT_POLICY):
    """Last value minus and over first value of every numeric column."""
    return _long(stmts, spec, list(spec.numeric),
                 ["last_lag_sub", "last_lag_div"], policy)


def lag_differences(stmts, spec, policy=DEFAULT_POLICY):
    """Change of each family column over the last one and two statements."""
    return _long(stmts, spec, list(spec.family), ["diff1", "diff2"], policy)


def middle_statements(stmts, spec, policy=DEFAULT_POLICY):
    """Family values of the middle statement, for customers with 3+ dated statements."""
    return _long(stmts, spec, list(spec.family), ["mid"], policy)


def extreme_vs_latest(stmts, spec, policy=DEFAULT_POLICY):
    """History minimum and maximum against the latest value, by difference and ratio."""
    return _long(stmts, spec, list(spec.extreme_families),
                 ["min_lag_sub", "min_lag_div", "max_lag_sub", "max_lag_div"], policy)


def latest_vs_mean(stmts, spec, policy=DEFAULT_POLICY):
    """Latest value minus and over the customer's mean, for every numeric column."""
    return _long(stmts, spec, list(spec.numeric), ["minus_mean", "div_mean"], policy)


def min_max_spread(stmts, spec, policy=DEFAULT_POLICY):
    """Minimum over and minus maximum, for every numeric column."""
    return _long(stmts, spec, list(spec.numeric), ["min_div_max", "min_minus_max"], policy)


def latest_statements(stmts, spec, policy=DEFAULT_POLICY):
    """The whole latest statement of each customer, in long form."""
    columns = list(spec.value_columns)
    panel = positioned(stmts, spec, columns, policy)

    def per_part(part):
        values = PS.per_feature(part, spec, columns)
        latest = PS.customer_summary(part, spec).select(
            spec.key, F.col("last_statement_id").alias(spec.order),
            F.col("last_S_2").alias(spec.date))
        return values.join(latest, spec.key).select(
            spec.key, FEATURE, spec.order, spec.date, F.col("latest").alias("value"))
    return panel.per_customer(per_part)


def categorical_stats(stmts, spec, policy=DEFAULT_POLICY):
    """Count, distinct count, standard deviation and first code of each categorical."""
    columns = spec.in_schema_order(spec.categorical)
    panel = positioned(stmts, spec, columns, policy)

    def per_part(part):
        v = PS.per_feature(part, spec, columns)
        return v.groupBy(spec.key).agg(*[
            agg for c in columns for agg in (
                F.max(F.when(F.col(FEATURE) == c, F.col("count"))).alias(f"{c}_count"),
                F.max(F.when(F.col(FEATURE) == c, F.col("nunique"))).alias(f"{c}_nunique"),
                F.max(F.when(F.col(FEATURE) == c, F.col("std"))).alias(f"{c}_std"),
                F.max(F.when(F.col(FEATURE) == c, F.col("first"))).cast("int").alias(f"{c}_first"),
            )])
    return panel.per_customer(per_part)


def categorical_means(stmts, spec, policy=DEFAULT_POLICY):
    """Mean code of each averaged categorical column."""
    columns = spec.in_schema_order(spec.averaged_categorical)
    panel = positioned(stmts, spec, columns, policy)
    return panel.per_customer(lambda part: PS.pivot_feature(
        PS.per_feature(part, spec, columns), spec, "mean", columns, lambda c: f"{c}_mean"))


def _customer(stmts, spec, policy, cols) -> DataFrame:
    panel = positioned(stmts, spec, [], policy)
    return panel.per_customer(
        lambda part: PS.customer_summary(part, spec).select(spec.key, *cols))


def statement_counts(stmts, spec, policy=DEFAULT_POLICY):
    """Number of distinct statements and of statements with a valid date."""
    return _customer(stmts, spec, policy, ["statements", "S_2_Count"])


def sunday_counts(stmts, spec, policy=DEFAULT_POLICY):
    """Statements dated on a Sunday; null, not 0, when there is none."""
    return _customer(stmts, spec, policy, ["S_2_Sun_Count"])


def week_spread(stmts, spec, policy=DEFAULT_POLICY):
    """Sample standard deviation of the ISO week numbers of the statement dates."""
    return _customer(stmts, spec, policy, ["S_2_wk_std"])


def _latest_wide(part, spec, columns) -> DataFrame:
    return PS.pivot_feature(PS.per_feature(part, spec, columns), spec, "latest", columns)


def family_gaps(stmts, spec, policy=DEFAULT_POLICY):
    """Latest payment sum minus latest spend sum, and minus latest balance sum."""
    columns = list(spec.payment + spec.spend + spec.balance)
    panel = positioned(stmts, spec, columns, policy)

    def total(cols):
        return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))

    def per_part(part):
        w = _latest_wide(part, spec, columns)
        return w.select(
            spec.key,
            finite(total(spec.payment) - total(spec.spend)).alias("p_minus_s"),
            finite(total(spec.payment) - total(spec.balance)).alias("p_minus_b"))
    return panel.per_customer(per_part)


def after_pay_columns(spec: PanelSpec) -> list[tuple[str, str, str]]:
    return [(f"{b}_minus_{p}", b, p)
            for b in spec.after_pay_items for p in spec.after_pay_payments]


def after_pay_features(stmts, spec, policy=DEFAULT_POLICY):
    """Latest balance and spend items net of each latest payment column."""
    columns = sorted(set(spec.after_pay_items + spec.after_pay_payments))
    panel = positioned(stmts, spec, columns, policy)
    return panel.per_customer(lambda part: _latest_wide(part, spec, columns).select(
        spec.key, *[finite(F.col(b) - F.col(p)).alias(name)
                    for name, b, p in after_pay_columns(spec)]))


def payment_balance_ratio(stmts, spec, policy=DEFAULT_POLICY):
    """Latest P_2 over latest B_9; null when either is null or B_9 is 0."""
    columns = ["P_2", "B_9"]
    panel = positioned(stmts, spec, columns, policy)
    return panel.per_customer(lambda part: _latest_wide(part, spec, columns).select(
        spec.key, finite(safe_div(F.col("P_2"), F.col("B_9"))).alias("P2B9")))


HISTORY_COLUMNS = ("P_2", "B_9", "D_39")


def latest_vs_history(stmts, spec, labels: DataFrame, policy=DEFAULT_POLICY):
    """Latest payment, balance and delinquency against their history, with the label."""
    columns = list(HISTORY_COLUMNS)
    panel = positioned(stmts, spec, columns, policy)

    def per_part(part):
        v = PS.per_feature(part, spec, columns)
        return v.groupBy(spec.key).agg(*[
            F.max(F.when(F.col(FEATURE) == c, F.col(stat))).alias(name)
            for c in columns
            for stat, name in (("latest", c), ("mean", f"{c}_mean"),
                               ("minus_mean", f"{c}_minus_mean"),
                               ("diff1", f"{c}_diff1"))])
    wide = panel.per_customer(per_part)
    return wide.join(labels, spec.key, "left")
