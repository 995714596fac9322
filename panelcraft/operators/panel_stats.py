"""Per-customer statistics of a positioned statement panel.

Wide feeds have about a hundred value columns, and one aggregate expression
per output column makes plans slow to build and compile.  So values are
turned long first: one row per (statement, column) with the quantized value
``x``, then a single ``groupBy(key, feature)`` with a small fixed set of
aggregates computes every per-column statistic at once.  On the normal part
of the panel that grouping reuses the key partitioning of the positioning
window, so it adds no shuffle; on the hot part Spark's map-side partial
aggregation shrinks each hot key to one row per task before the exchange.

Positional statistics (latest, previous, middle, first non-missing) are
conditional aggregates on ``rn`` and ``n``, so no per-key sort is needed
beyond the positioning window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.dates import iso_week, statement_date, weekday
from panelcraft.functions.numeric import finite, quantize, safe_div
from panelcraft.operators.positions import N, RN
from panelcraft.spec import PanelSpec

FEATURE = "feature"
SLOT = "slot"
X = "x"


def long_values(part: DataFrame, spec: PanelSpec, columns: list[str]) -> DataFrame:
    """One row per statement and value column: quantized numeric or raw code.

    Columns: key, rn, n, dated (the statement has a valid date), slot (the
    column's place in ``columns``), feature (its name), x.  The date is parsed
    and the values are gathered before the generator, once per statement:
    what stands beside a generator is worked out for each of its rows.
    """
    cats = [i for i, c in enumerate(columns) if c in spec.categorical]
    ids = [spec.key, RN, N, "dated"]
    gathered = part.select(
        spec.key, RN, N,
        statement_date(F.col(spec.date)).isNotNull().alias("dated"),
        F.expr(f"array({', '.join(f'CAST(`{c}` AS FLOAT)' for c in columns)})").alias("_values"))
    long = gathered.select(*ids, F.posexplode("_values").alias(SLOT, "raw"))
    is_cat = F.col(SLOT).isin(cats) if cats else F.lit(False)
    x = F.when(is_cat, F.col("raw").cast("double")).otherwise(quantize(F.col("raw")))
    return long.select(*ids, SLOT, name_at(columns, F.col(SLOT)).alias(FEATURE), x.alias(X), is_cat.alias("is_cat"))


def name_at(names: list[str], slot: Column) -> Column:
    """The name at a place in ``names``, counted from 0."""
    quoted = ", ".join(f"'{name}'" for name in names)
    return F.expr(f"array({quoted})")[slot]


def _at(pos: Column) -> Column:
    return F.max(F.when(F.col(RN) == pos, F.col(X)))


def feature_summary(part: DataFrame, spec: PanelSpec, columns: list[str]) -> DataFrame:
    """Raw per-(customer, column) aggregates; see ``feature_values``."""
    x, rn, n = F.col(X), F.col(RN), F.col(N)
    present_rn = F.when(x.isNotNull(), rn)
    middle = F.floor((n + F.lit(1)) / F.lit(2)) + F.lit(1)
    summary = long_values(part, spec, columns).groupBy(spec.key, SLOT).agg(
        F.max(n).alias(N),
        F.count(F.when(F.col("dated"), F.lit(1))).alias("S_2_Count"),
        _at(n).alias("latest_raw"),
        _at(n - F.lit(1)).alias("prev1"),
        _at(n - F.lit(2)).alias("prev2"),
        _at(middle).alias("mid_raw"),
        F.avg(x).alias("mean_raw"),
        F.min(x).alias("min_raw"),
        F.max(x).alias("max_raw"),
        F.stddev_samp(x).alias("std_raw"),
        F.sum(x).alias("sum_raw"),
        F.count(x).alias("count"),
        F.min_by(x, present_rn).alias("first_raw"),
        F.max_by(x, present_rn).alias("last_raw"),
        F.count_distinct(F.when(F.col("is_cat"), x)).alias("nunique"),
    )
    return summary.withColumn(FEATURE, name_at(columns, F.col(SLOT)))


def feature_values(summary: DataFrame) -> DataFrame:
    """Cleaned per-(customer, column) features from ``feature_summary``.

    Non-finite results are null.  ``latest`` keeps a null latest value even
    when earlier statements have one; an infinite latest value is null.
    """
    c = F.col
    latest = finite(c("latest_raw"))
    mean, lo, hi = finite(c("mean_raw")), finite(c("min_raw")), finite(c("max_raw"))
    first, last = finite(c("first_raw")), finite(c("last_raw"))
    return summary.select(
        "*",
        latest.alias("latest"),
        mean.alias("mean"), lo.alias("min"), hi.alias("max"),
        finite(c("std_raw")).alias("std"),
        finite(F.coalesce(c("sum_raw"), F.lit(0.0))).alias("sum"),
        first.alias("first"), last.alias("last"),
        finite(last - first).alias("last_lag_sub"),
        finite(safe_div(last, first)).alias("last_lag_div"),
        finite(c("latest_raw") - c("prev1")).alias("diff1"),
        finite(c("latest_raw") - c("prev2")).alias("diff2"),
        F.when(c("S_2_Count") > 2, finite(c("mid_raw"))).alias("mid"),
        finite(lo - latest).alias("min_lag_sub"),
        finite(safe_div(lo, latest)).alias("min_lag_div"),
        finite(hi - latest).alias("max_lag_sub"),
        finite(safe_div(hi, latest)).alias("max_lag_div"),
        finite(latest - mean).alias("minus_mean"),
        finite(safe_div(latest, mean)).alias("div_mean"),
        finite(safe_div(lo, hi)).alias("min_div_max"),
        finite(lo - hi).alias("min_minus_max"),
    )


def per_feature(part: DataFrame, spec: PanelSpec, columns: list[str]) -> DataFrame:
    return feature_values(feature_summary(part, spec, columns))


def customer_summary(part: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per customer: counts, calendar spread and latest statement."""
    d = statement_date(F.col(spec.date))
    sundays = F.count(F.when(weekday(d) == 6, F.lit(1)))
    return part.groupBy(spec.key).agg(
        F.max(N).cast("long").alias("statements"),
        F.count(d).alias("S_2_Count"),
        F.when(sundays > 0, sundays).alias("S_2_Sun_Count"),
        F.stddev_samp(iso_week(d)).alias("S_2_wk_std"),
        F.min(spec.order).alias("first_statement_id"),
        F.max(spec.order).alias("last_statement_id"),
        F.max_by(F.col(spec.date), F.col(spec.order)).alias("last_S_2"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def pivot_feature(values: DataFrame, spec: PanelSpec, stat: str,
                  columns: list[str], name=lambda c: c) -> DataFrame:
    """Per customer, one column per feature holding ``stat``.

    A conditional maximum per column; each (customer, feature) has one row,
    so the maximum is that row's value.  Grouping by the key reuses the key
    partitioning of ``values``.
    """
    return values.groupBy(spec.key).agg(*[
        F.max(F.when(F.col(FEATURE) == c, F.col(stat))).alias(name(c))
        for c in columns])
