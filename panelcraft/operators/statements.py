"""Statement-level checks and views: validation, quantized values, calendar,
late arrivals, customer codes and column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.dates import iso_week, statement_date, weekday
from panelcraft.functions.numeric import HALF_OVERFLOW, quantize
from panelcraft.operators.positions import (BUCKET, DEFAULT_POLICY, N, RN,
                                            SkewPolicy, position_statements)
from panelcraft.operators.ranking import rank_and_running_sums
from panelcraft.spec import PanelSpec


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.FloatType, T.DoubleType))]


def row_checks(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each raw row with its own problems: null key, bad date, NaN and huge cells."""
    floats = float_columns(stmts)
    nan_cells = sum((F.isnan(F.col(c)).cast("int") for c in floats), F.lit(0))
    big_cells = sum((F.coalesce((F.abs(F.col(c)) >= HALF_OVERFLOW) & ~F.isnan(F.col(c)),
                                F.lit(False)).cast("int") for c in floats), F.lit(0))
    return stmts.select(
        "*",
        F.col(spec.key).isNull().alias("null_customer"),
        statement_date(F.col(spec.date)).isNull().alias("bad_date"),
        nan_cells.cast("int").alias("nan_cells"),
        big_cells.cast("int").alias("big_cells"))


def row_has_problem() -> F.Column:
    return (F.col("null_customer") | F.col("bad_date")
            | (F.col("nan_cells") > 0) | (F.col("big_cells") > 0))


def repeated_ids(stmts: DataFrame, spec: PanelSpec, earlier: DataFrame | None = None) -> DataFrame:
    """(id, delivered_before) of statements that came more than once.

    ``earlier`` holds the ids of statements that came before ``stmts``, once each.
    """
    ids = stmts.groupBy(spec.order).agg(F.count(F.lit(1)).alias("_copies"))
    before = F.lit(False)
    if earlier is not None:
        ids = ids.join(earlier.select(spec.order, F.lit(True).alias("_before")), spec.order, "left")
        before = F.coalesce("_before", F.lit(False))
    return ids.where((F.col("_copies") > 1) | before).select(spec.order, before.alias("delivered_before"))


def if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if it has at most ``rows``."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def failing_rows(stmts: DataFrame, spec: PanelSpec, repeated: DataFrame) -> DataFrame:
    """Raw rows that fail a check, with the checks, and all copies of ``repeated`` statements."""
    marks = if_small(repeated.select(F.col(spec.order).alias("_id"), F.lit(True).alias("_again")))
    marked = row_checks(stmts, spec).join(marks, F.col(spec.order).eqNullSafe(F.col("_id")), "left")
    return (marked.withColumn("replayed", F.coalesce("_again", F.lit(False)))
            .where(row_has_problem() | F.col("replayed")).drop("_id", "_again"))


def validation_report(failing: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per statement id with a problem, from the rows of ``failing_rows``.

    Copies are counted by a grouped aggregate whose map-side partial step
    collapses even a very frequently replayed id before the exchange.
    """
    return failing.groupBy(spec.order).agg(
        F.first(spec.key).alias(spec.key), F.first(spec.date).alias(spec.date),
        F.count(F.lit(1)).cast("int").alias("copies"),
        *[F.max(c).alias(c) for c in ("null_customer", "bad_date", "nan_cells", "big_cells")])


def distinct_statements(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Statements with a key, one row per statement id."""
    return stmts.where(F.col(spec.key).isNotNull()).dropDuplicates([spec.order])


def quantize_statements(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every numeric value of every statement on the quantized grid, long form."""
    cols = list(spec.numeric)
    base = distinct_statements(stmts.select(spec.order, spec.key, *cols), spec)
    long = base.unpivot([spec.order, spec.key], cols, "feature", "raw")
    return long.select(spec.order, spec.key, "feature", quantize(F.col("raw")).alias("value"))


def statement_calendar(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each statement's valid date, weekday (Monday 0) and ISO week."""
    base = distinct_statements(stmts.select(spec.order, spec.key, spec.date), spec)
    d = statement_date(F.col(spec.date))
    return base.select(spec.order, spec.key, d.alias("statement_date"),
                       weekday(d).cast("int").alias("weekday"),
                       iso_week(d).cast("int").alias("iso_week"))


def prior_dates(stmts: DataFrame, spec: PanelSpec,
                policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each statement's valid date and the latest valid date of earlier statements.

    A running maximum over arrival order.  Inside a normal key it is one
    window; a hot key is split into statement-id buckets, each bucket's
    maximum date is prefixed over earlier buckets (a table of at most
    ``max_hot_keys * max_buckets`` rows, broadcast) and combined with the
    running maximum inside the bucket.
    """
    panel = position_statements(stmts.select(spec.order, spec.key, spec.date), spec, policy)

    def dated(part):
        return part.select(spec.order, spec.key, BUCKET,
                           statement_date(F.col(spec.date)).alias("statement_date"))

    def within(part):
        w = (Window.partitionBy(spec.key, BUCKET).orderBy(spec.order)
             .rowsBetween(Window.unboundedPreceding, -1))
        return part.withColumn("_prior_in_bucket", F.max("statement_date").over(w))

    normal = within(dated(panel.normal)).withColumnRenamed("_prior_in_bucket", "prior_max_date")
    parts = [normal]
    if panel.hot is not None:
        hot = dated(panel.hot)
        per_bucket = hot.groupBy(spec.key, BUCKET).agg(F.max("statement_date").alias("_m"))
        earlier = (Window.partitionBy(spec.key).orderBy(BUCKET)
                   .rowsBetween(Window.unboundedPreceding, -1))
        prefix = per_bucket.select(spec.key, BUCKET, F.max("_m").over(earlier).alias("_before"))
        hot = within(hot).join(F.broadcast(prefix), [spec.key, BUCKET]).withColumn(
            "prior_max_date", F.greatest("_prior_in_bucket", "_before"))
        parts.append(hot)
    out = parts[0].select(spec.order, spec.key, "statement_date", "prior_max_date")
    for p in parts[1:]:
        out = out.unionByName(p.select(spec.order, spec.key, "statement_date", "prior_max_date"))
    return out


def late_statements(stmts: DataFrame, spec: PanelSpec,
                    policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Statements dated strictly before the latest date of earlier statements."""
    return prior_dates(stmts, spec, policy).where(
        F.col("statement_date") < F.col("prior_max_date"))


def customer_codes(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Dense 0-based code per customer in order of their first statement id."""
    firsts = (stmts.where(F.col(spec.key).isNotNull())
              .groupBy(spec.key).agg(F.min(spec.order).alias("_first")))
    ranked = rank_and_running_sums(firsts, [], ["_first", spec.key],
                                   rank_col="_rank")
    return ranked.select(spec.key, (F.col("_rank") - 1).cast("long").alias("cid"))


def feature_roles(spark: SparkSession, schema: T.StructType, spec: PanelSpec) -> DataFrame:
    """Every statement column with its role and whether it feeds a model."""
    family = {"payment", "spend", "balance", "delinquency"}
    rows = []
    for name in schema.fieldNames():
        role = spec.role(name)
        rows.append((name, role, role in family, name in spec.averaged_categorical,
                     role in family or role in ("categorical", "numeric")))
    out = T.StructType([T.StructField("column_name", T.StringType()),
                        T.StructField("role", T.StringType()),
                        T.StructField("family", T.BooleanType()),
                        T.StructField("averaged", T.BooleanType()),
                        T.StructField("model_input", T.BooleanType())])
    return spark.createDataFrame(rows, out)


def positions_of(stmts: DataFrame, spec: PanelSpec,
                 policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    panel = position_statements(stmts.select(spec.order, spec.key), spec, policy)
    return panel.rows().select(spec.order, spec.key, RN, N)
