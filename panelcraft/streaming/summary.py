"""Per-customer statement summary kept current by upserts from the stream.

Each micro-batch appends its statements' narrow columns to a statement store.
The customers the batch touches are then summarised again from all of their
statements so far -- so the result is exact whatever order rows arrive in,
however they fall into batches and however often they are replayed -- and
upserted into the summary.  Both tables are partitioned by a hash of the
customer, and a batch reads and rewrites only the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.dates import statement_date
from panelcraft.functions.numeric import quantize
from panelcraft.operators.statements import prior_dates
from panelcraft.spec import PRESET, PanelSpec
from panelcraft.streaming.keyed_tables import KeyedTable, upsert

SUMMARY_SCHEMA = T.StructType([
    T.StructField("customer_ID", T.StringType()),
    T.StructField("statements", T.LongType()),
    T.StructField("dated_statements", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("last_statement_id", T.LongType()),
    T.StructField("latest_P_2", T.DoubleType()),
    T.StructField("late_statements", T.LongType()),
])


NARROW = ("statement_id", "customer_ID", "S_2", "P_2")


def customer_summary(rows: DataFrame, spec: PanelSpec = PRESET) -> DataFrame:
    """The summary of every customer in ``rows`` from those rows alone.

    Counts and extremes are partial-aggregating group-bys; late statements
    come from ``statements.prior_dates``, which splits hot keys.
    """
    rows = rows.where(F.col(spec.key).isNotNull()).dropDuplicates([spec.order])
    d = statement_date(F.col(spec.date))
    counts = rows.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("statements"),
        F.count(d).alias("dated_statements"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.max(spec.order).alias("last_statement_id"),
        F.max_by(quantize(F.col("P_2")), F.col(spec.order)).alias("latest_P_2"))
    late = (prior_dates(rows, spec).where(F.col("statement_date") < F.col("prior_max_date"))
            .groupBy(spec.key).agg(F.count(F.lit(1)).alias("late_statements")))
    return counts.join(late, spec.key, "left").fillna(0, ["late_statements"]).select(
        *SUMMARY_SCHEMA.fieldNames())


def _tables(spark: SparkSession, root: str, spec: PanelSpec) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(spark, f"{root}/statements", spec.key), KeyedTable(spark, f"{root}/summary", spec.key)


def summarize(spark: SparkSession, stream: DataFrame, root: str,
              spec: PanelSpec = PRESET) -> None:
    """Run the summary stream over everything available, then stop."""
    statements, summary = _tables(spark, root, spec)

    def write(batch: DataFrame, batch_id: int) -> None:
        if summary.holds(batch_id):
            return
        rows = batch.select(*NARROW).where(F.col(spec.key).isNotNull())
        statements.append(rows, batch_id)
        changed = rows.select(spec.key).distinct()
        parts = statements.parts_of(changed)
        history = statements.read(parts, batch_id).join(changed, spec.key, "left_semi")
        upsert(summary, customer_summary(history, spec), changed, parts, batch_id)

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_summary(spark: SparkSession, root: str, spec: PanelSpec = PRESET) -> DataFrame:
    _, summary = _tables(spark, root, spec)
    return summary.read() if summary.exists() else spark.createDataFrame([], SUMMARY_SCHEMA)
