"""Incremental maintenance of the training feature table from the stream.

Statements and features are stored in tables partitioned by a hash of the
customer (``streaming.keyed_tables``).  After each micro-batch, the customers
with new statements are recomputed from all of their statements so far and
merged into the feature table: their old rows are replaced, new customers
inserted, everyone else kept as is.  Only the partitions of these customers
are read and rewritten.  Replays need no state in the stream, as a customer's
features count each statement once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.statements import customer_codes
from panelcraft.plans.features import build_features
from panelcraft.spec import PRESET, PanelSpec
from panelcraft.streaming.keyed_tables import KeyedTable, upsert


def _tables(spark: SparkSession, root: str, spec: PanelSpec) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(spark, f"{root}/statements", spec.key), KeyedTable(spark, f"{root}/features", spec.key)


def maintain(spark: SparkSession, stream: DataFrame, labels: DataFrame, root: str,
             spec: PanelSpec = PRESET) -> None:
    """Run the incremental feature stream over everything available, then stop."""
    statements, features = _tables(spark, root, spec)

    def write(batch: DataFrame, batch_id: int) -> None:
        if features.holds(batch_id):
            return
        rows = batch.where(F.col(spec.key).isNotNull())
        statements.append(rows, batch_id)
        changed = rows.select(spec.key).distinct()
        parts = statements.parts_of(changed)
        history = statements.read(parts, batch_id).join(changed, spec.key, "left_semi")
        recomputed = build_features(history, spec.bind(history.schema), labels)
        upsert(features, recomputed, changed, parts, batch_id)

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_features(spark: SparkSession, root: str, spec: PanelSpec = PRESET) -> DataFrame:
    """The newest committed table, with customer codes over all statements so far.

    A code is a rank among all customers, which any new statement may shift,
    so codes are computed when the table is read.
    """
    statements, features = _tables(spark, root, spec)
    if not features.exists():
        raise FileNotFoundError(f"no feature table committed under {root}")
    stored, statements = features.read(), statements.read()
    codes = customer_codes(statements.select(spec.order, spec.key), spec)
    kind = stored.schema["cid"].dataType
    return (stored.drop("cid").join(codes.withColumn("cid", F.col("cid").cast(kind)), spec.key)
            .select(stored.columns))
