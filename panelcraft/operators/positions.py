"""Statement positions: replays collapsed, statements numbered per customer.

Every per-customer feature needs each statement's 1-based position ``rn``
within its customer (by arrival order) and the customer's statement count
``n``.  A plain ``Window.partitionBy(key)`` would do, except that one pooled
account can hold a large share of all rows, and a window sends a whole key to
one task.  So the panel is split:

* **normal keys** take one hash exchange on the key; replays are collapsed
  and rows numbered inside the same sorted window, and every later
  per-customer aggregate reuses that partitioning without another shuffle;
* **hot keys** (found by a bounded top-k row count) are deduplicated with a
  map-side partial aggregate on the statement id, then numbered by splitting
  each hot key into contiguous statement-id ranges ("buckets") at quantiles
  of its ids, so they are even however the ids are spread: rows are numbered
  inside their bucket, and bucket offsets (about one per ``rows_per_bucket``
  rows of hot keys) are broadcast back.

Per-customer work is run on both parts and the results are unioned
(``PositionedPanel.per_customer``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.spec import PanelSpec

RN = "rn"
N = "n"
BUCKET = "bucket"


@dataclass(frozen=True)
class SkewPolicy:
    """When a key counts as hot, and how finely a hot key is split.

    A key is hot when it holds at least ``hot_min_rows`` rows (copies
    included) and is among the ``max_hot_keys`` largest keys.  Any key
    outside the top ``max_hot_keys`` holds at most ``total / max_hot_keys``
    rows, so normal partitions stay bounded either way.  A hot key is split
    into ``ceil(rows / rows_per_bucket)`` buckets, at most ``max_buckets``.
    """

    hot_min_rows: int = 200_000
    max_hot_keys: int = 1024
    rows_per_bucket: int = 200_000
    max_buckets: int = 4096


DEFAULT_POLICY = SkewPolicy()


def keyed_rows(stmts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Statements that carry a key; rows without one cannot be attributed."""
    return stmts.where(F.col(spec.key).isNotNull())


def hot_key_edges(rows: DataFrame, spec: PanelSpec, policy: SkewPolicy) -> list[tuple]:
    """(key, ascending statement ids that begin its later buckets) of the hot keys.

    The ids come from a mergeable quantile sketch of each hot key.
    """
    counts = (rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= policy.hot_min_rows))
    hot = counts.orderBy(F.desc("rows"), spec.key).limit(policy.max_hot_keys).collect()
    if not hot:
        return []
    buckets = {r[spec.key]: min(policy.max_buckets, math.ceil(r["rows"] / policy.rows_per_bucket)) for r in hot}
    most = max(buckets.values())
    if most == 1:
        return [(key, []) for key in buckets]
    keys = rows.sparkSession.createDataFrame([(key,) for key in buckets], T.StructType([rows.schema[spec.key]]))
    sketched = (rows.join(F.broadcast(keys), spec.key).groupBy(spec.key)
                .agg(F.percentile_approx(spec.order, [i / most for i in range(1, most)], 10 * most + 10_000)
                     .alias("at")).collect())
    return [(r[spec.key], sorted({r["at"][i * most // buckets[r[spec.key]] - 1] for i in range(1, buckets[r[spec.key]])}))
            for r in sketched]


@dataclass
class PositionedPanel:
    """Deduplicated statements with ``rn``, ``n`` and ``bucket`` columns."""

    spec: PanelSpec
    normal: DataFrame
    hot: DataFrame | None

    def parts(self) -> list[DataFrame]:
        return [self.normal] + ([self.hot] if self.hot is not None else [])

    def per_customer(self, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply per-customer work to each part and union the results.

        ``fn`` must only group or partition by the key (plus anything
        finer), so each part's result is complete for its own keys.
        """
        out = fn(self.normal)
        if self.hot is not None:
            out = out.unionByName(fn(self.hot))
        return out

    def rows(self) -> DataFrame:
        return self.per_customer(lambda df: df)


def position_statements(stmts: DataFrame, spec: PanelSpec, policy: SkewPolicy = DEFAULT_POLICY,
                        rows_per_task: int | None = None) -> PositionedPanel:
    """Collapse replays and number each customer's statements by arrival order.

    ``stmts`` is the raw feed.  Rows with a null key are left out; copies of a
    statement id count once; ``rn`` is the 1-based rank of the statement id
    within the key and ``n`` the number of distinct statement ids of the key.
    With ``rows_per_task``, a larger feed is dealt to tasks of about so many rows,
    for callers whose later work needs far more memory than the rows themselves.
    """
    spark = stmts.sparkSession
    rows = keyed_rows(stmts, spec)
    hot = hot_key_edges(rows, spec, policy)
    size = rows.select(spec.key).count() if rows_per_task else 0

    def dealt(normal: DataFrame) -> DataFrame:
        if not rows_per_task or size <= rows_per_task:
            return normal
        tasks = max(-(-size // rows_per_task), spark.sparkContext.defaultParallelism)
        return normal.repartition(tasks, spec.key)

    if not hot:
        return PositionedPanel(spec, _position_normal(dealt(rows), spec), None)

    stats = spark.createDataFrame(hot, T.StructType([
        rows.schema[spec.key], T.StructField("edges", T.ArrayType(T.LongType()), False)]))
    hot_keys = F.broadcast(stats.select(spec.key))
    normal = _position_normal(dealt(rows.join(hot_keys, spec.key, "left_anti")), spec)
    hot_rows = rows.join(hot_keys, spec.key, "inner")
    return PositionedPanel(spec, normal, _position_hot(hot_rows, stats, spec))


def _position_normal(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    # One exchange on the key and one sort by (key, order): copies share a
    # dense rank, and keeping the row whose row_number equals its rank keeps
    # exactly one copy of each statement id.
    w = Window.partitionBy(spec.key).orderBy(spec.order)
    ranked = (rows
              .withColumn("_rank", F.rank().over(w))
              .withColumn("_row", F.row_number().over(w))
              .withColumn(RN, F.dense_rank().over(w).cast("int"))
              .where(F.col("_rank") == F.col("_row"))
              .drop("_rank", "_row"))
    return (ranked
            .withColumn(N, F.max(RN).over(Window.partitionBy(spec.key)))
            .withColumn(BUCKET, F.lit(0)))


def _position_hot(rows: DataFrame, stats: DataFrame, spec: PanelSpec) -> DataFrame:
    # Map-side partial aggregation collapses copies before the exchange, so
    # even a statement id with a huge number of copies stays cheap.
    deduped = rows.dropDuplicates([spec.order])
    bucket = F.size(F.filter("edges", lambda edge: edge <= F.col(spec.order)))
    index = (deduped.select(spec.key, spec.order)
             .join(F.broadcast(stats), spec.key)
             .select(spec.key, spec.order, bucket.alias(BUCKET)))
    local = index.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy(spec.key, BUCKET).orderBy(spec.order)))
    sizes = index.groupBy(spec.key, BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    per_key = Window.partitionBy(spec.key)
    offsets = sizes.select(
        spec.key, BUCKET,
        F.coalesce(F.sum("_size").over(
            per_key.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
        F.sum("_size").over(per_key).cast("int").alias(N))
    numbered = (local.join(F.broadcast(offsets), [spec.key, BUCKET])
                .select(spec.order, BUCKET, N,
                        (F.col("_offset") + F.col("_local")).cast("int").alias(RN)))
    return deduped.join(numbered, spec.order)


def statement_positions(stmts: DataFrame, spec: PanelSpec,
                        policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per distinct statement id with a key: its position and count."""
    panel = position_statements(stmts.select(spec.order, spec.key), spec, policy)
    return panel.rows().select(spec.order, spec.key, RN, N)
