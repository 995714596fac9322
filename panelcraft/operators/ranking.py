"""Exact ranks and running sums over a total order, without a single task.

``Window.orderBy`` with no (or a coarse) partition sends every row to one
task.  ``rank_and_running_sums`` instead stores its input, so that whatever the
input is made from is computed once, and from the stored rows:

1. samples the sort keys once and fixes ``buckets - 1`` literal boundaries,
   so every row gets a bucket from a deterministic expression (a balanced
   tree of struct comparisons, ``log2(buckets)`` deep) and a recomputed task
   always lands rows in the same bucket;
2. numbers rows and accumulates sums inside ``(group, bucket)`` with an
   ordinary window, one balanced task per bucket;
3. totals each ``(group, bucket)`` -- at most ``groups + buckets`` rows --
   and adds the exclusive prefix of earlier buckets, broadcast when that
   small table is under ``broadcast_rows`` and joined by a shuffle otherwise.

Keys the sample puts on a boundary still split cleanly, because boundaries
include every sort column, the tie-breaker too.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.session import work_dir

BUCKET = "_bucket"
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 16


def _bucket_expr(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Index of the bucket of ``key``: the number of boundaries <= key."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key >= bounds[mid - 1], _bucket_expr(key, bounds, mid, hi)) \
        .otherwise(_bucket_expr(key, bounds, lo, mid - 1))


def range_buckets(df: DataFrame, sort_cols: list[str], buckets: int | None = None,
                  sample_rows: int = 20_000, seed: int = 7) -> Column:
    """A bucket expression over ``sort_cols`` from literal sampled boundaries.

    Unless ``buckets`` is given, their number follows the row count.
    """
    total = df.count()
    buckets = buckets or max(LEAST_BUCKETS, -(-total // ROWS_PER_BUCKET))
    if total == 0 or buckets <= 1:
        return F.lit(0)
    sample_rows = max(sample_rows, 20 * buckets)
    fraction = min(1.0, sample_rows / total)
    sample = (df.select(*sort_cols).sample(False, fraction, seed)
              .limit(2 * sample_rows).orderBy(*sort_cols).collect())
    if not sample:
        return F.lit(0)
    step = len(sample) / buckets
    picks = []
    for i in range(1, buckets):
        row = tuple(sample[min(len(sample) - 1, int(i * step))])
        if not picks or row != picks[-1]:
            picks.append(row)
    types = {f.name: f.dataType for f in df.schema.fields}
    bounds = [F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(sort_cols, row)])
              for row in picks]
    key = F.struct(*[F.col(c) for c in sort_cols])
    return _bucket_expr(key, bounds, 0, len(bounds))


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = work_dir(df.sparkSession, "ranking", uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_and_running_sums(df: DataFrame, group_cols: list[str], sort_cols: list[str],
                          sums: dict[str, str] | None = None, buckets: int | None = None,
                          broadcast_rows: int = 100_000, rank_col: str = "rank",
                          is_stored: bool = False) -> DataFrame:
    """Add ``rank_col`` (1-based within the group) and inclusive running sums.

    ``sort_cols`` are ascending and must make the order total within a
    group.  ``sums`` maps an output name to an input column to accumulate.
    Groups should be few (files, classes, folds): the offset table holds one
    row per (group, bucket).  With ``is_stored`` the input is read as it is.
    """
    sums = sums or {}
    df = df if is_stored else stored_rows(df)
    bucket = range_buckets(df, group_cols + sort_cols, buckets)
    keyed = df.withColumn(BUCKET, bucket.cast("int"))
    w = (Window.partitionBy(*group_cols, BUCKET).orderBy(*sort_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.select(
        "*", F.row_number().over(Window.partitionBy(*group_cols, BUCKET)
                                 .orderBy(*sort_cols)).alias("_local_rank"),
        *[F.sum(src).over(w).alias(f"_local_{name}") for name, src in sums.items()])
    totals = keyed.groupBy(*group_cols, BUCKET).agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.sum(src).alias(f"_size_{name}") for name, src in sums.items()])
    before = (Window.partitionBy(*group_cols).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, BUCKET,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off_rank"),
        *[F.coalesce(F.sum(f"_size_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in sums])
    if offsets.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [*group_cols, BUCKET])
    return joined.select(
        *df.columns,
        (F.col("_off_rank") + F.col("_local_rank")).cast("long").alias(rank_col),
        *[(F.col(f"_off_{name}") + F.col(f"_local_{name}")).alias(name) for name in sums])
