"""Idempotent per-batch storage for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure.  Each
batch's output goes to ``<path>/batch=<id>`` as a versioned table
(``sources.sinks``): a rerun of batch ``id`` commits another version of the
same rows, and readers take one committed version per batch, so nothing is
lost or counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from panelcraft.sources import sinks

_BATCH = re.compile(r"^batch=(\d+)$")


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    sinks.write_versioned(df, batch_path(path, batch_id))


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = sinks._fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _BATCH.match(st.getPath().getName())
        if m and sinks.latest_version(spark, str(st.getPath())):
            out.append(int(m.group(1)))
    return sorted(out)


def read_batches(spark: SparkSession, path: str, schema, upto: int | None = None) -> DataFrame:
    """Union of the committed batches (``<= upto`` when given)."""
    ids = [b for b in committed_batches(spark, path) if upto is None or b <= upto]
    if not ids:
        return spark.createDataFrame([], schema)
    versions = [sinks.latest_version(spark, batch_path(path, b)) for b in ids]
    return spark.read.schema(schema).parquet(*versions)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    version = sinks.latest_version(spark, batch_path(path, batch_id))
    return spark.read.parquet(version) if version else None
