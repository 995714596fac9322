"""Statement feed as a stream: clean table, quarantine and replay removal.

``readStream`` over the feed's Parquet files with a declared schema, and a
``foreachBatch`` sink that writes each batch's clean rows and quarantined rows
idempotently.  Replays are found by joining a batch's statement ids with those
of the clean table, so they are dropped and reported even when their copies
arrive in different batches or after a restart, without state that grows with
the feed.  Only ids within the batch's range are read: where ids rise over
time, Parquet statistics exclude nearly all of the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.dates import statement_date
from panelcraft.operators.statements import distinct_statements, failing_rows, repeated_ids
from panelcraft.sources import sinks
from panelcraft.sources.schemas import statement_schema
from panelcraft.spec import PRESET, PanelSpec
from panelcraft.streaming import batches

# A backlog is taken in at most so many batches.  A batch may touch every customer
# stored so far, so with a fixed number of files each, work would grow with the
# square of the feed.  With two, no statement is worked on more than twice.
BACKLOG_BATCHES = 2


@dataclass(frozen=True)
class StreamPaths:
    """Where a statement stream keeps its outputs and its checkpoint."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def repeated(self) -> str:
        return f"{self.root}/repeated_ids"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def statement_stream(spark: SparkSession, folder: str, file_glob: str,
                     spec: PanelSpec = PRESET, files_per_batch: int | None = None) -> DataFrame:
    """The feed's files under ``folder`` matching ``file_glob``, as a stream.

    By default, a batch takes an even share of the files there are now.
    """
    if files_per_batch is None:
        files = [name for name, _, _ in sinks.file_listing(spark, folder) if fnmatch(name, file_glob)]
        files_per_batch = max(1, -(-len(files) // BACKLOG_BATCHES))
    return (spark.readStream.schema(statement_schema(spec))
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def ingest(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
           spec: PanelSpec = PRESET) -> None:
    """Run the ingest stream over everything available, then stop.

    Each batch appends its new statements with a key to the clean table, and
    its rows failing a check (missing key, unusable date, NaN or overflowing
    cells, replay) to the quarantine table.  A first copy that was clean when
    it came stays in the clean table alone.
    """
    spec = spec.bind(stream.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several outputs; keep it for all instead of reading it again.
        batch.persist()
        low, high = batch.agg(F.min(spec.order), F.max(spec.order)).first()
        earlier = batches.read_batches(spark, paths.clean, statement_schema(spec), upto=batch_id - 1).where(
            F.col(spec.order).between(F.lit(low), F.lit(high)))
        batches.write_batch(repeated_ids(batch, spec, earlier), paths.repeated, batch_id)
        repeated = batches.read_batch(spark, paths.repeated, batch_id)
        new = distinct_statements(batch, spec).join(repeated.where("delivered_before"), spec.order, "left_anti")
        batches.write_batch(new.select(batch.columns), paths.clean, batch_id)
        batches.write_batch(failing_rows(batch, spec, repeated), paths.quarantine, batch_id)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def clean_table(spark: SparkSession, paths: StreamPaths, spec: PanelSpec = PRESET) -> DataFrame:
    return batches.read_batches(spark, paths.clean, statement_schema(spec))


def clean_long(clean: DataFrame, spec: PanelSpec = PRESET) -> DataFrame:
    """The clean table in long form: one row per statement and value column."""
    cols = [c for c in clean.columns if c not in (spec.order, spec.key, spec.date)]
    pairs = ", ".join(f"named_struct('feature', '{c}', 'value', CAST(`{c}` AS FLOAT))"
                      for c in cols)
    return clean.select(
        spec.order, spec.key, spec.date,
        statement_date(F.col(spec.date)).alias("statement_date"),
        F.expr(f"inline(array({pairs}))"))
