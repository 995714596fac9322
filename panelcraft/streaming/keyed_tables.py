"""Tables hash-partitioned by key, of which a batch rewrites only what it touches.

A table's folder holds ``table.json`` (schema and number of partitions), the
data written by each batch, and one manifest per batch.  A manifest lists, for
every partition, the folders that hold its rows; untouched partitions keep
pointing at the folders of earlier batches.  A batch takes effect when its
manifest appears, and a batch that has one is not applied again, so a stream
that stops anywhere goes on without losing or repeating rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.sources import sinks

PART = "key_part"


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``; ``partitions`` counts only when it is created.

    An appended partition is merged into one folder once it has ``max_pieces``.
    """

    spark: SparkSession
    path: str
    key: str
    partitions: int = 64
    max_pieces: int = 32

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch."""
        before = self._manifest(batch_id - 1)
        full = [int(p) for p, pieces in before.items() if len(pieces) >= self.max_pieces]
        if full:
            rows = rows.unionByName(self.read(full, batch_id - 1))
        self._commit(rows, batch_id, {p: v for p, v in before.items() if int(p) not in full})

    def replace(self, rows: DataFrame, parts: list[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of the partitions ``parts``."""
        before = self._manifest(batch_id - 1)
        self._commit(rows, batch_id, {p: v for p, v in before.items() if int(p) not in parts})

    def read(self, parts: list[int] | None = None, upto: int | None = None) -> DataFrame:
        """All rows, or those of some partitions, as of batch ``upto`` or now."""
        schema = T.StructType.fromJson(self._table()["schema"])
        folders = [f"{self.path}/{piece}" for p, pieces in self._manifest(upto).items()
                   if parts is None or int(p) in parts for piece in pieces]
        return (self.spark.read.schema(schema).parquet(*folders) if folders
                else self.spark.createDataFrame([], schema))

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The partitions that hold the given keys."""
        return sorted(row[0] for row in keys.select(self._part()).distinct().collect())

    def exists(self) -> bool:
        return bool(self._batches())

    def holds(self, batch_id: int) -> bool:
        return batch_id in self._batches()

    def _table(self) -> dict:
        return json.loads(sinks.read_text_file(self.spark, f"{self.path}/table.json"))

    def _part(self):
        known = sinks.path_exists(self.spark, f"{self.path}/table.json")
        count = self._table()["partitions"] if known else self.partitions
        return F.pmod(F.hash(self.key), F.lit(count)).alias(PART)

    def _batches(self) -> list[int]:
        names = sinks.child_names(self.spark, f"{self.path}/manifests")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _manifest(self, upto: int | None) -> dict[str, list[str]]:
        done = [b for b in self._batches() if upto is None or b <= upto]
        if not done:
            return {}
        return json.loads(sinks.read_text_file(self.spark, f"{self.path}/manifests/{done[-1]:010d}.json"))

    def _commit(self, rows: DataFrame, batch_id: int, kept: dict[str, list[str]]) -> None:
        if self.holds(batch_id):
            return
        if not sinks.path_exists(self.spark, f"{self.path}/table.json"):
            about = {"partitions": self.partitions, "schema": rows.schema.jsonValue()}
            sinks.write_text_file(self.spark, f"{self.path}/table.json", json.dumps(about))
        # Rebalancing gives a partition one file, or several where a key is very frequent.
        placed = rows.select("*", self._part()).hint("rebalance", PART)
        folder = sinks.write_versioned(placed, f"{self.path}/data/batch={batch_id:010d}", partition_by=[PART])
        manifest = {p: list(pieces) for p, pieces in kept.items()}
        for name in sinks.child_names(self.spark, folder):
            if name.startswith(f"{PART}="):
                piece = f"{folder.removeprefix(self.path + '/')}/{name}"
                manifest.setdefault(name.removeprefix(f"{PART}="), []).append(piece)
        sinks.write_text_file(self.spark, f"{self.path}/manifests/{batch_id:010d}.json", json.dumps(manifest))


def upsert(table: KeyedTable, rows: DataFrame, changed: DataFrame, parts: list[int], batch_id: int) -> None:
    """Put ``rows`` in place of all rows whose key is in ``changed``, in the partitions ``parts``."""
    if table.exists():
        rows = table.read(parts, batch_id - 1).join(changed, table.key, "left_anti").unionByName(rows)
    table.replace(rows, parts, batch_id)
