"""Exact nearest neighbours by inner product, over tiles of vectors.

Vectors are packed into tiles. Every query tile meets every tile of the table
once, as a matrix product that keeps only the best few per query, and these
short lists are merged in two steps. No task holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.storage import run_folder, stored

TILE = "size int, ids binary, vectors binary"


def quantized(vectors: np.ndarray) -> np.ndarray:
    """floor(1024 x) as 64-bit integers, held inside their range."""
    return np.clip(np.floor(1024.0 * vectors.astype(np.float64)), -2.0**62, 2.0**62).astype(np.int64)


def pack_tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """(vec_id, embedding) rows as tiles of at most ``rows`` vectors of one length.

    Vectors that are null, empty, or hold null or non-finite components are
    left out, and so are rows without an id.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id"), batch.column("embedding"), strict=True):
                if not vec_id.is_valid or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False)
                if len(values) and np.isfinite(values).all():
                    own = held.setdefault(len(values), [])
                    own.append((vec_id.as_py(), quantized(values)))
                    if len(own) >= rows:
                        yield tile(held.pop(len(values)))
        for own in held.values():
            yield tile(own)

    def tile(own: list) -> pa.RecordBatch:
        own.sort(key=lambda row: row[0])
        ids, values = zip(*own, strict=True)
        return pa.record_batch([pa.array([len(values[0])], pa.int32()), pa.array([np.array(ids).tobytes()]),
                                pa.array([np.stack(values).tobytes()])], ["size", "ids", "vectors"])

    return vectors.select(vectors["vec_id"].cast("long"), vectors["embedding"]).mapInArrow(pack, TILE)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows with all rows."""
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < 2**53:  # every partial sum is exact in a double
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    exact = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_tile(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int):
    """(query row, column) of the k best of each row; ``ids`` ascend, ties go to the first."""
    scores = scores.copy()
    own = query_ids[:, None] == ids
    usable = ~own
    scores[own] = np.iinfo(np.int64).min
    floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else scores.min(1)
    row, column = np.nonzero((scores >= floor[:, None]) & usable)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, folder: str | None = None,
          query_rows: int = 1024, tile_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both inputs have vec_id and embedding. A query never meets rows with its
    own id nor vectors of another length. Ties go to the smaller vec_id, and
    a query gets fewer rows when there are fewer. Returns query_id, rank from
    1, vec_id and score.
    """
    folder = folder or run_folder(queries.sparkSession, "nearest")
    spread = max(1, round(queries.count() / query_rows))
    number = F.monotonically_increasing_id()
    asked = stored(pack_tiles(queries.repartition(spread, "vec_id"), query_rows).withColumn("q", number),
                   folder, "queries")
    tiles = stored(pack_tiles(vectors, tile_rows).withColumn("t", number), folder, "tiles")
    # Tile numbers: one row a tile, so both sides are small beside the vectors.
    pairs = (asked.select("size", "q").join(tiles.select("size", "t"), "size"))
    cells = (pairs.join(tiles.select("t", "ids", "vectors"), "t")
             .join(asked.select("q", F.col("ids").alias("query_ids"), F.col("vectors").alias("asked")), "q"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in range(batch.num_rows):
                take = lambda name, at=cell, of=batch: np.frombuffer(of.column(name)[at].as_buffer(), np.int64)
                size, ids, query_ids = batch.column("size")[cell].as_py(), take("ids"), take("query_ids")
                scores = products(take("asked").reshape(-1, size), take("vectors").reshape(-1, size))
                row, column = best_of_tile(query_ids, scores, ids, k)
                yield pa.record_batch([pa.array(query_ids[row]), pa.array(ids[column]),
                                       pa.array(scores[row, column])], ["query_id", "vec_id", "score"])

    found = cells.mapInArrow(search, "query_id long, vec_id long, score long")
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("branch", F.pmod(F.xxhash64("vec_id"), F.lit(16)))
            .withColumn("rank", best("query_id", "branch")).where(F.col("rank") <= k)
            .withColumn("rank", best("query_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
