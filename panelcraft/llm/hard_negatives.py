"""Hard negatives: rows of another label that score just below an anchor's positives.

Rows are ordered along a Hilbert curve and written as Parquet files of blocks, each
with the smallest and largest value of every dimension (its zone map). Interval
arithmetic on a zone map bounds the inner product of an anchor with any row of the
block, so a task reads only blocks that can still enter the windows of its anchors.
Vectors stay in their files: tasks receive the names of blocks, not their content.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.nearest import products
from panelcraft.llm.storage import file_system, run_folder, stored

CURVE_DIMENSIONS, CURVE_BITS = 15, 4  # 60 bits, so that a place on the curve fits a long
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def integer_rows(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, floor(scale * x) of their vectors) for each vector length in a batch.

    Rows without an id or label are left out, and so are vectors that are null,
    empty, or hold a null or non-finite component.
    """
    vectors = batch.column("embedding").cast(pa.list_(pa.float64()))
    values = vectors.values.to_numpy(zero_copy_only=False)
    begins, ends = vectors.offsets.to_numpy()[:-1], vectors.offsets.to_numpy()[1:]
    given = np.ones(batch.num_rows, bool)
    for column in (batch.column("vec_id"), batch.column("label"), vectors):
        given &= column.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.where(given, ends - begins, 0)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        found = values[begins[rows, None] + np.arange(size)]
        finite = np.isfinite(found).all(1)
        if finite.any():
            whole = np.clip(np.floor(scale * found[finite]), -2.0**62, 2.0**62)
            yield rows[finite], whole.astype(np.int64)


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid cells, each from 0 to 2^bits - 1."""
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level of the curve
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flips) >> bit & 1
    return place


def dimension_spread(vectors: DataFrame, scale: int) -> dict[int, np.ndarray]:
    """Per vector length: rows, mean and deviation of every dimension, over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in integer_rows(batch, scale):
                x = rows.astype(np.float64)
                new = np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)])
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + new
        for size, (n, total, squares) in sums.items():
            yield pa.record_batch([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(n),
                                   pa.array(total), pa.array(squares)],
                                  ["size", "dimension", "n", "total", "squares"])

    sums = (vectors.mapInArrow(add, "size long, dimension long, n double, total double, squares double")
            .groupBy("size", "dimension").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).toPandas())
    spread = {}
    for size, own in sums.sort_values("dimension").groupby("size"):
        mean = own["total"] / own["n"]
        spread[size] = np.stack([own["n"], mean, np.sqrt(np.maximum(own["squares"] / own["n"] - mean**2, 0))])
    return spread


def along_curve(vectors: DataFrame, spread: dict[int, np.ndarray], scale: int) -> DataFrame:
    """(size, place, vec_id, label, vector): rows with their place on the Hilbert curve.

    The curve runs through the dimensions with the widest spread. ``vector``
    holds little-endian 64-bit integers.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in integer_rows(batch, scale):
                _, mean, deviation = spread[rows.shape[1]]
                widest = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
                middle = 1 << CURVE_BITS - 1
                steps = (rows[:, widest] - mean[widest]) / np.maximum(deviation[widest], 1e-9)
                cells = np.clip(np.floor(steps * middle / 4) + middle, 0, 2 * middle - 1)
                kept = batch.take(pa.array(at))
                yield pa.record_batch(
                    [pa.array(np.full(len(at), rows.shape[1])), pa.array(hilbert_places(cells, CURVE_BITS)),
                     kept.column("vec_id"), kept.column("label"),
                     pa.array([row.tobytes() for row in rows], pa.binary())],
                    ["size", "place", "vec_id", "label", "vector"])

    return vectors.mapInArrow(place, "size long, place long, vec_id long, label long, vector binary")


def write_blocks(rows: DataFrame, folder: str, name: str, files: int, block_rows: int) -> DataFrame:
    """Write rows in curve order as Parquet files with one row group a block.

    ``rows`` may have ``scores``, an array of longs that goes with each row.
    Returns one row per block: size, file, block and place. It lists only files
    of committed tasks, so those of lost attempts are never read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch.column("size").to_numpy())) + 1
            for begin, end in zip([0, *ends], [*ends, batch.num_rows], strict=True):
                while begin < end:
                    if held and held[0].column("size")[0] != batch.column("size")[begin]:
                        yield pa.Table.from_batches(held)
                        held = []
                    room = block_rows - sum(b.num_rows for b in held)
                    held.append(batch.slice(begin, min(room, end - begin)))
                    begin += held[-1].num_rows
                    if sum(b.num_rows for b in held) == block_rows:
                        yield pa.Table.from_batches(held)
                        held = []
        if held:
            yield pa.Table.from_batches(held)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done, file = None, [], f"{uuid4().hex}.parquet"
        store, base = file_system(folder)
        for table in blocks(b for b in batches if b.num_rows):
            size = table["size"][0].as_py()
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), "<i8").reshape(-1, size)
            low, high = vectors.min(0), vectors.max(0)
            kind = next(k for k in ("<i2", "<i4", "<i8")
                        if low.min() >= np.iinfo(k).min and high.max() <= np.iinfo(k).max)
            scores = table["scores"].to_pylist() if "scores" in table.column_names else []
            row = pa.table({
                "size": [size], "kind": [kind], "ids": [table["vec_id"].to_numpy().tobytes()],
                "labels": [table["label"].to_numpy().tobytes()], "vectors": [vectors.astype(kind).tobytes()],
                "scores": pa.array([scores], pa.list_(pa.list_(pa.int64()))),
                "low": [low.tobytes()], "high": [high.tobytes()]})
            if writer is None:
                store.create_dir(f"{base}/{name}", recursive=True)
                writer = pq.ParquetWriter(store.open_output_stream(f"{base}/{name}/{file}"), row.schema)
            writer.write_table(row)
            done.append((size, f"{name}/{file}", len(done), table["place"][0].as_py()))
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array(column) for column in zip(*done, strict=True)],
                                  ["size", "file", "block", "place"])

    ordered = rows.repartitionByRange(files, "size", "place", "vec_id").sortWithinPartitions("size", "place", "vec_id")
    return stored(ordered.mapInArrow(write, "size long, file string, block long, place long"), folder, f"{name}-list")


class BestOfWindows:
    """The best ``k`` (score, id) of every anchor's score windows."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k  # anchors x windows
        self.floor = low.copy()  # scores below it can no longer enter
        self.found = np.zeros((4, 0), np.int64)  # anchor, window, id, score

    def add(self, window: int, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray, usable: np.ndarray) -> None:
        """``scores`` and ``usable`` have a row for each of ``anchors`` and a column for each of ``ids``."""
        usable = usable & (scores <= self.high[anchors, window, None]) & (scores >= self.floor[anchors, window, None])
        if scores.shape[1] > self.k:
            best = np.partition(np.where(usable, scores, LEAST), -self.k, axis=1)[:, -self.k]
            usable &= scores >= best[:, None]
        row, column = np.nonzero(usable)
        if not len(row):
            return
        new = np.stack([anchors[row], np.full(len(row), window), ids[column], scores[row, column]])
        every = np.concatenate([self.found, new], axis=1)
        every = every[:, np.lexsort((every[2], -every[3], every[1], every[0]))]
        group = every[0] * self.low.shape[1] + every[1]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = every[:, rank < self.k]
        last = every[:, rank == self.k - 1]
        self.floor[last[0], last[1]] = last[3]


def read_block(source: pq.ParquetFile, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """(ids, labels, vectors, scores) of a block."""
    row = source.read_row_group(block, columns=["size", "kind", "ids", "labels", "vectors", "scores"]).to_pylist()[0]
    vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, row["size"])
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8"), vectors, row["scores"]


def product_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of each anchor with vectors between ``low`` and ``high``."""
    positive, negative = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    low, high = low.T.astype(float), high.T.astype(float)
    if np.abs(anchors).max() * max(np.abs(low).max(), np.abs(high).max()) * anchors.shape[1] >= 2**53:
        unknown = np.full((len(anchors), low.shape[1]), np.inf)  # rounding could lose a row
        return -unknown, unknown
    return positive @ low + negative @ high, positive @ high + negative @ low


def best_in_windows(anchors: DataFrame, table: DataFrame, folder: str, k: int, same_label: bool,
                    share: float | None = None) -> DataFrame:
    """Per anchor and window, the ``k`` best rows of the same or of another label.

    ``anchors`` and ``table`` list blocks. With ``share``, each of an anchor's
    ``scores`` p opens a window from share * p to p (share in hundredths);
    without it there is one window for all scores. Returns anchor_id, window
    from 1, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    spark = anchors.sparkSession
    tiles = anchors.count()
    strips = max(1, -(-spark.sparkContext.defaultParallelism // max(1, tiles)))
    # One name per file, that is for many thousand vectors.
    listed = table.groupBy("size", "file").agg(F.min("place").alias("place")).orderBy("place", "file").collect()
    names = spark.sparkContext.broadcast([(row["size"], row["file"], row["place"]) for row in listed])

    def windows(scores: list, n: int) -> tuple[np.ndarray, np.ndarray]:
        if share is None:
            return np.full((n, 1), LEAST), np.full((n, 1), MOST)
        width = max(map(len, scores))
        high = np.array([[*own, *[LEAST] * (width - len(own))] for own in scores], np.int64).reshape(n, width)
        low = np.array([[-(-share * p // 100) for p in own] + [MOST] * (width - len(own)) for own in scores], np.int64)
        return low.reshape(n, width), high

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        for cell in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{base}/{cell['file']}") as source:
                ids, labels, vectors, scores = read_block(pq.ParquetFile(source), cell["block"])
            best = BestOfWindows(*windows(scores, len(ids)), k)
            own = [(abs(place - cell["place"]), name) for size, name, place in names.value if size == cell["size"]]
            for _, name in sorted(own)[cell["strip"]::strips]:  # close files first: they raise the floor
                with store.open_input_file(f"{base}/{name}") as source:
                    file = pq.ParquetFile(source)
                    zones = file.read(columns=["size", "low", "high"]).to_pylist()
                    blocks = [b for b, zone in enumerate(zones) if zone["size"] == cell["size"]]
                    edges = [np.stack([np.frombuffer(zones[b][c], "<i8") for b in blocks]) for c in ("low", "high")]
                    least, largest = product_bounds(vectors, *edges)
                    for at in np.argsort(-largest.max(0), kind="stable").tolist():
                        enters = ((largest[:, at, None] >= best.floor) & (least[:, at, None] <= best.high)
                                  & (best.low <= best.high))
                        needed = np.flatnonzero(enters.any(1))
                        if not len(needed):
                            continue
                        there, their_labels, rows, _ = read_block(file, blocks[at])
                        products_here = products(vectors[needed].astype(np.int64), rows.astype(np.int64))
                        usable = (labels[needed, None] == their_labels) == same_label
                        usable &= ids[needed, None] != there
                        for window in range(enters.shape[1]):
                            active = enters[needed, window]
                            best.add(window, needed[active], there, products_here[active], usable[active])
            anchor, window, vec_id, score = best.found
            yield pa.record_batch([pa.array(ids[anchor]), pa.array(window + 1), pa.array(vec_id), pa.array(score)],
                                  ["anchor_id", "window", "vec_id", "score"])

    cells = anchors.withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))
    found = (cells.repartition(max(1, tiles * strips), "file", "block", "strip")
             .mapInArrow(search, "anchor_id long, window long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("anchor_id", "window", "rank", "vec_id", "score"))


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5,
                   share: int = 80, scale: int = 256, folder: str | None = None,
                   tile_rows: int = 1024, block_rows: int = 4096, file_blocks: int = 16) -> DataFrame:
    """For each anchor and each of its best same-label rows, the best rows of other labels below it.

    Both inputs have vec_id, label and embedding. Scores are inner products of
    floor(scale * x). A negative scores at least ``share`` hundredths of the
    positive's score and at most as much. Rows without an id, label or whole
    finite vector take no part, and vectors of different lengths never meet.
    Of anchors that repeat an id, the largest (label, vector) counts; a repeated
    other row is a candidate each time. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    folder = folder or run_folder(vectors.sparkSession, "hard-negatives")
    narrow = lambda df: df.select(df["vec_id"].cast("long"), df["label"].cast("long"), df["embedding"])
    vectors, anchors = narrow(vectors), narrow(anchors)
    spread = dimension_spread(vectors.unionByName(anchors), scale)
    rows = int(sum(own[0][0] for own in spread.values()))
    table = write_blocks(along_curve(vectors, spread, scale), folder, "table",
                         max(1, round(rows / (block_rows * file_blocks))), block_rows)
    asked = (along_curve(anchors, spread, scale).groupBy("vec_id")
             .agg(F.max(F.struct("label", "vector", "size", "place")).alias("row")).select("vec_id", "row.*"))
    asked = stored(asked, folder, "anchors")
    files = max(1, round(asked.count() / (tile_rows * file_blocks)))
    best = stored(best_in_windows(write_blocks(asked, folder, "asked", files, tile_rows), table, folder,
                                  positives, same_label=True), folder, "positives")
    # At most ``positives`` rows an anchor.
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    opened = write_blocks(asked.join(scores, "vec_id"), folder, "opened", files, tile_rows)
    below = best_in_windows(opened, table, folder, negatives, same_label=False, share=share)
    chosen = best.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return below.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negative_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100.

    Where an id is divisible by 7, the label is first moved to the next of ten,
    so that no label is recognisable by its vectors alone.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("label", label)
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
