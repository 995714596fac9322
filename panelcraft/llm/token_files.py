"""Token ids as compact binary files.

Documents are tokenized, ids are renumbered by falling corpus frequency and
each is written in as few whole bytes as its rank needs (1 to 4). The byte
lengths, two bits an id, stand apart in control bytes, so a block is decoded
by looking up four lengths per control byte in a table and gathering.

A shard file holds, in little-endian order::

    magic | blocks | document ids i64[d] | token counts i64[d] | index offset u64, d u64
    block: number of ids u32, data bytes u32, control bytes, data bytes

``ranks`` (a table beside the shards) maps ranks back to ids.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.storage import file_system, key_column, run_folder, stored

MAGIC = b"TOKIDS01"
BLOCK_IDS = 1 << 18
NO_DOCUMENT_ID = -(1 << 63)  # stands for a null document id inside a shard

_lengths = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
LENGTH_TABLE = (_lengths + 1).astype(np.uint8)  # control byte -> four byte lengths


class WordIds(dict):
    """Word -> its ids as little-endian bytes of ``kind``, encoded on first use.

    The vocabulary's tokens never cross white space, so words can be encoded
    one by one. Plain words skip the normalizer; all others take the
    tokenizer's whole path.
    """

    LIMIT = 900_000  # entries kept; further words are encoded each time
    TAIL = ".,!%$*#&|"

    def __init__(self, path: str, kind: str = "<u4"):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.kind = kind
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies spell each byte as a visible character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.spelling = {b: 256 + i for i, b in enumerate(hidden)}

    def _plain(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.spelling)
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        base = word.rstrip(self.TAIL)
        if base.isalpha() and max(base) < "ɐ" and "İ" not in base \
                and unicodedata.is_normalized("NFC", base):
            lower = base.lower()
            ids = self._plain(word) if lower == word else self[lower] + self[word[len(base):]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids,
                           self.kind).tobytes()
        if len(self) < self.LIMIT and len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def id_kind(tokenizer_path: str, end_id: int) -> str:
    """The narrowest of two number types that holds every id."""
    from tokenizers import Tokenizer

    largest = max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1)
    return "<u2" if largest < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, ids): every whole text as ids of ``kind`` with ``end_id`` appended.

    A null text counts as empty and gives the end id alone.
    """
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path, kind)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [words.encode(t.as_py()) + end for t in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())],
                                      ["doc_id", "ids"])

    return key_column(docs, "doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def frequency_ranks(tokens: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur, most frequent first (ties: smaller id).

    One row per id and partition is shuffled; the result is bounded by the
    vocabulary.
    """
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            if len(n) > len(total):
                total = np.pad(total, (0, len(n) - len(total)))
            total[: len(n)] += n
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    counts = (tokens.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def encode_block(ranks: np.ndarray) -> bytes:
    """One block: header, control bytes, data bytes."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = size - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    data = ranks.view(np.uint8).reshape(-1, 4)[used]
    return struct.pack("<II", len(ranks), len(data)) + control.tobytes() + data.tobytes()


def decode_block(n: int, control: bytes, data: bytes) -> np.ndarray:
    """Ranks of a block, by table lookup of the byte lengths."""
    size = LENGTH_TABLE[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _write_shard(out, rows: Iterator[tuple[int | None, np.ndarray]]) -> tuple[list, list]:
    doc_ids, counts, waiting, held = [], [], [], 0
    out.write(MAGIC)
    at = len(MAGIC)
    for doc_id, ranks in rows:
        doc_ids.append(NO_DOCUMENT_ID if doc_id is None else doc_id)
        counts.append(len(ranks))
        waiting.append(ranks)
        held += len(ranks)
        if held >= BLOCK_IDS:
            whole = np.concatenate(waiting)
            full = held // BLOCK_IDS * BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                at += out.write(encode_block(whole[i: i + BLOCK_IDS]))
            waiting, held = [whole[full:].copy()], held - full
    if held:
        at += out.write(encode_block(np.concatenate(waiting)))
    out.write(np.array(doc_ids, "<i8").tobytes() + np.array(counts, "<i8").tobytes())
    out.write(struct.pack("<QQ", at, len(doc_ids)))
    return doc_ids, counts


def read_shard(source, ids_by_rank: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, token ids) of every document in a shard, in file order."""
    source.seek(source.size() - 16)
    index, n = struct.unpack("<QQ", source.read(16))
    source.seek(index)
    doc_ids = np.frombuffer(source.read(8 * n), "<i8")
    counts = np.frombuffer(source.read(8 * n), "<i8")
    source.seek(0)
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    have = np.zeros(0, np.uint32)
    for doc_id, count in zip(doc_ids.tolist(), counts.tolist(), strict=True):
        parts, held = [have], len(have)
        while held < count:
            size, data = struct.unpack("<II", source.read(8))
            parts.append(ids_by_rank[decode_block(size, source.read(-(-size // 4)),
                                                  source.read(data))])
            held += size
        if len(parts) > 1:
            have = np.concatenate(parts)
        yield None if doc_id == NO_DOCUMENT_ID else doc_id, have[:count]
        have = have[count:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      shard_ids: int = 4_000_000) -> DataFrame:
    """Write ``docs`` as token files in ascending doc_id order.

    Returns the manifest, one row per shard: path, documents, ids, and
    ``start``, the number of ids in all earlier shards. It lists only files of
    committed tasks, so files of lost or repeated attempts are never read.
    An empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    kind = id_kind(tokenizer_path, end_id)
    tokens = stored(tokenize(docs, tokenizer_path, end_id, kind), folder, "tokens", compression="zstd")
    by_rank = frequency_ranks(tokens, kind)
    spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids binary") \
        .coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = spark.sparkContext.broadcast(rank_of)  # bounded by the vocabulary
    total = tokens.select(F.sum(F.length("ids") / np.dtype(kind).itemsize)).first()[0] or 0

    def write(batches):
        rows = ((d.as_py(), ranks.value[np.frombuffer(i.as_buffer(), kind)])
                for b in batches for d, i in zip(b.column("doc_id"), b.column("ids"), strict=True))
        first = next(rows, None)
        if first is None:
            return
        files, base = file_system(folder)
        path = f"{base}/shards/{uuid4().hex}.tokens"
        files.create_dir(f"{base}/shards", recursive=True)

        def every():
            yield first
            yield from rows

        with files.open_output_stream(path) as out:
            doc_ids, counts = _write_shard(out, every())
        yield pa.record_batch(
            [pa.array([path.rsplit("/", 1)[1]]), pa.array([doc_ids[0]], pa.int64()),
             pa.array([len(doc_ids)], pa.int64()), pa.array([sum(counts)], pa.int64())],
            ["file", "first_doc_id", "documents", "ids"])

    shards = (tokens.repartitionByRange(max(1, round(total / shard_ids)), "doc_id")
              .sortWithinPartitions("doc_id")
              .mapInArrow(write, "file string, first_doc_id long, documents long, ids long"))
    written = stored(shards, folder, "written")
    before = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))),
                  folder, "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files under ``folder``."""
    by_rank = spark.read.parquet(f"{folder}/ranks").first()[0]
    ids_by_rank = spark.sparkContext.broadcast(np.frombuffer(by_rank, "<u4"))

    def read(batches):
        files, base = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                at, rows, held = row["start"], [], 0
                with files.open_input_file(f"{base}/shards/{row['file']}") as source:
                    for doc_id, ids in read_shard(source, ids_by_rank.value):
                        rows.append((doc_id, at, ids.astype("<u4").tobytes()))
                        at += len(ids)
                        held += len(ids)
                        if held > 1_000_000:
                            yield _documents(rows)
                            rows, held = [], 0
                if rows:
                    yield _documents(rows)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return (manifest.repartition(max(1, manifest.count()), "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _documents(rows: list) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True)
    return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                            pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each.

    Per document: its first position in the corpus-wide id sequence, its
    number of ids and their CRC-32, all taken from the files.
    """
    folder = run_folder(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, path, end_id=1)
    # Spark's crc32 reads the same little-endian bytes that the files decode to.
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def crc32_of(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())
