"""Documents packed into training sequences of a fixed number of tokens.

Best-fit decreasing: pieces are placed from long to short, each into the fullest
sequence that still has room. Which sequence that is depends on lengths alone, so
the plan is made from the number of pieces of each length: a segment tree over
free room finds the tightest open sequences, and equal pieces are placed together.
The plan has a few rows per length, whatever the number of documents, and equals
placing the pieces of the whole corpus one by one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.storage import key_column, run_folder, stored
from panelcraft.llm.token_files import WordIds

WHITE_RUNS = re.compile("([ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,})")
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, place long"


class SpacedWordIds(WordIds):
    """Word with the space before it -> its ids, for byte-level vocabularies.

    Their tokens never cross from a word into white space, and of a run of white
    space only a last space joins the word after it, so texts are cut there.
    Plain words skip the tokenizer's pattern; all others take its whole path.
    """

    TAIL = ".,!%$*#&|;:?"

    def __init__(self, path: str, kind: str = "<u4"):
        super().__init__(path, kind)
        # Tokens matched before all others, and the character used for cutting.
        self.marks = ["\0", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]

    def __missing__(self, word: str) -> bytes:
        base = word.rstrip(self.TAIL)
        letters = base[1:] if base[:1] == " " else base
        if base != word and letters:
            ids = self[base] + self[word[len(base):]] if letters.isalpha() else self._whole(word)
        elif letters.isalpha() and letters.isascii():
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(base.replace(" ", "Ġ"))]).tobytes()
        elif letters.isalpha() and max(letters) < "ɐ":
            ids = self._plain(base)
        else:
            ids = self._whole(word)
        if len(self) < self.LIMIT and len(word) <= 64:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(mark in text for mark in self.marks):
            return self._whole(text)
        out, lead, (first, *rest) = [], "", WHITE_RUNS.split(text)
        for run, chunk in zip(["", *rest[::2]], [first, *rest[1::2]], strict=True):
            if run and chunk:
                out.append(self[run[:-1]])
                lead = run[-1]
            elif run:
                lead = run
            marked = (lead + chunk).replace(" ", "\0 ").replace("\n", "\0\n\0") if chunk else lead
            out += map(self.__getitem__, marked.split("\0"))
        return b"".join(out)


@lru_cache(1)
def word_ids(path: str) -> SpacedWordIds:
    """One table of known words per Python worker, kept from task to task."""
    return SpacedWordIds(path, "<u4")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every whole text as token ids with ``end_id``, in pieces of at most ``capacity``.

    Longer documents are cut so that only their first piece is shorter. ``ids``
    are little-endian unsigned 32-bit; ``place`` numbers the pieces of equal
    length within the partition ``part``. A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                rows, ids = [], []
                for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text"), strict=True):
                    whole = words.encode(text.as_py()) + end
                    start, total, piece = 0, len(whole) // 4, 0
                    while start < total:
                        length = (total - start - 1) % capacity + 1
                        rows.append((doc_id, piece, start, length, part, seen[length]))
                        ids.append(whole[4 * start: 4 * (start + length)])
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                doc_ids, pieces, starts, lengths, parts, places = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int32()), pa.array(ids, pa.binary()), pa.array(parts, pa.int32()),
                     pa.array(places, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return key_column(docs, "doc_id", "text").mapInArrow(cut, PIECES)


class OpenRuns:
    """Runs of open sequences by free room, with a segment tree to find the tightest."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = np.zeros(2 * self.leaves, bool)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.runs.get(room))
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, least: int) -> int | None:
        """The smallest free room of at least ``least`` that an open sequence has."""
        node = least + self.leaves
        if self.filled[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Sorted rows of (length, first, each, sequence, offset): from the ``first``-th piece
    of that length on, every ``each`` pieces share a sequence, the first being
    ``sequence``, and lie one after the other from ``offset``.
    """
    plan, free, opened = [], OpenRuns(capacity), 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        placed, total = 0, int(counts[length])
        while placed < total:
            room = free.tightest(length)
            if room is None:
                room = capacity
                first, count = opened, -(-(total - placed) // (capacity // length))
                opened += count
            else:
                first, count = free.take(room)
            each = min(room // length, total - placed)
            used = min(count, (total - placed) // each)
            plan.append((length, placed, each, first, capacity - room))
            free.add(room - each * length, first, used)
            if room < capacity:
                free.add(room, first + used, count - used)
            else:
                opened -= count - used
            placed += used * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def stored_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                  folder: str | None = None) -> DataFrame:
    """``token_pieces``, written once: planning and placing read them again."""
    return stored(token_pieces(docs, tokenizer_path, end_id, capacity),
                  folder or run_folder(docs.sparkSession, "packing"), "pieces", compression="zstd")


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, by best-fit decreasing.

    The number of pieces of each length in earlier partitions travels to the
    rows in a join, so leave ``ids`` out beforehand where they aren't needed.
    """
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = packing_plan(counts, capacity)
    # Piece numbers stay far below 2^40, so one sorted key finds a piece's row.
    places = pieces.sparkSession.sparkContext.broadcast(((plan[:, 0] << 40) + plan[:, 1], plan))

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, plan = places.value
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 40) + number, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (number - first) // each,
                             "offset": offset + (number - first) % each * length})

    at = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("place") + F.col("before"))
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    return pieces.join(before, ["part", "length"]).withColumn("at", at).select(*kept, "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   folder: str | None = None) -> DataFrame:
    """All documents in as few sequences of ``capacity`` tokens as best-fit decreasing needs.

    Returns the pieces of ``token_pieces`` (doc_id, piece, start, length, ids) with
    ``sequence_id`` and ``offset``, the piece's place there; a sequence has no gaps.
    Repeated rows are packed each on their own, null ids stay null, and an empty
    table gives no pieces.
    """
    return place_pieces(stored_pieces(docs, tokenizer_path, end_id, capacity, folder), capacity)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed pieces joined to whole sequences, at most one capacity each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, end_id=0)
    return place_pieces(pieces.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "part", "place"))
