"""SentencePiece encoding that keeps every piece's place in the source.

A text is normalized by replacing, at each position, the longest prefix that
the model's compiled character map knows, and every normalized byte remembers
the source byte it came from. The model then splits the normalized text, and
each piece is projected back to a span of source bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.storage import key_column

SPACE = "▁"  # how pieces spell a space
SPANS = "ids array<int>, begins array<int>, ends array<int>, decoded string"


class CharacterMap:
    """The model's replacement rules: a double-array trie over UTF-8 prefixes.

    The compiled form is the trie's size, its 32-bit units, and the
    replacements as zero-terminated strings that the trie's values point to.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.strings = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """(length, replacement) of the longest known prefix at ``at``, or (0, b"")."""
        def child(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        units, length, value = self.units, 0, 0
        node = child(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= child(unit)
            if unit & 256:
                length, value = i + 1 - at, units[node] & 0x7FFFFFFF
        return length, self.strings[value: self.strings.index(b"\0", value)] if length else b""

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalized bytes, and for each of them and the end the source byte."""
        out, source, at = [], [], 0
        while at < len(text):
            length, new = self.longest(text, at)
            if not length:
                first = text[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = text[at: at + length]
            out.append(new)
            source += [at] * len(new)
            at += length
        return b"".join(out), np.array([*source, len(text)], np.int64)


class PieceEncoder(dict):
    """Encodes texts with one model; as a dict, word -> ids as u32 bytes.

    No piece continues past a following space, so the words of a text can be
    split one by one, and frequent ones are kept.
    """

    LIMIT = 300_000  # words kept; further ones are split each time

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__()
        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = model.normalizer_spec
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix \
                or any(SPACE in p.piece.lstrip(SPACE) or p.type == 4 for p in model.pieces):
            raise ValueError("needs a model with byte fallback, spaces in front of words and "
                             "no pieces that cross words or are defined by the user")
        compiled = spec.precompiled_charsmap
        self.map = CharacterMap(compiled) if compiled else None
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.sizes = np.array([1 if p.type == 6 else len(p.piece.encode())
                               for p in model.pieces], np.int64)
        # The same vocabulary, for text that is already normalized.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.splitter.encode(SPACE + word), "<u4").tobytes()
        if len(self) < self.LIMIT and len(word) <= 64:
            self[word] = ids
        return ids

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Normalized text with spaces as ``SPACE``, and the source byte of each byte."""
        raw = text.encode()
        if self.map:
            raw, source = self.map.normalize(raw)
        else:
            source = np.arange(len(raw) + 1)
        codes = np.frombuffer(raw, np.uint8)
        space = codes == 32
        if self.trim:  # no leading, trailing or repeated spaces
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if keep.any() and space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            codes, space, source = codes[keep], space[keep], np.append(source[:-1][keep], source[-1])
        source = np.append(np.repeat(source[:-1], np.where(space, 3, 1)), source[-1])
        normalized = codes.tobytes().decode(errors="replace").replace(" ", SPACE)
        if self.prefix and normalized:
            normalized, source = SPACE + normalized, np.concatenate([source[:1].repeat(3), source])
        return normalized, source

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the source byte span (begin, end) of each."""
        normalized, source = self.normalize(text)
        if not normalized:
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)
        if normalized[0] == SPACE and SPACE * 2 not in normalized:
            ids = b"".join(map(self.__getitem__, normalized[1:].split(SPACE)))
        else:
            head = re.match(f"[^{SPACE}]*", normalized)[0]
            ids = np.array(self.splitter.encode(head), "<u4").tobytes() + b"".join(
                self[run[1:]] for run in re.findall(f"{SPACE}+[^{SPACE}]*", normalized[len(head):]))
        ids = np.frombuffer(ids, "<i4")
        ends = np.cumsum(self.sizes[ids])
        begins = ends - self.sizes[ids]
        return ids, source[begins].astype(np.int32), source[ends].astype(np.int32)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Every whole text as piece ids with their source spans, and decoded again.

    ``ids`` ends with the model's end id, whose span is empty at the end of
    the text; ``begins`` and ``ends`` are byte offsets into the UTF-8 text. A
    null text counts as empty. Returns doc_id and the columns of ``SPANS``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        end = encoder.library.eos_id()
        for batch in batches:
            for at in range(0, batch.num_rows, 300):
                part = batch.slice(at, 300)
                columns = [[], [], []]
                for text in part.column("text"):
                    text = text.as_py() or ""
                    size = len(text.encode())
                    for column, values, last in zip(columns, encoder.encode(text),
                                                    (end, size, size), strict=True):
                        column.append(np.append(values, np.int32(last)))
                decoded = encoder.library.decode([i.tolist() for i in columns[0]], num_threads=1)
                yield pa.record_batch([part.column("doc_id"), *map(_lists, columns),
                                       pa.array(decoded, pa.string())],
                                      ["doc_id", "ids", "begins", "ends", "decoded"])

    return key_column(docs, "doc_id", "text").mapInArrow(encode, f"doc_id long, {SPANS}")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(np.concatenate(arrays), pa.int32()))


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and the decoded text."""
    return encode_pieces(docs, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the encoded and decoded text of all documents."""
    return piece_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path())
