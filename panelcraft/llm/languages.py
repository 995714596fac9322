"""Language identification by compression.

Each language is a few zstandard dictionaries made of raw sample text. A text
is compressed against all of them, and the language whose dictionaries make it
smallest is the prediction; it is marked unreliable when the runner-up comes
close. A dictionary helps most at the start of what is compressed, so long
texts are compressed in blocks, and the margin does not shrink with length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.storage import key_column

LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))
UNKNOWN = "und"
DICTIONARIES = 3  # per language
BLOCK = 4000  # bytes of text compressed at a time


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from every fit."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def letters_only(text: str) -> bytes:
    """Lower-cased text with each run of other ASCII characters as one space."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def blocks(raw: bytes) -> list[bytes]:
    """The whole text in equal parts of at most ``BLOCK`` bytes."""
    size = -(-len(raw) // -(-len(raw) // BLOCK))
    return [raw[at: at + size] for at in range(0, len(raw), size)]


def even_starts(texts: list[bytes], total: int) -> list[bytes]:
    """The starts of all texts that fill ``total`` bytes; short texts leave their rest to the others."""
    starts, room = list(texts), total
    for done, i in enumerate(sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        starts[i] = texts[i][:room // (len(texts) - done)]
        room -= len(starts[i])
    return starts


def language_samples(docs: DataFrame, per_language: int = 100,
                     sample_bytes: int = 39_000) -> dict[str, bytes]:
    """Language -> sample text, from at most ``per_language`` labelled documents.

    The documents are the first by a hash of their id, picked before any text
    is read; the sample takes an even share of each, in the order of the hash.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
              .select("doc_id", "lang", "n").collect())
    if not chosen:
        return {}
    count = Counter(r.lang for r in chosen)
    # Four times the even share, as other documents may be short.
    ids = spark.createDataFrame([(r.doc_id, r.lang, r.n, 4 * sample_bytes // count[r.lang]) for r in chosen],
                                "doc_id long, lang string, n int, share int")
    texts = (docs.join(F.broadcast(ids), ["doc_id", "lang"]).where("text is not null")
             .groupBy("lang", "doc_id", F.expr("substring(text, 1, share)").alias("text"))
             .agg(F.min("n").alias("n")).collect())
    found: dict[str, list[bytes]] = {}
    for row in sorted(texts, key=lambda r: (r.lang, r.n, r.text)):
        found.setdefault(row.lang, []).append(letters_only(row.text))
    return {lang: b" ".join(even_starts(own, sample_bytes - len(own) + 1)) for lang, own in found.items()}


def predict_language(docs: DataFrame, samples: dict[str, bytes],
                     min_margin: float = 0.02) -> DataFrame:
    """Return doc_id, lang_pred, score and reliable for every whole text.

    ``score`` is how much smaller the best dictionary makes the text than the
    second best, as a share (0 to 1); below ``min_margin`` the prediction is
    not ``reliable``. Equal sizes go to the first language by name. A null
    text, a text without letters, or an empty set of samples gives "und".
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard as zstd

        # Small tables: most of the time of a short text goes into setting them up.
        settings = zstd.ZstdCompressionParameters(
            window_log=17, hash_log=13, chain_log=13, search_log=3, min_match=4,
            strategy=zstd.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
        coders = []
        for text in samples.values():
            size = -(-len(text) // DICTIONARIES)
            coders.append([])
            for at in range(0, len(text), size):
                words = zstd.ZstdCompressionDict(text[at: at + size],
                                                 dict_type=zstd.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(compression_params=settings)
                coders[-1].append(zstd.ZstdCompressor(
                    dict_data=words, compression_params=settings).compress)
        names = list(samples)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                raw = letters_only(text)
                if not samples or not (any(c.isalpha() for c in text[:99])
                                       or any(c.isalpha() for c in raw.decode(errors="ignore"))):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                parts = blocks(raw)
                sizes = [sum(len(compress(part)) for compress in own for part in parts) for own in coders]
                best = min(sizes)
                langs.append(names[sizes.index(best)])
                rest = sorted(sizes)[1:] or [best]
                scores.append(1 - best / rest[0])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(langs, pa.string()),
                 pa.array(scores, pa.float64()), pa.array([s >= min_margin for s in scores])],
                ["doc_id", "lang_pred", "score", "reliable"])

    return key_column(docs, "doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, reliable boolean")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all documents, learned without the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = predict_language(docs, language_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
