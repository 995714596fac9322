"""Quality selection by importance resampling.

Two generative models of hashed n-grams are fitted: one to texts labelled
good, one to all texts. Their log ratio says how much more often a text like
this is wanted than found. Documents are then drawn without replacement by
adding Gumbel noise to the ratio and keeping the top k, where k is the number
of documents that the labelled texts show to be worth keeping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.shingles import mix, word_hashes
from panelcraft.llm.storage import key_column, run_folder, stored
from panelcraft.llm.toxicity import labelled_texts

BUCKETS = 1 << 16  # for triples of bytes; two more count words, fresh and repeated
FEATURES = BUCKETS + 2
PRIOR = 200.0  # n-grams that the model of all texts lends to that of good ones


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the buckets of its byte triples, and whether each word repeats the last."""
    words, bounds = word_hashes(texts)
    for i, text in enumerate(texts):
        raw = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.uint64)
        triples = raw[:-2] | raw[1:-1] << np.uint64(8) | raw[2:] << np.uint64(16)
        own = words[bounds[i]: bounds[i + 1]]
        yield (mix(triples) % np.uint64(BUCKETS)).astype(np.int64), BUCKETS + (own[1:] == own[:-1])


def count_grams(texts: pa.Array) -> np.ndarray:
    total = np.zeros(FEATURES, np.int64)
    for pair in grams(texts):
        for buckets in pair:
            if len(buckets) > 20_000:
                total += np.bincount(buckets, minlength=FEATURES)
            else:
                np.add.at(total, buckets, 1)
    return total


def count_all(docs: DataFrame) -> np.ndarray:
    """Bucket counts over all texts; a partition shuffles one row per bucket it has seen."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                total += count_grams(batch.column("text").slice(at, 500))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(FEATURES, np.int64)
    counts = (docs.select(docs["text"]).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out[counts["bucket"]] = counts["n"]
    return out


def log_ratios(wanted: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Per bucket, log of its probability in good texts over that in all texts."""
    out = np.zeros(FEATURES)
    for part in (slice(0, BUCKETS), slice(BUCKETS, FEATURES)):
        base = (found[part] + 0.5) / (found[part] + 0.5).sum()
        good = (wanted[part] + PRIOR * base) / (wanted[part].sum() + PRIOR)
        out[part] = np.log(good / base)
    return out


def weights(texts: pa.Array, ratios: np.ndarray) -> list[float]:
    """Mean log ratio of each text's byte triples plus that of its words; 0 without any."""
    return [float(sum(ratios[b].mean() for b in pair if len(b))) for pair in grams(texts)]


def cut_point(good: list[float], bad: list[float]) -> float:
    """The weight that parts labelled texts with the fewest errors, in the widest gap.

    A good text below the cut counts as much as a bad one above it, each by
    its share of its label.
    """
    if not good or not bad:
        return -np.inf
    values = np.unique(good + bad)
    cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2])
    errors = (np.searchsorted(np.sort(good), cuts) / len(good)
              + 1 - np.searchsorted(np.sort(bad), cuts) / len(bad))
    gaps = np.concatenate([[0.0], np.diff(values)])
    return float(cuts[np.lexsort((-gaps, errors.round(3)))[0]])


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by histograms that narrow down to few rows."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = values.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        bins = F.least(F.floor((F.col(column) - low) / step), F.lit(999)) if step else F.lit(0)
        rows = sorted(inside.groupBy(bins.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True)
        for row in rows:
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
    return low


def select_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000, temperature: float = 0.01,
                   seed: int = 1, folder: str | None = None) -> DataFrame:
    """(doc_id, weight) of the documents drawn for their quality.

    ``labels`` has doc_id and quality (1 good, 0 bad); at most ``per_label``
    documents of each label are learned from. The share above the cut that
    parts them sets how many documents are drawn. ``temperature`` scales the
    noise: with a little, only documents near the cut change places. Null and
    empty texts have weight 0. With one label only, every document is drawn.
    """
    folder = folder or run_folder(docs.sparkSession, "quality")
    sample = labelled_texts(docs, labels, "quality", per_label)
    good, bad = (pa.array([t for t, q in sample if q == label], pa.string()) for label in (1, 0))
    ratios = log_ratios(count_grams(good), count_all(docs))
    cut = cut_point(weights(good, ratios), weights(bad, ratios))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([part.column("doc_id"), pa.array(weights(part.column("text"), ratios))],
                                      ["doc_id", "weight"])

    # Noise comes from the id, so a task that runs again draws the same.
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    drawn = stored(key_column(docs, "doc_id", "text").mapInArrow(weigh, "doc_id long, weight double")
                   .withColumn("rank_by", F.col("weight") - temperature * F.log(-F.log(uniform))), folder, "weights")
    k = drawn.where(F.col("weight") >= cut).count()
    if not k:
        return drawn.limit(0).select("doc_id", "weight")
    return drawn.where(F.col("rank_by") >= kth_largest(drawn, "rank_by", k)).select("doc_id", "weight")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents kept for their quality, with their weights."""
    return select_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
