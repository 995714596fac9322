"""Phrases whose words occur together far more often than by chance.

Phrases are counted in depth-truncated suffix trees, built over vertical partitions
of the corpus. A suffix is the few words from one position on. Suffixes are dealt to
tasks by their first words, so that each task builds the subtrees of its own prefixes
and no other; a prefix with too many suffixes for one task is split by its next word.
A phrase's count is the total of the leaves below its node.

Prefixes grow only while they are frequent: first single words, then pairs are
counted, and suffixes end where the next pair is rare. Words are known by 64-bit
hashes of language and spelling until the phrases are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.shingles import hashed_words, mix
from panelcraft.llm.storage import run_folder, stored

UNKNOWN = "und"  # stands for a missing language
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [9, 32])
SLICE_BYTES = 1 << 23
FILTER_BITS = 27  # a filter takes 16 MB, whatever the corpus
NO_WORD = 0


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


class Words:
    """All words of some documents: their keys, spellings and where pieces end."""

    def __init__(self, docs: pa.RecordBatch):
        hashes, self.starts, self.ends, bounds, self.data = hashed_words(docs.column("text"), SEPARATORS)
        langs = docs.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
        seeds, *_ = hashed_words(pc.binary_join_element_wise("lang", self.langs, "="), np.zeros(256, bool))
        self.keys = np.maximum(mix(hashes ^ seeds[self.lang]), 1) if len(hashes) else hashes
        marks = np.r_[np.int32(0), np.cumsum(PIECE_ENDS[self.data], dtype=np.int32)]
        together = marks[self.starts[1:]] == marks[self.ends[:-1]]  # the next word is in the same piece
        self.together = np.r_[together, False][: len(hashes)]
        self.together[bounds[1:][bounds[1:] > 0] - 1] = False

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, key) of all neighbours in a piece that are both frequent."""
        known = holds(frequent, self.keys)
        at = np.flatnonzero(self.together & known & np.r_[known[1:], False][: len(known)])
        return at, mix(self.keys[at] + np.uint64(1)) + self.keys[at + 1]


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter has each key; it may hold others too, never fewer."""
    place = mix(keys) >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def key_filter(counts: DataFrame) -> np.ndarray:
    """A bit for every ``key``; tasks set them, the driver receives whole 64-bit words."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = mix(batch.column("key").to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)
            bit = np.uint64(1) << (place & np.uint64(63))
            yield pa.record_batch([pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(bit.view(np.int64))],
                                  ["at", "bit"])

    rows = counts.select("key").mapInArrow(places, "at long, bit long").groupBy("at").agg(F.expr("bit_or(bit)").alias("bits"))
    found = rows.toPandas()  # at most 2^21 rows
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, key, n): every word with its number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part)
            keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
            raw = words.data.tobytes().lower()
            spelled = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            yield pa.record_batch([words.langs.take(pa.array(words.lang[at])), pa.array(spelled, pa.binary()).cast("string"),
                                   pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    return (docs.mapInArrow(count, "lang string, word string, key long, n long")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))


def pair_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(key, n) of every pair of neighbours in a piece, both in the filter ``words``."""
    frequent = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, n = np.unique(Words(part).pairs(frequent.value)[1], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, longest: int) -> DataFrame:
    """(w1, ..., n): suffixes of 2 to ``longest`` words made of pairs in the filter.

    Equal suffixes are counted before they leave the task; shorter ones are
    filled up with ``NO_WORD``.
    """
    filters = docs.sparkSession.sparkContext.broadcast((words, pairs))
    names = [f"w{i + 1}" for i in range(longest)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Words(part)
            at, keys = found.pairs(filters.value[0])
            linked = np.zeros(len(found.keys) + longest, np.int64)
            linked[at[holds(filters.value[1], keys)]] = 1
            more = np.zeros_like(linked)  # words that can follow each position
            for _ in range(longest - 1):
                more[:-1] = linked[:-1] * (1 + more[1:])
            starts = np.flatnonzero(more)
            padded = np.r_[found.keys, np.zeros(longest, np.uint64)]
            rows = [np.where(more[starts] >= i, padded[starts + i], np.uint64(NO_WORD)) for i in range(longest)]
            whole = np.zeros(len(starts), np.uint64)
            for i, column in enumerate(rows):
                whole = mix(whole + column, i + 1)
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            yield pa.record_batch([*(pa.array(column[first].view(np.int64)) for column in rows), pa.array(n)], [*names, "n"])

    return docs.mapInArrow(collect, ", ".join(f"{name} long" for name in names) + ", n long")


def with_prefix_length(found: DataFrame, names: list[str], task_suffixes: int) -> DataFrame:
    """Add ``depth``: how many first words decide the task of a suffix.

    Two do, unless more than ``task_suffixes`` suffixes share them; then one
    more does, and so on.
    """
    # At most a million prefixes can be over the limit, so they can be broadcast.
    limit = max(task_suffixes, found.count() // 1_000_000)
    dealt = found.withColumn("depth", F.lit(2))
    for depth in range(2, len(names)):
        prefix = names[:depth]
        large = (dealt.where(F.col("depth") == depth).groupBy(*prefix).count().where(F.col("count") > limit)
                 .select(*prefix, F.lit(1).alias("split")))
        dealt = (dealt.join(F.broadcast(large), prefix, "left")
                 .withColumn("depth", F.col("depth") + F.coalesce("split", F.lit(0))).drop("split"))
    return dealt


def subtree_totals(found: DataFrame, least: int, task_suffixes: int) -> DataFrame:
    """(words, n): every phrase that at least ``least`` suffixes begin with."""
    names = [c for c in found.columns if c != "n"]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(name).to_numpy() for name in names])
            n, dealt = batch.column("n").to_numpy(), batch.column("depth").to_numpy()
            starts = np.zeros(len(n), bool)
            starts[0] = True
            for depth in range(1, len(names) + 1):  # sorted suffixes: a node's leaves are neighbours
                starts[1:] |= rows[depth - 1, 1:] != rows[depth - 1, :-1]
                nodes = np.flatnonzero(starts)
                leaves = np.add.reduceat(n, nodes)
                # A node may go on in the next batch, or in other tasks if its prefix was split.
                partial = dealt[nodes] > depth
                partial[[0, -1]] = True
                kept = (partial | (leaves >= least)) & (rows[depth - 1, nodes] != NO_WORD) & (depth > 1)
                phrases = rows[:depth, nodes[kept]].T
                yield pa.record_batch([pa.array(list(phrases), pa.list_(pa.int64())), pa.array(leaves[kept])], ["words", "n"])

    tasks = max(1, -(-found.count() // task_suffixes))
    dealt = with_prefix_length(found, names, task_suffixes)
    prefix = F.slice(F.array(*names), F.lit(1), F.col("depth"))
    return (dealt.repartition(tasks, prefix).sortWithinPartitions(*names).mapInArrow(totals, "words array<long>, n long")
            .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, folder: str | None = None,
                 task_suffixes: int = 100_000) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times, each with its score.

    Texts are split at punctuation and line ends, then at spaces and tabs, with
    A to Z lower-cased. Everything is counted per ``lang``; a missing one is
    "und". n is the number of all words, a that of the phrase; l and r are those
    of its two parts at the cut that gives the lowest score,
    floor(1000 * a * n / (l * r)). Phrases that occur only inside one longer
    phrase are left out. Null and empty texts have no words, and repeated rows
    count each time.
    """
    folder = folder or run_folder(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce(docs["lang"], F.lit(UNKNOWN)).alias("lang"), docs["text"])
    every = stored(word_counts(docs), folder, "words")
    words = every.where(F.col("n") >= least)
    known = key_filter(words)
    linked = key_filter(pair_counts(docs, known).where(F.col("n") >= least))
    found = stored(suffixes(docs, known, linked, longest), folder, "suffixes")
    phrases = stored(subtree_totals(found, least, task_suffixes), folder, "counts")

    size = F.size("words")
    inner = lambda at: phrases.where(size > 2).select(F.slice("words", F.lit(at), size - 1).alias("words"), "n")
    covered = inner(1).unionByName(inner(2)).groupBy("words").agg(F.max("n").alias("longer"))
    kept = phrases.join(covered, "words", "left").where("longer is null or longer < n").select("words", F.col("n").alias("a"))

    counts = phrases.unionByName(words.select(F.array("key").alias("words"), "n"))
    part = lambda name, count: counts.select(F.col("words").alias(name), F.col("n").alias(count))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("first", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("rest", F.slice("words", F.col("k") + 1, size))
            .join(part("first", "l"), "first").join(part("rest", "r"), "rest"))
    spelled = (kept.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
               .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
               .select("words", "lang", F.array_join("parts.word", " ").alias("phrase")))
    whole = every.groupBy("lang").agg(F.sum("n").alias("n"))
    wide = lambda name: f"cast({name} as decimal(15, 0))"  # products of three take 36 digits
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    return (cuts.join(spelled, "words").join(whole, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_phrases(phrases: DataFrame, count: int = 2000) -> DataFrame:
    """Each language's first ``count`` phrases by score, then occurrences, then spelling."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    # Short lists first, so that no task ranks all phrases of a large language.
    return (phrases.withColumn("branch", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", rank("lang", "branch")).where(F.col("rank") <= count)
            .withColumn("rank", rank("lang").cast("long")).where(F.col("rank") <= count)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return best_phrases(mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")))
