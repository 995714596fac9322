"""Benchmark passages in documents, with built-in functions only.

Only windows that share a run of five words with some item can be alike
enough, so those are cut out of the documents, as long as the item they may
hold. Each window and item gets a SimHash; an index over blocks of its bits
finds every item within the radius, and the exact overlap of the word runs,
counted with repeats, decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.storage import key_column, run_folder, stored

WORDS = 5  # in a shingle
BITS, BLOCKS, RADIUS = 64, 8, 23
BLOCK_BITS = BITS // BLOCKS
# Fingerprints within the radius have a block with at most this many different bits.
FLIPS = RADIUS // BLOCKS
BROADCAST_SHINGLES = 1_000_000


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, the hashes of its runs of five words."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = texts.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
    run = lambda w, i: F.xxhash64(w, *[F.get("words", i + n) for n in range(1, WORDS)])
    count = F.greatest(F.size("words") - (WORDS - 1), F.lit(0))
    return (hashed.withColumn("runs", F.transform("words", run))
            .withColumn("shingles", F.slice("runs", 1, count)).drop("text", "words", "runs"))


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles."""
    def majority(bit: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, bit).cast("int") * 2 - 1)
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), majority)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda whole, bit: whole.bitwiseOR(bit))


def blocks(value: Column) -> Column:
    """(block, bits) of each block of a fingerprint."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda n: F.struct(
        n.alias("block"), F.call_function("shiftrightunsigned", value, n * BLOCK_BITS)
        .bitwiseAND(F.lit(2**BLOCK_BITS - 1)).alias("bits")))


def overlap(a: Column, b: Column) -> Column:
    """Shared over total weight of two shingle lists; a shingle weighs as often as it occurs."""
    times = lambda values, s: F.size(F.filter(values, lambda x: x == s))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       folder: str | None = None) -> DataFrame:
    """Every document and benchmark item whose passage it holds.

    Returns doc_id, item_id, similarity, and the passage's first word and
    length in words; of several passages of an item, the most similar and
    then the first. Null texts and texts under five words match nothing, nor
    do rows without an id. Words are runs of letters and digits in any case.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "decontamination")
    docs = key_column(docs, "doc_id", "text").where("doc_id is not null")
    items = stored(with_shingles(key_column(benchmark, "item_id", "text").where("item_id is not null")).distinct()
                   .withColumn("print", fingerprint(F.col("shingles"))), folder, "items").where("size(shingles) > 0")

    known = items.select(F.size("shingles").alias("length"), F.posexplode("shingles").alias("place", "shingle")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    # Where the item would begin if this shared run has its place in it.
    begins = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("begins")
    # The outer form: the plain one adds a filter that would compute all shingles a second time.
    windows = stored(with_shingles(docs).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle"))
                     .join(known, "shingle").select("doc_id", begins, "length").distinct(), folder, "windows")
    held = stored(windows.select("doc_id").distinct(), folder, "held")
    cut = (with_shingles(docs.join(held, "doc_id")).join(windows, "doc_id")
           .withColumn("own", F.slice("shingles", F.col("begins") + 1, F.col("length"))).drop("shingles"))
    prints = stored(cut.withColumn("own_print", fingerprint(F.col("own"))), folder, "prints")

    variants = [v for v in range(2**BLOCK_BITS) if v.bit_count() <= FLIPS]
    index = (items.select("item_id", "shingles", "print", F.size("shingles").alias("length"),
                          F.inline(blocks(F.col("print"))))
             .withColumn("flip", F.explode(F.array(*map(F.lit, variants))))
             .select("item_id", "length", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"), "print"))
    probes = prints.select("doc_id", "begins", "length", "own_print", F.inline(blocks(F.col("own_print"))))
    near = (probes.join(index, ["length", "block", "bits"])
            .where(F.bit_count(F.col("own_print").bitwiseXOR(F.col("print"))) <= RADIUS)
            .select("doc_id", "begins", "length", "item_id").distinct())
    found = (near.join(prints, ["doc_id", "begins", "length"]).join(items.select("item_id", "shingles"), "item_id")
             .withColumn("similarity", overlap(F.col("own"), F.col("shingles"))).where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("begins")).alias("back"), "length")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"),
        (F.col("best.length") + WORDS - 1).alias("words"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark passages found in the documents."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
