"""Prepares a document table for training: select, deduplicate, clean, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.decontamination import find_contamination
from panelcraft.llm.near_duplicates import near_duplicates
from panelcraft.llm.pieces import model_path, piece_digests
from panelcraft.llm.quality import select_quality
from panelcraft.llm.secrets import redact_secrets
from panelcraft.llm.storage import run_folder, stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws; the others go."""
    kept = select_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % alike."""
    folder = run_folder(spark, "pipeline")
    extra = stored(near_duplicates(docs, 5, 80, folder).where("not kept").select("doc_id"), folder, "extra")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    folder = run_folder(spark, "pipeline")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), folder=folder)
    leaks = stored(found.select("doc_id").distinct(), folder, "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in the text and n_chars brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece counts and digests of every remaining document."""
    return piece_digests(docs, model_path())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored for the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
