"""Jobs over tables stored as folders, and over tables that change in place."""

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcraft import jobs


@pytest.fixture
def folder(odd):
    """The odd tables, with the statement feed as a folder of two files."""
    root = Path(tempfile.mkdtemp(prefix="run-"))
    for name in ("train_labels", "test_statements"):
        shutil.copy(f"{odd}/{name}.parquet", root)
    feed = pq.read_table(f"{odd}/train_statements.parquet")
    (root / "train_statements.parquet").mkdir()
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), root / "train_statements.parquet/part-0.parquet")
    pq.write_table(feed.slice(half), root / "train_statements.parquet/part-1.parquet")
    return str(root)


def test_streams_read_folder_tables(spark, odd, folder):
    ids = lambda df: df.select("statement_id").distinct().count()
    stmts, _ = jobs.train_statements(spark, odd)
    assert ids(jobs.stream_statement_ingest(spark, folder)) == ids(stmts.where("customer_ID is not null"))
    customers = stmts.where("customer_ID is not null").select("customer_ID").distinct().count()
    assert jobs.stream_customer_summary(spark, folder).count() == customers


def test_features_follow_replaced_input(spark, folder):
    first = jobs.train_feature_table(spark, folder, reuse=True)
    assert jobs.train_feature_table(spark, folder, reuse=True).inputFiles() == first.inputFiles()
    part = Path(folder) / "train_statements.parquet/part-1.parquet"
    feed = pq.read_table(part)
    pq.write_table(feed.slice(0, feed.num_rows // 4), part)
    stmts, _ = jobs.train_statements(spark, folder)
    left = stmts.where("customer_ID is not null").select("customer_ID").distinct().count()
    again = jobs.train_feature_table(spark, folder, reuse=True)
    assert again.count() == left
    assert again.inputFiles() != first.inputFiles()


def test_fold_scores_agree_with_single_fold_scores(spark, odd):
    rows = jobs.fold_score_report(spark, odd).collect()
    scored = jobs._oof_scored(spark, odd).where("file_name = 'oof_a'")
    folds = spark.read.parquet(f"{odd}/cv_folds.parquet").select("customer_ID", "fold").distinct()
    sizes = {r.fold: r.n for r in scored.join(folds, "customer_ID").groupBy("fold").agg(F.count("*").alias("n")).collect()}
    own = [r for r in rows if r.model_name == "model_a"]
    assert {r.fold: r.customers for r in own if r.customers} == sizes
    logged = [r.logged_score for r in own if r.logged_score is not None]
    cv = {r.model_name: r.cv_score for r in jobs.cv_score(spark, odd).collect()}
    assert cv["model_a"] == pytest.approx(sum(logged) / len(logged))
