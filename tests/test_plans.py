"""Plan shape: no Python in the hot path, one wide exchange, pushed filters."""

from panelcraft import jobs
from panelcraft.operators import metrics, ranking


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dates_are_parsed_once_per_statement_not_per_value(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(jobs.middle_statements(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    after, generator, before = plan.partition("Generate ")
    assert generator and "regexp_replace" in before and "regexp_replace" not in after


def test_metrics_do_not_rank_in_one_task(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(jobs.lorenz_curve(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_scans_prune_columns(spark, sf0001):
    plan = physical(jobs.statement_counts(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("P_2" not in line for line in scans)


def test_ranking_reads_its_source_once(spark, sf0001, monkeypatch):
    writes = []
    store = ranking.stored_rows
    count = lambda df: writes.append(df) or store(df)
    monkeypatch.setattr(ranking, "stored_rows", count)
    monkeypatch.setattr(metrics, "stored_rows", count)
    for job, source in ((jobs.rank_score, "prediction_files"), (jobs.customer_codes, "train_statements")):
        writes.clear()
        assert source not in physical(job(spark, sf0001))  # everything after the one write reads the stored rows
        assert len(writes) == 1 and physical(writes[0]).count(f"{source}.parquet") == 1
