"""Labels, template and prediction files delivered as CSV."""

import math
import tempfile

import pytest

from panelcraft import jobs
from panelcraft.sources import readers, sinks

# Made-up keys that a careless CSV reader or writer would change.
ODD_KEYS = ["plain", "007", " padded ", "Mixed Case", 'quo"ted', '"all"', "com,ma", "line\nbreak", "car\r\nriage",
            "back\\slash", "naïve 漢字", "", "NaN", "customer_ID", "#hash", None]


def test_keys_and_numbers_come_back_unchanged(spark):
    values = [0.1, -0.0, 1e-300, 1 / 3, math.nan, math.inf, -math.inf, None]
    rows = [(k, values[i % len(values)]) for i, k in enumerate(ODD_KEYS)]
    frame = spark.createDataFrame(rows, "customer_ID string, prediction double").repartition(3)
    path = sinks.write_csv(frame, tempfile.mkdtemp(prefix="run-"))
    got = readers.read_csv(spark, path, frame.schema).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))


def test_columns_are_found_by_name(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/labels.csv"
    with open(path, "w") as out:
        out.write("note,target,customer_ID\nx,1,a\ny,0,b\n")
    assert sorted(map(tuple, readers.read_labels(spark, path).collect())) == [("a", 1), ("b", 0)]
    with pytest.raises(ValueError, match="prediction"):
        readers.read_submission_template(spark, path)


def test_jobs_start_from_csv(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("train_labels", "sample_submission"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.options(**sinks.CSV).csv(f"{folder}/{name}.csv")
    files = spark.read.parquet(f"{sf0001}/prediction_files.parquet")
    for (name,) in files.select("file_name").distinct().collect():
        (files.where(files.file_name == name).drop("file_name")
         .write.options(**sinks.CSV).csv(f"{folder}/prediction_files/{name}.csv"))
    for job in (jobs.clean_labels, jobs.blend_submission, jobs.log_loss):
        same = [sorted(map(repr, job(spark, where).collect())) for where in (folder, sf0001)]
        assert same[0] == same[1] and same[0]
    loaded = jobs.load_csv_inputs(spark, folder)
    assert loaded.count() == (files.select("file_name", "customer_ID").distinct().count() + sum(
        spark.read.parquet(f"{sf0001}/{n}.parquet").select("customer_ID").distinct().count()
        for n in ("train_labels", "sample_submission")))
