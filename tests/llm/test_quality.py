import random

from pyspark.sql import functions as F

from panelcraft.llm.quality import kth_largest, quality_report, select_quality


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(3000)] + [0.5] * 50 + [1e9]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 900, len(values)):
        assert kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    # Made up for the test: prose against shouted, marked-up and repeated text.
    good = ["the river runs past the old mill and the town", "she wrote a letter to her brother in the north"]
    bad = ["BUY!! NOW!! BUY!! CHEAP!!", "win win win win win win"]
    rows = [(i, (good + bad)[i % 4] + f" {'.' * (i % 3)}") for i in range(40)] + [(90, None), (91, ""), (91, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(20)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in select_quality(docs, labels).collect()}
    assert {i for i in kept if i < 90} == {i for i in range(40) if i % 4 < 2}
    assert select_quality(docs, labels.limit(0)).count() == len(rows)
    assert select_quality(docs.limit(0), labels).count() == 0


def test_clean_documents_stay(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").distinct()
    kept = quality_report(spark, folder).select("doc_id", F.lit(True).alias("kept"))
    rows = labels.join(kept, "doc_id", "left").collect()
    good = [bool(r.kept) for r in rows if r.quality]
    bad = [bool(r.kept) for r in rows if not r.quality]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.05 * len(bad)
