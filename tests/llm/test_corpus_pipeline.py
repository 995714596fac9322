from corpus_pipeline import STAGES, run


def test_stages_on_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left, columns, size = docs, docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, odd)
        assert left.columns == columns
        assert 0 < left.count() <= size
        size = left.count()
    result = run(spark, odd)
    assert result.count() == size
    assert result.select("doc_id").distinct().count() == size
