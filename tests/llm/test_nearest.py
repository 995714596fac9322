import math

from panelcraft.llm.nearest import nearest_report, top_k


def brute(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                            for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_ties_odd_vectors_and_large_components(spark):
    rows = [(i, [1.0, 0.5]) for i in range(12)] + [
        (20, None), (21, []), (22, [None, 1.0]), (23, [math.nan, 1.0]), (24, [math.inf, 0.0]),
        (25, [-0.3, 0.2]), (26, [1.0]), (27, [2.0]), (28, [1e9, -1e9]), (29, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = top_k(vectors.where("vec_id % 5 = 0 or vec_id > 25"), vectors, k=3, query_rows=4, tile_rows=5)
    assert sorted(map(tuple, got.collect())) == brute(rows, [0, 5, 10, 25, 26, 27, 28, 29], 3)
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_report_matches_brute_force(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    got = nearest_report(spark, odd).collect()
    assert sorted(map(tuple, got)) == brute(rows, [i for i, _ in rows if i % 100 == 0], 10)
