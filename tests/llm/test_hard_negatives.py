import math
import random

import numpy as np

from panelcraft.llm.hard_negatives import hard_negative_report, hard_negatives, hilbert_places, product_bounds


def brute(rows, anchors, count=5, share=80):
    """All (anchor, positive, rank, negative, positive score, negative score) from all pairs."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other)
                        for j, other, w in whole if j != i and len(v) == len(w))
        for p, positive, _ in [s for s in scored if s[2] == label][:count]:
            below = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(i, positive, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(below[:count])]
    return sorted(out)


def test_hilbert_places_are_neighbours_and_each_used_once():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        places = hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_vector_in_between():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-50, 50, (20, 6)), rng.integers(-50, 50, (30, 6))
    least, largest = product_bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= largest).all()


def test_many_small_blocks_ties_and_odd_rows(spark):
    rnd = random.Random(4)
    centres = [[rnd.gauss(0, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, rnd.randrange(3), [round(c + rnd.gauss(0, 0.3), 1) for c in rnd.choice(centres)]) for i in range(400)]
    rows += [(1000, None, [1.0] * 4), (1001, 1, None), (1002, 1, []), (1003, 1, [None, 1.0, 1.0, 1.0]),
             (1004, 1, [math.nan] * 4), (1005, 2, [math.inf] * 4), (None, 1, [1.0] * 4), (1007, 1, [1.0, 2.0]),
             (1008, 1, [1.0, 2.0]), (1009, 2, [1.0, 1.9]), (1010, 1, [0.0] * 4), (1011, 1, [1e10, -1e10, 1.0, 1.0])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, score string")
    anchors = {i for i, _, _ in rows if i is not None and (i % 20 == 0 or i > 999)}
    got = hard_negatives(vectors.where("vec_id % 20 = 0 or vec_id > 999"), vectors, tile_rows=8, block_rows=16, file_blocks=4)
    assert sorted(map(tuple, got.collect())) == brute(rows, anchors)
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_candidates_count_each_and_repeated_anchors_once(spark):
    rows = [(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9]), (3, 1, [0.9])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives(vectors.where("vec_id = 1"), vectors).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 256 * 256, 256 * 230), (1, 2, 2, 3, 256 * 256, 256 * 230)]


def test_report_matches_brute_force(spark, sf001):
    rows = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding)
            for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, hard_negative_report(spark, sf001).collect())) == brute(rows, {i for i, _, _ in rows if i % 100 == 0})
