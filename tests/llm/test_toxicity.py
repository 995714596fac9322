import random

from panelcraft.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity, toxicity_report


def made_up(n, toxic, seed):
    """Random words; toxic texts hold one of two invented insults."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ba", "lo", "ti", "ne", "sur"], k=k)) for k in (1, 2, 2, 3) for _ in range(9)]
    texts = []
    for _ in range(n):
        text = rng.choices(words, k=30)
        if toxic:
            text.insert(rng.randrange(30), rng.choice(["grumvek", "zorpnit"]))
        texts.append(" ".join(text))
    return texts


def test_inserted_and_split_insults(spark):
    clean, toxic = made_up(60, 0, 1), made_up(30, 1, 1)
    model = fit_toxicity(clean + toxic, [0] * 60 + [1] * 30)
    texts = {1: None, 2: "", 3: made_up(1, 0, 1)[0], 4: "ba GRUMVEK! lo", 5: "ti zorp*nit ne",
             6: "ba g r u m v e k lo", 7: "ti " * 50_000, 8: "ba GRUMVEK! lo"}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double")
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert {i for i, s in got.items() if s >= 0.3} == {4, 5, 6, 8}
    assert all(0 <= s <= 1 for s in got.values())


def test_one_label_and_no_rows(spark):
    assert fit_toxicity(["a b"], [0]).score(1.0) < 0.3
    assert fit_toxicity([], []).score(1.0) < 0.3
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(None, None)], "doc_id long, toxic int")
    assert labelled_texts(docs, labels, "toxic") == []


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").distinct()
    rows = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    alarms = sum(r.predicted for r in rows if not r.toxic)
    assert caught >= 0.8 * sum(r.toxic for r in rows)
    assert alarms <= 0.05 * len(rows)
