import random
import re
from collections import Counter

from panelcraft.llm.decontamination import contamination_report, find_contamination


def shingles(words):
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def brute(docs, items, similarity):
    """(doc_id, item_id) of every window alike enough, among those where a shared run is in its place."""
    found, words_of = set(), lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    order = {i: shingles(words_of(t)) for i, t in items if i is not None}
    items = {i: Counter(runs) for i, runs in order.items()}
    for doc_id, text in docs:
        runs = shingles(words_of(text))
        present = set(runs)
        for item_id, own in items.items():
            n = own.total()
            if n and present & own.keys():
                for at in {max(0, p - q) for p, r in enumerate(runs) if r in own for q, s in enumerate(order[item_id]) if s == r}:
                    window = Counter(runs[at:at + n])
                    if (window & own).total() >= similarity * (window | own).total() - 1e-12:
                        found.add((doc_id, item_id))
                        break
    return found


def test_changed_passages_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(12 + i))) for i in range(40)]
    docs = []
    for i in range(120):  # made up for the test: passages with a few changed words, in other words
        passage = items[i % 40][1].split()
        for _ in range(i // 40):
            passage[rng.randrange(len(passage))] = word()
        docs.append((i, " ".join([word() for _ in range(20)] + passage + [word() for _ in range(i % 7)]).title()))
    docs += [(500, None), (501, ""), (502, items[3][1].replace(" ", " -- ")), (503, items[5][1] + " " + items[5][1]),
             (504, "x " * 5000), (None, items[1][1])]
    items += [(90, None), (91, "too short"), (92, items[0][1]), (93, "x x x x x x x x"), (None, "a b c d e f")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, print int")
    bench = spark.createDataFrame([(*d, 1) for d in items], "item_id long, text string, doc_id int")
    got = find_contamination(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == brute([d for d in docs if d[0] is not None], items, 0.8)
    assert next(r for r in got if (r.doc_id, r.item_id) == (0, 0)).first_word == 20
    assert find_contamination(frame, bench.limit(0)).count() == 0
    assert find_contamination(frame.limit(0), bench).count() == 0


def test_report_on_tables(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = {(r.doc_id, r.item_id) for r in contamination_report(spark, odd).collect()}
    assert got == brute(docs, items, 0.8)
