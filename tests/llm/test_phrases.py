import random
import re
from collections import Counter

from panelcraft.llm.phrases import best_phrases, mine_phrases, phrase_report


def brute(docs, least, longest=5, count=2000):
    """(lang, rank, phrase, a, l, r, n, score) from counts of all phrases."""
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            counts.update((lang, *own[i: i + m]) for m in range(1, longest + 1) for i in range(len(own) - m + 1))
    often = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 2}
    inside = {part for phrase, a in often.items() for part in (phrase[:-1], (phrase[0], *phrase[2:])) if counts[part] == a}
    rows = []
    for (lang, *own), a in often.items():
        if (lang, *own) not in inside:
            score, _, l, r = min((1000 * a * words[lang] // (counts[lang, *own[:k]] * counts[lang, *own[k:]]), k,
                                  counts[lang, *own[:k]], counts[lang, *own[k:]]) for k in range(1, len(own)))
            rows.append((lang, -score, -a, " ".join(own).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= count:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return out


def test_small_subtrees_overlaps_and_odd_texts(spark):
    rnd = random.Random(8)
    # Made-up words; some phrases repeat whole, one prefix is far more frequent than the rest.
    vocabulary = ["a", "A", "b", "c", "é", "É", "x1", "\x01", "ß", "中"]
    fixed = ["New York City hall", "of the of the of the", "a a a a a a a", "in\tspite  of"]
    docs = [(rnd.choice(["en", "de", None, "und"]),
             "".join(rnd.choice([*vocabulary, *fixed]) + rnd.choice([" ", " ", " ", ", ", "\n", "\t", "!"])
                     for _ in range(rnd.randrange(80)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", " .. "), ("en", "of the " * 3000)]
    table = spark.createDataFrame([(i, *doc, 1) for i, doc in enumerate(docs)], "doc_id long, lang string, text string, n int")
    for least, size in ((5, 20), (12, 100_000)):
        got = best_phrases(mine_phrases(table, least=least, task_suffixes=size), 40).collect()
        assert sorted(map(tuple, got)) == sorted(brute(docs, least, count=40))
    assert mine_phrases(table.limit(0)).count() == 0


def test_report_matches_brute_force(spark, sf001):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, phrase_report(spark, sf001).collect())) == sorted(brute(docs, 100))
