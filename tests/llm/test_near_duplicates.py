import random
import re

from panelcraft.llm.near_duplicates import near_duplicate_report, near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute(rows, size, percent):
    """Set sizes and smallest reachable ids, from all pairs that share a shingle."""
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i in sorted(sets):
        near = {j for s in sets[i] for j in holders.get(s, ())}
        for j in near:
            if find(i) != find(j) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def check(rows, got, size, percent):
    expected = brute(rows, size, percent)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == expected[r.doc_id], r
        assert r.kept == (r.doc_id == r.component_id)


def test_chains_copies_and_odd_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    # Made up for the test: a text that changes a little with every step, so that only
    # neighbours are alike, a large group of near copies, and many texts with one start.
    text, rows = [word() for _ in range(100)], []
    for i in range(60):
        text[rng.randrange(100)] = word()
        rows.append((1000 - i, " ".join(text)))
    base = [word() for _ in range(80)]
    for i in range(150):
        copy = list(base)
        copy[rng.randrange(80)] = word()
        rows.append((2000 + i, " ".join(copy)))
    rows += [(3000 + i, "all of them start alike " + " ".join(word() for _ in range(5))) for i in range(80)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "É a b"),
             (8, "é a b"), (9, "a b c d"), (10, "x " * 50_000), (11, "x x x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, tokens int")
    check(rows, near_duplicates(docs, 3, 85).collect(), 3, 85)
    # Clusters that do not fit one task.
    check(rows, near_duplicates(docs, 3, 85, cluster_documents=40).collect(), 3, 85)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_linked_only_through_their_original(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    # Made up for the test: copies of two texts with four changed words each. Two copies
    # differ too much from each other; only the original, whose id is not the first, joins them.
    rows = []
    for start in (0, 1000):
        base = [word() for _ in range(200)]
        for i in range(600):
            copy = list(base)
            for at in rng.sample(range(200), 4 if i != 300 else 0):
                copy[at] = word()
            rows.append((start + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, 3, 85, cluster_documents=50).collect()
    assert {r.component_id for r in got} == {0, 1000}
    check(rows, got, 3, 85)


def test_chains_in_blocks(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    # Made up for the test: a text that changes a word with every step, so that one group
    # holds texts with nothing in common.
    text, rows = [word() for _ in range(100)], []
    for i in range(400):
        text[rng.randrange(100)] = word()
        rows.append((i * 7919 % 400, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(rows, near_duplicates(docs, 3, 85, cluster_documents=30).collect(), 3, 85)


def test_report_on_tables(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    check(rows, near_duplicate_report(spark, odd).collect(), 3, 85)
