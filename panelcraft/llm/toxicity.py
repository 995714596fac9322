"""Toxicity by a string kernel that tolerates gaps and inserted characters.

Two strings are alike when they share letter triples in order, even with other
characters between; wider triples weigh less. A support vector machine on
that kernel, reduced to a few landmark strings (the Nyström method), judges
the words of a text, and a text is as toxic as its worst word. As the kernel
is a sum over triples, the fitted machine folds into one weight per triple.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.languages import held_out
from panelcraft.llm.storage import key_column

WIDTH = 12  # characters of a string seen at once; longer ones are cut with overlap
START = "\x02"  # marks where a word begins
TRIPLES = [(a, b) for b in range(2, 5) for a in range(1, b)]  # second and third letter's offsets
DECAY = 0.6  # weight of each character that a triple skips
# Letters a to z are 1 to 26, other letters share 27 to 30, a word's start is 31, and
# everything else is a gap.
def _code(point: int) -> int:
    if point == ord(START):
        return 31
    letter = chr(point).lower()[0]
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + point % 4 if letter.isalpha() else 0


CODES = np.array([_code(point) for point in range(0x250)], np.int32)
SPELLED_OUT = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
CACHE = 400_000


def words_of(text: str) -> list[str]:
    """Lower-cased words, with runs of single characters ("b a d s") joined too."""
    words = text.lower().split()
    words += [run.replace(" ", "") for run in SPELLED_OUT.findall(text.lower())]
    return words


def codes_of(strings: list[str]) -> np.ndarray:
    points = np.array(strings, f"U{WIDTH}").view(np.uint32).reshape(len(strings), WIDTH)
    return CODES[np.minimum(points, 0x24F)]


def triples_of(codes: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """(weight, triple numbers, whether all three are letters) for each spacing."""
    for a, b in TRIPLES:
        x, y, z = codes[:, :-b], codes[:, a: WIDTH - b + a], codes[:, b:]
        yield DECAY ** (b - 2), (x << 10) + (y << 5) + z, (x > 0) & (y > 0) & (z > 0)


def kernel_sums(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalized inner product of each string with the triple weights."""
    total, norm = np.zeros(len(codes)), np.full(len(codes), 1e-9)
    for decay, triple, letters in triples_of(codes):
        total += decay * (weights[triple] * letters).sum(1)
        norm += decay**2 * letters.sum(1)
    return total / np.sqrt(norm)


@dataclass
class Model:
    weights: np.ndarray  # per triple
    bias: float
    slope: float  # of the logistic curve that turns the worst word's margin into a score
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        pieces, owner = [START + word[:WIDTH - 1] for word in words], list(range(len(words)))
        for i, word in enumerate(words):
            if len(word) >= WIDTH:
                for at in range(5, len(word) - 5, WIDTH // 2):
                    pieces.append(word[at: at + WIDTH])
                    owner.append(i)
        out = np.full(len(words), -np.inf)
        for at in range(0, len(pieces), 20_000):
            part = kernel_sums(codes_of(pieces[at: at + 20_000]), self.weights) + self.bias
            np.maximum.at(out, owner[at: at + 20_000], part)
        return out

    def score(self, margin: float) -> float:
        return float(1 / (1 + np.exp(np.clip(-(self.slope * margin + self.shift), -50, 50))))


def fit_svm(positive: list[str], negative: list[str], landmarks: list[str]) -> tuple[np.ndarray, float]:
    """(triple weights, bias) of a squared-hinge SVM on landmark features."""
    basis = np.zeros((len(landmarks), 1 << 15))
    codes = codes_of(landmarks)
    norm = np.full(len(landmarks), 1e-9)
    for decay, triple, letters in triples_of(codes):
        for row, t, real in zip(basis, triple, letters, strict=True):
            np.add.at(row, t[real], decay)
        norm += decay**2 * letters.sum(1)
    basis /= np.sqrt(norm)[:, None]
    between = basis @ basis.T
    values, vectors = np.linalg.eigh(between)
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    codes = codes_of(positive + negative)
    features = np.stack([kernel_sums(codes, row) for row in basis], 1) @ root
    features = np.hstack([features, np.ones((len(features), 1))])
    label = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    cost = np.r_[np.full(len(positive), 5.0 / len(positive)), np.full(len(negative), 20.0 / len(negative))]
    solution, ridge = np.zeros(features.shape[1]), 1e-3 * np.eye(features.shape[1])
    for _ in range(30):  # Newton steps on the rows inside the margin
        inside = label * (features @ solution) < 1
        z, c = features[inside], cost[inside, None]
        new = np.linalg.solve(z.T @ (c * z) + ridge, z.T @ (c[:, 0] * label[inside]))
        if np.allclose(new, solution, atol=1e-9):
            break
        solution = new
    return (root @ solution[:-1]) @ basis, float(solution[-1])


def altered(word: str) -> list[str]:
    """The word as it is, with stars between its letters, with one doubled or split off."""
    middle = len(word) // 2
    return [word, "*".join(word), word[:middle] + word[middle - 1:], word[:middle] + "." + word[middle:]]


def typical_stems(sets: list[tuple[set[str], int]]) -> list[str]:
    """Word beginnings that set toxic texts apart: of each, the most telling one."""
    stems = [({w[:n] for w in words for n in range(4, min(len(w), 9) + 1)}, y) for words, y in sets]
    bad = Counter(w for own, y in stems if y for w in own)
    good = Counter(w for own, y in stems if not y for w in own if w in bad)
    n_bad = sum(y for _, y in sets)
    n_good = len(sets) - n_bad

    def telling(stem: str) -> tuple[float, int, str]:
        share = (bad[stem] + good[stem]) / len(sets)
        return ((bad[stem] / n_bad - good[stem] / n_good) / (share * (1 - share)) ** 0.5, len(stem), stem)

    rank = {w: telling(w) for w, n in bad.items() if n >= min(3, n_bad) and n < len(sets)
            and good[w] <= 0.003 * n_good}
    best = Counter(max(own & rank.keys(), key=rank.get, default="") for own, y in stems if y)
    often = [w for w, n in best.items() if w and n >= max(2, 0.01 * n_bad)]
    found = sorted(often or (w for w in best if w))
    return [w for w in found if not any(w.startswith(v) for v in found if v != w)]


def fit_toxicity(texts: list[str], toxic: list[int], landmarks: int = 160) -> Model:
    """Fit on labelled texts.

    A label says only that some sentence is toxic, so the toxic sentences are
    found first: they hold words with a beginning that is typical of toxic
    texts. Those words are the positive strings. All words of clean texts are
    negative; a spread of them is used, and those nearest to the boundary are
    added in further fits. With one label only, scores are constant.
    """
    seen = {t: y for t, y in zip(texts, toxic, strict=True) if t}
    sets = [(set(words_of(t)), y) for t, y in sorted(seen.items())]
    n_bad = sum(y for _, y in sets)
    n_good = len(sets) - n_bad
    stems = typical_stems(sets) if n_bad and n_good else []
    if not stems:
        return Model(np.zeros(1 << 15), 0.0, 0.0, 5.0 if n_bad and not n_good else -5.0)
    clean = sorted(set().union(*(words for words, y in sets if not y)))
    begins = tuple(stems)
    toxic_words = sorted({w for words, y in sets if y for w in words if w.startswith(begins)} - set(clean))
    every = lambda values, n: values[:: max(1, len(values) // n)][:n]
    positive = [START + v for w in stems for v in altered(w)] + [START + w for w in every(toxic_words, 1000)]
    negative = every(clean, 4000)
    anchors = [START + w for w in [*every(stems, landmarks * 3 // 4), *every(negative, landmarks // 4)]]
    model = Model(np.zeros(1 << 15), 0.0, 0.0, 0.0)
    for _ in range(3):
        model.weights, model.bias = fit_svm(positive, [START + w for w in negative], anchors)
        near = np.argsort(-model.margins(clean), kind="stable")[:500]
        negative = sorted({*negative, *(clean[i] for i in near)})
    words = sorted(set().union(*(own for own, _ in sets)))
    margin = dict(zip(words, model.margins(words).tolist(), strict=True))
    worst = np.array([max(map(margin.get, own), default=-10.0) for own, _ in sets])
    label = np.array([y for _, y in sets])
    model.slope, model.shift = 4.0, 0.0
    # Put the curve's 0.3 where most training texts fall on the right side.
    cuts = np.unique(worst)
    cuts = (cuts[1:] + cuts[:-1]) / 2
    if len(cuts):
        order = np.sort(worst[label == 1]), np.sort(worst[label == 0])
        missed = np.searchsorted(order[0], cuts) / n_bad
        alarms = 1 - np.searchsorted(order[1], cuts) / n_good
        error = missed + 2 * alarms
        equal = cuts[error <= error.min() + 1e-12]
        model.shift = float(np.log(0.3 / 0.7) - model.slope * (equal[0] + equal[-1]) / 2)
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text; null and empty texts score near 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words = [set(words_of(t.as_py() or "")) for t in part.column("text")]
                new = list(set().union(*words) - cache.keys())
                cache.update(zip(new, model.margins(new).tolist(), strict=True))
                worst = [max(map(cache.__getitem__, own), default=-10.0) for own in words]
                yield pa.record_batch([part.column("doc_id"), pa.array(map(model.score, worst), pa.float64())],
                                      ["doc_id", "score"])
                if len(cache) > CACHE:
                    cache.clear()

    return key_column(docs, "doc_id", "text").mapInArrow(score, "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str,
                   per_label: int = 2000) -> list[tuple[str | None, int]]:
    """(text, label) of at most ``per_label`` documents of each label, by id hash."""
    spark = docs.sparkSession
    chosen = [(r.doc_id, int(r[column])) for value in (0, 1) for r in
              labels.where((F.col(column) == value) & F.col("doc_id").isNotNull())
              .select("doc_id", column).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()]
    if not chosen:
        return []
    ids = spark.createDataFrame(chosen, "doc_id long, label int")
    found = key_column(docs, "doc_id", "text").join(F.broadcast(ids), "doc_id")
    return [(r.text, r.label) for r in found.collect()]


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    sample = labelled_texts(docs, labels, "toxic")
    model = fit_toxicity([t for t, _ in sample], [y for _, y in sample])
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
