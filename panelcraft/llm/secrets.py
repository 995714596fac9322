"""Secrets in text: known patterns, and literals assigned to sensitive names.

Besides fixed patterns, texts are read as source or configuration: every
assignment (``name = "value"``, ``"name": value``, ``name => 'a' + 'b'``) gives
a name and its literals, constants are followed to where they are used, and a
literal counts as a secret when the names it is given to are sensitive and it
looks like a credential rather than a word or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.storage import key_column

KINDS = ["assign", "access", "hex", "literal"]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

OPERATOR = re.compile(r":=|=>|[:=]")
NAME_BACKWARDS = re.compile(r"""[ \t]*["'\]]*([\w.-]+)""")
LITERAL = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|\$?\{?([^\s"'{},;()]+))\}?""")
PLUS = re.compile(r"[ \t]*(?:\+|\.\.)[ \t]*\n?")
# How strongly a word in a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0,
             "token": 0.9, "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.7,
             "private": 0.6, "key": 0.5, "signature": 0.6, "bearer": 0.9, "api": 0.3,
             "access": 0.3, "encryption": 0.4}
HARMLESS = {"public", "url", "uri", "path", "file", "name", "type", "count", "length", "size",
            "id", "field", "header", "expiry", "ttl"}
PLACEHOLDER = re.compile(r"(?i)^(x+|\*+|\.+|changeme|placeholder|example|none|null|true|false|your.*|<.*>|test)$")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """How sensitive a name is, 0 to 1, from the words it is made of."""
    words = {w.lower() for w in NAME_WORDS.findall(name)}
    if words & HARMLESS:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in words))


def literal_score(value: str, counts: Counter | None = None) -> float:
    """How much a literal looks like a credential, 0 to 1.

    With the ``counts`` of a long literal's characters, ``value`` may be its ends.
    """
    counts = Counter(value) if counts is None else counts
    n = sum(counts.values())
    if n < 6 or " " in counts or PLACEHOLDER.match(value):
        return 0.0
    bits = -sum(c / n * math.log2(c / n) for c in counts.values())
    mixed = any(c.isdigit() for c in counts) + any(c.isalpha() for c in counts)
    return min(1.0, bits / 3.5) * (1.0 if mixed == 2 else 0.7)


def name_before(text: str, start: int, end: int) -> str | None:
    """The whole name that ends before the operator at ``end``, if one does after ``start``."""
    width = 100
    while True:
        begin = max(start, end - width)
        name = NAME_BACKWARDS.match(text[begin:end][::-1])
        cut_off = name.end() == end - begin if name else not text[begin:end].strip(" \t\"']")
        if begin == start or not cut_off:
            return name[1][::-1] if name else None
        width *= 4


def assignments(text: str) -> list[tuple[str, list[tuple[int, int] | int], tuple[int, int] | None]]:
    """(name, parts, word) of every assignment, in text order.

    A part is the span of a literal, or the index of the assignment that gives
    a constant its value: the last one before its use, or else the first one
    after it. ``word`` is the span of a first value without quotes.
    """
    read, last, first, after = [], {}, {}, 0
    for op in OPERATOR.finditer(text):
        if op.start() < after:
            continue  # inside the literal of the assignment before
        name = name_before(text, after, op.start())
        if not name:
            continue
        parts, word, end, at = [], None, 0, op.end()
        valued = False
        while part := LITERAL.match(text, at):
            group = part.lastindex
            at = part.end()
            if group is None:
                break
            if group < 3:
                parts.append(part.span(group))
                valued, end = True, part.end(group)
            elif part[3] in last:
                parts.append(last[part[3]])
                valued = True
            else:
                parts.append(part[3])  # perhaps a constant that comes later
                if not valued:
                    valued, word, end = True, part.span(3), part.end(3)
            plus = PLUS.match(text, at)
            if not plus or not plus[0].strip():
                break
            at = plus.end()
        if valued:
            last[name] = len(read)
            first.setdefault(name, len(read))
            after = max(op.end(), min(at, end))
            read.append((name, parts, word))
    for i, (_, parts, word) in enumerate(read):
        given = [first.get(p, i) if isinstance(p, str) else p for p in parts]
        parts[:] = [word if g == i else g for n, g in enumerate(given) if g != i or word and n == 0]
    return read


def constant_values(text: str, read: list, wanted: list[int]) -> dict[int, tuple[str, Counter]]:
    """Ends and character counts of the values of assignments, constants put in.

    Each constant is worked out once, after those it is made of, however many
    names lead to it. Counts take the place of the text, which could double
    with every line.
    """
    order, seen, values = [], set(), {}
    ahead = [(i, False) for i in reversed(wanted)]
    while ahead:
        i, complete = ahead.pop()
        if complete:
            order.append(i)
        elif i not in seen:
            seen.add(i)
            ahead.append((i, True))
            ahead += [(p, False) for p in read[i][1] if isinstance(p, int)]
    for _ in range(2):  # the second time for names that lead back to themselves
        circular = False
        for i in order:
            parts = read[i][1]
            circular |= any(isinstance(p, int) and p not in values for p in parts)
            known = [(text[slice(*p)], None) if isinstance(p, tuple) else values.get(p, ("", {})) for p in parts]
            if len(known) == 1 and known[0][1]:
                values[i] = known[0]
                continue
            counts = Counter()
            for value, given in known:
                counts.update(value if given is None else given)
            ends = "".join(value if len(value) <= 64 else value[:63] + value[-1] for value, _ in known[:64] + known[64:][-1:])
            values[i] = ends if len(ends) <= 64 else ends[:63] + ends[-1], counts
        if not circular:
            break
    return values


def assigned_secrets(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of literals that sensitive names are given, directly or through constants."""
    read, found, marked = assignments(text), set(), set()
    scores = {i: score for i, (name, _, _) in enumerate(read) if (score := name_score(name)) >= threshold}
    values = constant_values(text, read, list(scores))
    for i, score in scores.items():
        word = read[i][2]
        if not values[i][1] and word:  # names that only stand for each other
            if score * literal_score(text[slice(*word)]) >= threshold:
                found.add(word)
        elif score * literal_score(*values[i]) >= threshold:
            ahead = [i]
            while ahead:
                part = ahead.pop()
                if isinstance(part, tuple):
                    found.add(part)
                elif part not in marked:
                    marked.add(part)
                    ahead += read[part][1]
    return sorted(found)


def uncovered(spans: list[tuple[int, int]], others: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The sorted ``spans`` that lie within none of ``others``, in one pass over both."""
    others, at, reach = sorted(others), 0, -1
    for begin, end in spans:
        while at < len(others) and others[at][0] <= begin:
            reach = max(reach, others[at][2])
            at += 1
        if end > reach:
            yield begin, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, sorted; kinds are indexes into ``KINDS``.

    Matches of the patterns never overlap within a kind; literals that a
    pattern match covers already are left to it.
    """
    lower = text.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(b, 3, e) for b, e in uncovered(assigned_secrets(text), spans) if e > b]
    return sorted(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets): all secrets of every whole text, in text order.

    ``secrets`` is an array of kind, start and end, in code points with the
    end exclusive; empty for null texts and texts without secrets.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": b, "end": e}
                      for b, k, e in find_secrets(t.as_py() or "")] for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)],
                                  ["doc_id", "secrets"])

    return key_column(docs, "doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mask``; null stays null."""
    if text is None:
        return None
    out, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``; all other columns as they are."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py()) for t in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets by kind, their positions, and a digest of the pattern matches."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.kind != "literal")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
