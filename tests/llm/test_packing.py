import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from panelcraft.llm.packing import pack_documents, packed_sequences, packing_plan, packing_report, word_ids


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit(lengths, capacity):
    """Free room left in each sequence when pieces are placed one by one."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(room) if free >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


def check_sequences(rows, capacity):
    """Pieces lie in their sequences without gaps; returns the free room of each."""
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    return sorted(capacity - end for end in ends.values())


def test_plan_equals_placing_pieces_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(200):
        capacity = int(rng.integers(1, 40))
        counts = np.r_[0, rng.integers(0, rng.integers(1, 9), capacity)]
        plan, rows = packing_plan(counts, capacity), []
        for length in range(1, capacity + 1):
            for number in range(counts[length]):
                _, first, each, sequence, offset = plan[(plan[:, 0] == length) & (plan[:, 1] <= number)][-1]
                rows.append({"length": length, "sequence_id": sequence + (number - first) // each,
                             "offset": offset + (number - first) % each * length})
        assert check_sequences(rows, capacity) == best_fit([r["length"] for r in rows], capacity)


def test_ids_equal_the_librarys_on_odd_texts():
    words, library = word_ids(vocabulary()), Tokenizer.from_file(vocabulary())
    rnd = random.Random(5)
    parts = [*" \n\tab'.,1é\0\x1c　sS", "  ", "'ll", "ß", "<|endoftext|>", "ʰ", "中", "Word", " word"]
    for text in ["", *("".join(rnd.choices(parts, k=rnd.randrange(14))) for _ in range(20_000))]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_small_capacity_null_repeated_and_long_texts(spark):
    # Made-up documents, with a column named like one of the result.
    rows = [(1, None, 0), (2, "", 0), (3, "one two three", 0), (3, "one two three", 0), (None, "a b c d e", 0),
            (5, "word " * 5000, 0), (6, "x" * 3000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    packed = pack_documents(docs, vocabulary(), end_id=0, capacity=16)
    got = packed.collect()
    assert check_sequences(got, 16) == best_fit([r.length for r in got], 16)
    library = Tokenizer.from_file(vocabulary())
    whole = {5: library.encode("word " * 5000, add_special_tokens=False).ids + [0]}
    pieces = sorted((r for r in got if r.doc_id == 5), key=lambda r: r.piece)
    assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
    assert all(r.length == 16 for r in pieces[1:])
    assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == whole[5]
    joined = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    assert all(joined[r.sequence_id][4 * r.offset: 4 * (r.offset + r.length)] == r.ids for r in got)
    assert pack_documents(docs.limit(0), vocabulary(), end_id=0).count() == 0


def test_report_covers_every_document(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got, library = packing_report(spark, sf0001).collect(), Tokenizer.from_file(vocabulary())
    assert check_sequences(got, 2048) == best_fit([r.length for r in got], 2048)
    crc = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in got}
    for doc_id, text in docs.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        while start < len(ids):
            length = (len(ids) - start - 1) % 2048 + 1
            assert crc.pop((doc_id, start)) == (length, zlib.crc32(ids[start: start + length].tobytes()))
            start += length
    assert not crc
