import os

import numpy as np
from tokenizers import Tokenizer

from panelcraft.llm.storage import run_folder
from panelcraft.llm.token_files import (
    crc32_of,
    decode_block,
    encode_block,
    read_token_files,
    token_file_report,
    write_token_files,
)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: punctuation, contractions, case, scripts and specials.
TEXTS = ["", None, "Hello, World!! it's a TEST.", "a\tb c d\ne", "é É ÉTİ ΣΑΣ ß%%%",
         "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "don't!'s 123abc a.b.c ...", "word " * 30_000,
         "日本語 text 🙂🙂", "\x1c\x1f a\x0bb\x0cc", "Hello, World!! it's a TEST."]


def test_block_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    block = encode_block(ranks)
    n, size = np.frombuffer(block[:8], "<u4").tolist()
    control = -(-n // 4)
    assert len(block) == 8 + control + size
    assert (decode_block(n, block[8:8 + control], block[8 + control:]) == ranks).all()


def test_files_hold_the_library_ids(spark):
    rows = [(10 * i, t, "x") for i, t in enumerate(TEXTS)][::-1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    folder = run_folder(spark, "test")
    write_token_files(docs, folder, PATH, end_id=1, shard_ids=20_000)
    tokenizer, start = Tokenizer.from_file(PATH), 0
    got = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[10 * i].ids, "<u4").tolist() == ids, text
        assert got[10 * i].start == start
        start += len(ids)


def test_empty_table(spark):
    folder = run_folder(spark, "test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, PATH, 1)
    assert read_token_files(spark, folder).count() == 0


def test_report_on_tables(spark, odd):
    tokenizer, start = Tokenizer.from_file(PATH), 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in token_file_report(spark, odd).collect()}
    for doc in sorted(docs, key=lambda d: d.doc_id):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        row = got[doc.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32_of(ids))
        start += len(ids)
