import hashlib

import numpy as np
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from panelcraft.llm.pieces import CharacterMap, PieceEncoder, encode_pieces, model_path, piece_report

# Made up for the test: runs of spaces, marks, scripts, control characters.
TEXTS = ["", None, " ", "   ", "a", "a b", " a  b   c ", "x▁y ▁▁z", "tab\tand\nline\n\n end",
         "日本語🙂 é ﬁ ① Ａ", "a\0b", "<0x41> </s> <s>", "word " * 20_000, "a b"]


def test_ids_spans_and_text_match_the_library(spark):
    library = SentencePieceProcessor(model_file=model_path())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, decoded string")
    for row in encode_pieces(docs, model_path()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text, add_eos=True), text
        assert row.decoded == library.decode(row.ids)
        raw = text.encode()
        # Spans lie side by side and together give the source back.
        assert b"".join(raw[b:e] for b, e in zip(row.begins, row.ends, strict=True)) == raw


def test_character_map_matches_the_library():
    normalizer = SentencePieceNormalizer(rule_name="nfkc")
    model = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    rules = CharacterMap(model.normalizer_spec.precompiled_charsmap)
    text = "ﬁne ①② Ａｂ é ｶﾞ ㍿ ½ plain 한국 🙂"
    got, source = rules.normalize(text.encode())
    assert "▁" + got.decode().replace(" ", "▁") == normalizer.normalize(text)
    assert len(source) == len(got) + 1 and source[-1] == len(text.encode())
    assert (np.diff(source) >= 0).all()


def test_trimmed_spaces():
    encoder = PieceEncoder(model_path())
    encoder.trim = True
    normalized, source = encoder.normalize("  a  b ")
    assert normalized == "▁a▁b"
    assert source.tolist() == [2, 2, 2, 2, 3, 3, 3, 5, 7]
    assert encoder.normalize("   ")[0] == ""


def test_report_on_tables(spark, odd):
    library = SentencePieceProcessor(model_file=model_path())
    docs = {r.doc_id: r.text or "" for r in
            spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    got = piece_report(spark, odd).collect()
    assert len(got) == len(docs)
    for row in got:
        ids = library.encode(docs[row.doc_id], add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
