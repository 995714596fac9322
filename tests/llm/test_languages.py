from panelcraft.llm.languages import held_out, language_report, language_samples, predict_language


def test_held_out_accuracy_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = language_report(spark, odd)
    rows = got.join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    judged = [r for r in rows if r.held_out and r.lang and r.text and len(r.text) > 60]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    for r in rows:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_no_letters_no_samples(spark):
    # Made up for the test: texts without a letter, in two scripts and none.
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "🙂🙂", "en"),
                                  (5, "Ж", "en"), (6, "same text", "en"), (6, "same text", "en")],
                                 "doc_id long, text string, lang string")
    samples = language_samples(docs.where(~held_out()))
    got = [(r.doc_id, r.lang_pred) for r in predict_language(docs, samples).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (6, "en"), (6, "en")]
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}
    assert predict_language(docs.limit(0), samples).count() == 0


def test_long_texts_stay_reliable(spark, odd):
    docs = spark.read.parquet(f"{odd}/../sf0.01/documents.parquet")
    samples = language_samples(docs.where(~held_out()))
    texts = {}
    for r in docs.where(held_out()).where("lang is not null and text is not null").orderBy("doc_id").collect():
        texts.setdefault(r.lang, []).append(r.text)
    # Made up for the test: all held-out texts of a language as one, repeated in part to 200,000 characters.
    long = [(i, (" ".join(own) * 200)[:200_000], lang) for i, (lang, own) in enumerate(sorted(texts.items()))]
    got = predict_language(spark.createDataFrame(long, "doc_id long, text string, lang string"), samples).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] == [lang for _, _, lang in long]
    assert all(r.reliable for r in got), got


def test_samples_hold_an_even_share_of_all_documents(spark):
    # Made up for the test: 100 long texts, each of one word of its own, and a short one.
    names = [chr(97 + i // 10) + chr(97 + i % 10) * 3 for i in range(100)]
    rows = [(i, f"{name} " * (1000 if i else 10), "en") for i, name in enumerate(names)]
    sample = language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["en"]
    assert len(sample) == 39_000
    held = [sample.count(name.encode()) for name in names]
    assert held[0] == 10 and min(held[1:]) >= 77 and max(held) <= 79
