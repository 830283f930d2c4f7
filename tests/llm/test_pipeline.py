import random

import numpy as np

import corpus_pipeline
from tests.llm.corpus_rows import odd_texts, sentence


def test_stages_keep_clean_documents_once(spark, scratch):
    rng = random.Random(12)
    item = sentence(rng, 40)
    clean = [sentence(rng, 80) for _ in range(30)]
    # The address is made up for the test.
    texts = odd_texts() + clean + [clean[0], clean[1] + " x", f"{sentence(rng, 50)} {item}", f"{sentence(rng, 70)} write to ann@example.com"]
    rows = [(k, t, "xx", "web", len(t or ""), 0) for k, t in enumerate(texts)] + [(20, clean[20 - len(odd_texts())], "xx", "web", 9, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _found int").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_found"]
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    first, last = len(odd_texts()), len(texts)
    assert set(range(first, last)) <= set(kept["language"]) and not {0, 1, 2, 4, 7} & set(kept["language"])
    assert [k for k in kept["near_duplicates"] if k >= first] == [*range(first, first + 30), last - 2, last - 1]
    assert last - 2 not in kept["decontamination"] and last - 1 in kept["decontamination"]
    assert docs.filter(docs.doc_id == last - 1).collect()[0].text.endswith("write to [EMAIL]")
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept["personal_data"]) and all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)


def test_different_texts_under_one_id_all_stay(spark, scratch):
    rng = random.Random(3)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, d), (7, d), (None, e), (None, a), (None, b + " x"), (9, e)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, key int, `group` int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (5, b), (7, c), (7, d), (9, e)])


def test_missing_languages_are_filled_in(spark, scratch):
    rows = [(k, "the cat and the dog are in the house " * 3 if k % 2 else "le chat et le chien sont dans la maison " * 3,
             None if k > 30 else "en" if k % 2 else "fr") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()
    assert {r.doc_id: r.lang for r in kept} == {k: "en" if k % 2 else "fr" for k in range(40)}


def test_every_text_passes_the_language_model_once(spark, scratch, capsys):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", None), (3, "7", "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "en")]


def test_documents_without_labels_keep_their_text(spark, scratch):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {k for k, t in enumerate(texts) if any(map(str.isalpha, t or ""))}


def test_empty_table_passes_through(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_redaction_learns_from_all_documents(spark, scratch, monkeypatch):
    counted = []

    def fit(rows, features, calibrates, weight):
        counted.append(rows.groupBy().sum(weight).first()[0])
        return lambda data: data.selectExpr("*", "0D as score")

    monkeypatch.setattr(corpus_pipeline.personal_data, "fit_calibrated_trees", fit)
    # The address is made up for the test.
    docs = spark.range(16_000).selectExpr("id as doc_id", "'write to ann@mail.example' as text")
    assert corpus_pipeline.redact_personal_data(spark, docs, scratch).filter("text = 'write to [EMAIL]'").count() == 16_000
    # One half each for two sets of trees.
    assert sum(counted) == 16_000 and all(7_500 < n < 8_500 for n in counted)
