import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import decontamination, language, quality, toxicity
from orderlake.llm.decontamination import ItemIndex, benchmark_leaks, words_of
from tests.llm.corpus_rows import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_held_out_languages_are_told(spark, folder):
    found = language.predict_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()[0][0]
    assert right > 0.95


def test_odd_texts_get_a_language_or_none(spark):
    rng = random.Random(1)
    labelled = spark.createDataFrame(
        [(k, sentence(rng, 30) if k % 2 else sentence(rng, 30).replace("a", "ö"), "xx" if k % 2 else "yy") for k in range(60)],
        "doc_id long, text string, lang string")
    for model in (language.fit_language_model(labelled), language.fit_language_model(labelled.limit(0))):
        texts = odd_texts()
        rows = documents(spark, texts).select("doc_id", language.language(model, F.col("text")).alias("l")).collect()
        for row in rows:
            letters = any(map(str.isalpha, texts[row.doc_id] or ""))
            assert row.l.lang in ({"xx", "yy"} if letters and model.families else {"und"}) and 0 <= row.l.score <= 1


def test_held_out_toxic_texts_are_found(spark, folder):
    found = toxicity.predict_toxicity(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    seen = Counter((r.toxic, r.predicted) for r in found.collect())
    assert seen[1, 1] >= 0.7 * (seen[1, 0] + seen[1, 1]) and seen[0, 1] <= 0.05 * (seen[0, 0] + seen[0, 1])


def test_toxicity_of_odd_texts_without_labels(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_lexicons_equal_plain_counts(spark):
    rng = random.Random(6)
    # Made-up words; label 1 favours the first ones.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60)]
    rows = [(k % 2, k % 3 // 2, " ".join(rng.choices(words[:20] if k % 3 == 2 else words[10:], k=6)).upper()) for k in range(400)]
    rows += [(0, 1, None), (1, 0, "")]
    found = toxicity.learn_lexicons(spark.createDataFrame(rows, "half int, label int, text string"), 0.02)
    for halves, lexicon in zip(((0,), (1,), (0, 1)), found):
        texts = [(label, {k for w in (text or "").lower().split() for k in ([w, w[:5] + "-", w[:4] + "-"] if len(w) > 5 else [w])})
                 for half, label, text in rows if half in halves]
        toxic, other = ([keys for own, keys in texts if own == label] for label in (1, 0))
        plain = {}
        for key in set().union(*toxic):
            n = sum(key in keys for keys in toxic)
            ratio = n / len(toxic) / ((sum(key in keys for keys in other) + 0.5) / (len(other) + 1))
            if n >= max(3, 0.02 * len(toxic)) and ratio >= 4:
                plain[key] = pytest.approx(ratio)
        assert plain and lexicon == plain


def test_features_of_a_worked_text():
    measure = toxicity.TextFeatures({"fool": 30.0, "silly": 5.0})
    # Made-up text: 6 words (the digit splits "st" and "pid"), one strong and one weak word near "you".
    values = dict(zip(toxicity.FEATURES, measure("YOU silly fool! sooo st0pid")))
    assert values == pytest.approx({"strong": 1, "strong_share": 1 / 6, "weak_share": 1 / 6, "near_you": 2 / 6, "capitals": 1 / 6,
                                    "marks": 1 / 27, "stretched": 1 / 6, "disguised": 1 / 6})
    assert measure(None) == measure("") == [0.0] * 8


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(inside))


def test_measures_as_counted_plainly():
    rng = random.Random(6)
    texts = [t for t in odd_texts() if len(t or "") < 1000] + [
        "".join(rng.choices(["a", "b", "c", " ", " ", " ", "\n", "#", "é\xa0", "\x1c", "\t"], k=rng.randint(1, 120))) for _ in range(300)]
    for text in texts:
        assert quality.measure(text)[:5] == plain_measures(text), repr(text)


def test_votes_decide_without_all_rules_passing():
    patterns = np.array([[0, 0, 1, 1], [-1, 0, 0, 0], [-1, -1, 0, 0], [-1, 0, 1, 1], [0, 0, 0, 0]])
    good = quality.estimate(patterns, np.array([900.0, 40, 30, 5, 10]))
    assert good[0] > 0.9 and good[1] < 0.5 and good[2] < 0.1 and good[3] > 0.5 and good[4] == 0.5


def test_a_good_text_may_have_one_defect(spark):
    rng = random.Random(13)
    prose = lambda n: " ".join(f"The {sentence(rng, 4)} of the {sentence(rng, 4)} and {sentence(rng, 3)}." for _ in range(n))
    capitals = " ".join(w.upper() if k % 2 else w for k, w in enumerate(prose(40).split(" ")))
    listed = lambda: " | ".join(w for w in sentence(rng, 300).split(" ") if len(w) > 6)
    texts = [prose(rng.randint(10, 60)) for _ in range(60)] + [listed() for _ in range(8)]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(spark, [capitals, listed(), *texts])).collect()}
    assert rows[0].n_upper >= 0.3 * rows[0].word_chars and rows[0].kept
    assert not rows[1].kept and all(rows[k].kept for k in range(2, 62))


def test_quality_of_odd_texts(spark):
    rows = quality.judge_quality(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts()) and not any(r.kept and r.base_failed for r in rows)
    assert quality.judge_quality(documents(spark, [])).count() == 0


def test_leaks_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    items = [(k, sentence(rng, rng.randint(15, 60))) for k in range(80)] + [(80, None), (81, ""), (82, "ren tu")]
    texts = odd_texts()
    expected = set()
    for k in range(120):
        words = sentence(rng, rng.randint(0, 400)).split(" ")
        if k % 2:
            item, passage = items[rng.randrange(80)]
            at = rng.randint(0, len(words))
            words[at:at] = passage.upper().split(" ")
            expected.add((len(texts), item))
        texts.append(" ".join(words))
    items += [(83, "日本の首都はどこですか？"), (84, "首都"), (85, "ประเทศไทยมีกี่จังหวัด"), (86, "“vel” – dor")]
    for item, text in ((83, "彼は「日本の首都はどこですか？」と聞いた。"), (85, "ถามว่าประเทศไทยมีกี่จังหวัดครับ"), (84, "東京は首都です。"),
                       (86, "首 pin “vel” – dor gra")):
        expected |= {(len(texts), item)} | ({(len(texts), 84)} if "首都" in text else set())
        texts.append(text)
    expected |= {(k, 82) for k, t in enumerate(texts) if " ren tu " in f" {(t or '').lower()} "}
    leaks = benchmark_leaks(spark.createDataFrame(items, "item_id long, text string"), F.col("text"))
    found = {(r.doc_id, r.item_id) for r in documents(spark, texts).select("doc_id", F.explode(leaks).alias("l"))
             .select("doc_id", "l.item_id").collect()}
    assert found == expected and {82, 83, 84, 85, 86} <= {item for _, item in found}


def test_retrieval_skips_no_item_above_its_threshold():
    rng = random.Random(9)
    index = ItemIndex([(k, sentence(rng, rng.randint(5, 40))) for k in range(150)])
    for _ in range(200):
        passage = words_of(sentence(rng, 30)) + rng.choice(index.words)[:rng.randint(3, 40)]
        terms = np.unique([index.terms[w] for w in passage if w in index.terms])
        plain = {}
        for term in terms:
            for at in range(index.first[term], index.first[term + 1]):
                plain[index.item[at]] = plain.get(index.item[at], 0.0) + index.impact[at]
        expected = {int(k) for k, score in plain.items() if score >= index.threshold[k] - 1e-9}
        assert {k for k, _ in index.retrieve(terms)} == expected


def test_long_texts_are_searched_in_slices(monkeypatch):
    rng = random.Random(37)
    items = [(k, sentence(rng, rng.randint(10, 40))) for k in range(300)]
    planted = rng.sample(range(300), 60)
    text = " ".join(sentence(rng, rng.randint(0, 200)) + " " + items[k][1] for k in planted)
    index = ItemIndex(items)
    whole = index.leaks(text)
    assert {m["item_id"] for m in whole} >= set(planted)
    for cells in (1, 100, 1000):
        monkeypatch.setattr(decontamination, "SLICE_CELLS", cells)
        assert index.leaks(text) == whole
