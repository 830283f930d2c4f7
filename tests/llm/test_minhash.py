import random
import re

import numpy as np

from orderlake.llm import minhash
from tests.llm.corpus_rows import documents, odd_texts, sentence
from tests.llm.test_simhash import plain_components


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain_groups(texts):
    """Components by comparing all pairs of full sets."""
    sets = [plain_set(text) for text in texts]
    label = list(range(len(texts)))
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return [len(s) for s in sets], label


def edited_copies(rng, words, copies, most):
    """Made-up near copies of one text, each with up to ``most`` words replaced."""
    for _ in range(copies):
        own = list(words)
        for at in rng.sample(range(len(own)), rng.randint(0, most)):
            own[at] = sentence(rng, 1) + str(rng.randrange(10 ** 6))
        yield " ".join(own)


def check(spark, texts):
    found = {r.doc_id: r for r in minhash.similar_documents(documents(spark, texts).repartition(4)).collect()}
    sizes, groups = plain_groups(texts)
    assert [found[k].n_shingles for k in range(len(texts))] == sizes
    assert [found[k].component_id for k in range(len(texts))] == groups
    return groups


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["A b c d e f", "a B c d e f g", "a b c d e f g h"]
    for _ in range(40):
        words = sentence(rng, rng.randint(3, 300)).split(" ")
        texts += edited_copies(rng, words, rng.randint(1, 4), max(1, len(words) // 25))
    groups = check(spark, texts)
    assert len(set(groups)) < len(texts) - 20


def test_near_copies_that_link_only_some_of_each_other(spark):
    rng = random.Random(6)
    texts = list(edited_copies(rng, sentence(rng, 120).split(" "), 150, 7))
    passage = sentence(rng, 60)
    texts += [f"{passage} {sentence(rng, 20)}" for _ in range(60)]
    chain = sentence(rng, 100).split(" ")
    for step in range(12):
        texts.append(" ".join(chain[3 * step:] + ["end"] * step))
    check(spark, texts)


def test_bins_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for size in (5, 40, 2000):
        agreed = []
        for _ in range(300):
            drawn = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(drawn), np.sort(drawn[:size * 4 // 5])
            agreed.append(np.mean(minhash.bucket_keys(a) == minhash.bucket_keys(b)))
        assert abs(np.mean(agreed) - .8 ** minhash.BAND_BINS) < .08
        assert np.min(agreed) > 0


def test_null_and_repeated_ids(spark):
    text = "one two three four five six"
    rows = [(None, text), (4, text), (4, text), (4, "quite another text it is"), (2, text), (None, None), (9, "")]
    found = minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 3, 2), (4, 3, 2), (4, 3, 2), (4, 2, 4), (2, 3, 2), (None, 0, None), (9, 0, 9)], key=str)


def test_no_documents(spark):
    assert minhash.similar_documents(documents(spark, [])).count() == 0
