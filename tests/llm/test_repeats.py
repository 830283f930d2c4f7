import random
from collections import Counter

from orderlake.llm import repeats
from tests.llm.corpus_rows import documents, odd_texts, sentence


def plain_removal(texts, length=repeats.LENGTH):
    """Counts every string of that length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(d)))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def test_same_as_counting_every_string(spark):
    rng = random.Random(4)
    passages = [sentence(rng, n) for n in (20, 24, 28, 33, 60, 200)]
    texts = [t for t in odd_texts() if len(t or "") < 60_000] + ["é" * 150, "ab" * 400, "x" * 199, "y" * 200, "y" * 200]
    for _ in range(60):
        parts = [sentence(rng, rng.randint(0, 60)) for _ in range(3)]
        texts.append(" ".join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    for _ in range(10):
        text = rng.choice(texts[-60:])
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at + rng.randint(0, 3):])
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for k, expected in enumerate(plain_removal(texts)):
        row = found[k]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected, k


def test_empty_table_has_no_repeats(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
