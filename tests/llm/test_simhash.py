import random
import re

import numpy as np
import xxhash

from orderlake.llm import simhash
from orderlake.operators.components import connected_components
from tests.llm.corpus_rows import documents, odd_texts, sentence


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(prints, most_bits):
    parent = list(range(len(prints)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most_bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return [root(k) for k in range(len(prints))]


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(40):
        words = sentence(rng, rng.randint(3, 300)).split(" ")
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Other"
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(prints, simhash.MOST_BITS)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[k].fingerprint & (1 << 64) - 1 for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == expected
    assert len(set(expected)) < len(texts)


def test_links_connect_what_all_pairs_connect_in_large_groups():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 3, dtype=np.uint64)
    flips = rng.integers(0, 64, (1500, 3)).astype(np.uint64)
    values = np.unique(np.repeat(centres, 500) ^ np.bitwise_or.reduce(np.uint64(1) << flips, axis=1))
    nodes = np.arange(len(values))
    a, b = simhash._tiled_links(values, nodes, 4)
    label = nodes.copy()
    for _ in range(60):
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
    expected = plain_components([int(v) for v in values], 4)
    assert (label == expected).all()


def test_empty_table_has_no_components(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    path = [(k, k + 1) for k in range(0, 60)] + [(100, 101)]
    found = connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {k: 0 for k in range(61)} | {100: 100, 101: 100}
