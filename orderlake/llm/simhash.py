"""Near-duplicate documents by SimHash: fingerprints that differ in few bits link their documents.

Equal fingerprints are folded into one first, so copies cost one row.  Two fingerprints
within the radius must agree in all bits of some of a fixed number of bands; fingerprints
that agree in such a pair of bands meet in one tile group.  Within a group they are ordered
by population count and compared tile against tile with exclusive-or and bit counts; tile
pairs whose population counts lie further apart than the radius are skipped, because two
numbers differ in at least as many bits as their counts do.  No link is lost: the bands
only leave out pairs beyond the radius.

A group returns a spanning forest of its links instead of all pairs.  Components are then
joined across groups.  A null text counts as empty; texts without words have fingerprint
zero and are linked like any other.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_corpus
from orderlake.operators.components import connected_components

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
TILE = 512
#: Groups up to this size are compared row against row at rising distance, many groups at once.
SMALL_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; a bit is set if set in over half of the hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle_words] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        own = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(own.view(np.int64))

    return run(text.cast("string"))


def _band_keys(value: Column, most_bits: int) -> Column:
    """Keys of the band pairs: with two bands more than the radius, any two linked values agree in at least two."""
    bands = most_bits + 2
    cuts = [64 * k // bands for k in range(bands + 1)]
    part = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(cuts, cuts[1:])]
    width = max(b - a for a, b in zip(cuts, cuts[1:]))
    return F.array(*[
        F.lit(k << 2 * width).bitwiseOR(F.shiftleft(part[i], width)).bitwiseOR(part[j])
        for k, (i, j) in enumerate(combinations(range(bands), 2))])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect what the given edges connect."""
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]


def _tiled_links(values: np.ndarray, nodes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest of the links within one large group."""
    order = np.argsort(np.bitwise_count(values), kind="stable")
    values, nodes = values[order], nodes[order]
    counts = np.bitwise_count(values).astype(np.int64)
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(0, len(values), TILE):
        own = values[i:i + TILE]
        highest = counts[i:i + TILE][-1]
        found = [(a, b)]
        for j in range(i, len(values), TILE):
            if counts[j] - highest > most_bits:
                break
            near = np.bitwise_count(own[:, None] ^ values[None, j:j + TILE]) <= most_bits
            x, y = _forest(*(nodes[k + at] for k, at in zip((i, j), near.nonzero())))
            found.append((x, y))
        a, b = _forest(*(np.concatenate(x) for x in zip(*found)))
    return a, b


def _group_links(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray,
                 most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest of the links within all groups; rows come ordered by key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = [_tiled_links(values[s:s + n], nodes[s:s + n], most_bits)
             for s, n in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist())]
    ends = np.repeat(np.where(sizes > SMALL_GROUP, 0, starts + sizes), sizes)
    rows = np.arange(len(keys))
    for apart in range(1, SMALL_GROUP):
        rows = rows[rows + apart < ends[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(values[rows] ^ values[rows + apart]) <= most_bits]
        found.append((nodes[near], nodes[near + apart]))
    return _forest(*(np.concatenate(x) for x in zip(*found))) if found else (nodes[:0], nodes[:0])


def fingerprint_links(values: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) that connect all rows whose fingerprints are within ``most_bits``.

    ``values`` holds distinct fingerprints: ``fingerprint`` and ``node`` (long).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is None:
                ready = len(kept[0])
            else:
                kept = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
                # The last group may go on in the next batch.
                ready = int(np.searchsorted(kept[0], kept[0][-1])) if len(kept[0]) else 0
            if ready:
                keys, found, nodes = (k[:ready] for k in kept)
                a, b = _group_links(keys, found.view(np.uint64), nodes, most_bits)
                kept = [k[ready:] for k in kept]
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    keyed = values.select(F.explode(_band_keys(F.col("fingerprint"), most_bits)).alias("key"), "fingerprint", "node")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; the smallest id reachable names a component.

    Fingerprints are signed longs.  Rows with a null id are returned with their fingerprint
    and link others, but never name a component unless all its ids are null.
    """
    marked = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         fingerprints(F.col(text_column), shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    # Fingerprints are the nodes; their components are then named by the smallest document.
    edges = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), most_bits)
    groups = connected_components(edges)
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return (marked.join(named.join(names, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's ``documents`` table with its fingerprint in hexadecimal and its component."""
    found = near_duplicates(read_corpus(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
