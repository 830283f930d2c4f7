"""Near-duplicate documents by the share of word shingles they have in common.

Candidates come from one-permutation MinHash: a document's shingle hashes are dealt into
bins by one hash function and each bin keeps its smallest.  An empty bin borrows the value of
the first filled bin in an order of its own (optimal densification), so short texts agree as
often as long ones of the same similarity.  Bands of bins name buckets.  With 32 bands of four,
two documents that share four fifths of their shingles miss each other with a probability of
1 in 20 million.

Each bucket is searched as a star: its hub, the member with the largest share of shingles that
other candidates hold too, is compared with all others on their full sets.  Stars join nearly
all near-duplicates, at one pair a member.  What a star can miss are two members that resemble
each other but not the hub; so the pairs that lie in one bucket and still in different
components are compared as well.  Two facts keep these few, and leave out no link:

* pairs within a component change nothing, and
* a shingle that no other candidate holds cannot be shared, so the numbers of the other
  shingles bound a pair's similarity before any set is read.

Documents with equal sets are folded into one first, so copies cost one row each.

Null texts and texts without words have an empty set and are linked with nothing.  Repeated
rows and rows with a null id are returned one by one; they link others, but a null id never
names a component unless all its ids are null.  An empty table gives no rows, and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import look_up, prepare_session, read_corpus
from orderlake.operators.components import connected_components

SHINGLE_WORDS = 4
#: Percent of all shingles of two documents that both must hold.
LEAST_SHARED = 80
BANDS = 32
BAND_BINS = 4
BINS = BANDS * BAND_BINS
#: For each bin, the order in which it looks for a filled one; a bin looks at itself first.
BORROWING = np.array([np.concatenate([[k], np.random.default_rng(k).permutation(np.delete(np.arange(BINS), k))])
                      for k in range(BINS)])
#: Shingles of the members compared with each other at once; a member counts as this many more.
TILE_WEIGHT = 1 << 19
MEMBER_WEIGHT = 256
#: Shingles compared at once.
COLUMNS = 2048


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct word shingles, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    digest = xxhash.xxh3_64_intdigest
    if len(words) <= shingle_words:
        return np.array([digest(joined)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle_words] + 1])
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())),
                                 np.uint64, len(starts)))


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band for a non-empty, ascending set of hashes."""
    edges = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
    filled = np.diff(np.append(edges, len(shingles))) > 0
    smallest = shingles[np.minimum(edges, len(shingles) - 1)]
    if not filled.all():
        smallest = smallest[BORROWING[np.arange(BINS), filled[BORROWING].argmax(axis=1)]]
    rows = smallest.reshape(BANDS, BAND_BINS).tobytes()
    return np.array([xxhash.xxh3_64_intdigest(rows[at:at + 8 * BAND_BINS], band)
                     for band, at in enumerate(range(0, len(rows), 8 * BAND_BINS))], np.uint64).view(np.int64)


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of (doc_id, text): the size and hash of its shingle set, its buckets, and a hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([bucket_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "buckets"])

    return docs.withColumn("text_key", F.xxhash64("doc_id", "text")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>")


def _shingles(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the given nodes, read again from their texts."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text.as_py(), shingle_words).view(np.int64) for text in texts], pa.list_(pa.int64()))

    own = nodes.select("node", F.col("source.doc_id").alias("own_id"), F.col("source.text_key").alias("own_key"))
    texts = docs.join(own, (F.xxhash64("doc_id", "text") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    return texts.dropDuplicates(["node"]).select("node", sets("text").alias("shingles"))


def _may_link(size_a: Column, common_a: Column, size_b: Column, common_b: Column, least: int) -> Column:
    """Whether two sets can be similar enough, given how many of their shingles occur elsewhere at all."""
    shared = F.least(common_a, common_b)
    return 100 * shared >= least * (size_a + size_b - shared)


def _linked(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    own, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= least * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return pairs.join(own, "a").join(other, "b").filter(similar("set_a", "set_b")).select("a", "b")


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``left`` sets has in common with each other one of the ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = holders[column] > 1
    owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        start, end = np.searchsorted(column, [low, low + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        shared += held[left] @ held[right].T
    return shared


def _links_between_components(members: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Edges (a, b) between components with similar members in one bucket.

    Buckets are cut into tiles of bounded size, and every pair of tiles is a group of its own.
    Buckets of two are decided by their star, and buckets with the same members count once.
    """
    weight = F.sum(F.col("n_shingles") + MEMBER_WEIGHT)
    mixed = (members.groupBy("bucket").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("*").alias("size"),
        F.ceil(weight / TILE_WEIGHT).alias("tiles"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .filter("lowest < highest and size > 2").groupBy("who", "size")
        .agg(F.min(F.struct("bucket", "tiles")).alias("own")).select("own.*"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    dealt = (members.join(mixed, "bucket").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "node", "component"))

    def compare(group: pa.Table) -> pa.Table:
        tiles, parts = group["tile"].to_numpy(), group["component"].to_numpy()
        own = [s.values.to_numpy() for s in group["shingles"]]
        left, right = np.flatnonzero(tiles == group["low"][0].as_py()), np.flatnonzero(tiles == group["high"][0].as_py())
        sizes = np.array([len(s) for s in own])
        shared = _shared(own, left, right)
        near = 100 * shared >= least * (sizes[left, None] + sizes[None, right] - shared)
        x, y = (near & (parts[left, None] != parts[None, right])).nonzero()
        edges = np.unique(np.sort(np.stack([parts[left[x]], parts[right[y]]], axis=1), axis=1), axis=0)
        return pa.table({"a": pa.array(edges[:, 0], pa.int64()), "b": pa.array(edges[:, 1], pa.int64())})

    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_shared: int = LEAST_SHARED,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``; the smallest id reachable names a component.

    Two documents are linked if both hold at least ``least_shared`` percent of the distinct
    shingles found in either.  The buckets are made for 80 percent and more.
    """
    prepare_session(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = _described(texts, shingle_words).checkpoint()
    nodes = (rows.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("source"), F.min("doc_id").alias("first"), F.count("*").alias("copies"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    dealt = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("uses")).filter("uses > 1")
    dealt = dealt.join(shared, "bucket", "left_semi").checkpoint()
    sets = _shingles(texts, nodes.join(dealt.select("node").distinct(), "node"), shingle_words).checkpoint()
    alone = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("holders"), F.min("node").alias("node")).filter("holders = 1")
             .groupBy("node").agg(F.count("*").alias("n_alone")))
    counts = (sets.select("node", F.size("shingles").cast("long").alias("n_shingles")).join(alone, "node", "left")
              .withColumn("n_common", F.col("n_shingles") - F.coalesce("n_alone", F.lit(0))).drop("n_alone")
              .filter(100 * F.col("n_common") >= least_shared * F.col("n_shingles")))
    members = dealt.join(counts, "node").checkpoint()

    hubs = members.groupBy("bucket").agg(
        F.max(F.struct(F.col("n_common") / F.col("n_shingles"), "n_common", "n_shingles", "node")).alias("hub"),
        F.count("*").alias("uses"))
    stars = look_up(members, hubs, "bucket", "uses").filter(F.col("node") != F.col("hub.node")).filter(_may_link(
        F.col("n_shingles"), F.col("n_common"), F.col("hub.n_shingles"), F.col("hub.n_common"), least_shared))
    links = _linked(stars.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct(),
                    sets, least_shared).checkpoint()
    parts = connected_components(links)
    placed = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    others = _links_between_components(placed, sets, least_shared).checkpoint()
    if not others.isEmpty():
        parts = connected_components(links.union(others))

    named = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("uses"))
    known = look_up(named.select("set_key", "copies", "component"), names, "component", "uses").drop("component")
    return look_up(rows.select("doc_id", "n_shingles", "set_key"), known, "set_key", "copies").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's ``documents`` table with its component; the first of each is kept."""
    found = similar_documents(read_corpus(spark, folder))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
