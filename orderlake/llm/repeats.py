"""Byte strings that occur more than once in a corpus, found by merging Burrows-Wheeler orders.

Every 200-byte string that also starts elsewhere is removed, whether in another document or
the same one.  Sorting all suffixes of a large corpus is out of reach, so equal strings are
first brought together:

* Every string has an anchor, its 48-byte gram of lowest hash.  Equal strings have equal
  anchors, and neighbouring strings share theirs, so a text has one *context* (the bytes of all
  strings with one anchor) per 70 bytes or so.
* Contexts whose anchor gram occurs once hold no repeated string.  Contexts that occur
  twice in full hold only repeated ones.  Both are settled by counting hashes.
* Of the rest, two equal strings share their gram and at least 76 bytes on one side of it.
  Contexts meet by these two keys.

The contexts that meet are merged as shards of one Burrows-Wheeler order.  The order starts out with
all places equal.  A round reads the bytes before the suffixes in the order so far and moves each suffix
by them, keeping the order otherwise; after n rounds suffixes are interleaved by their
first 2 n bytes, and those that still share a place have that common prefix.  A suffix alone
in its place can never share one again and leaves.  What is left after 100 rounds are
the intervals of repeated 200-byte strings.  No suffix is compared or sorted as a string.

Null and empty texts have no bytes.  Rows that repeat id and text are copies like any
other, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_corpus
from orderlake.session import new_work_folder

LENGTH = 200
GRAM = 48
SIDE = (LENGTH - GRAM) // 2
#: Bytes of contexts merged at once, unless one key holds more.
MERGED_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def contexts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last string start, and gram hash of every context of a text."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    power, inverse = _powers(max(17, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * power[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The lowest hash of each string; the place in the low bits makes the leftmost win.
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width * 2 <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wanted:
        low = np.minimum(low[:len(low) - (wanted - width)], low[wanted - width:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    return anchor[first], first, last, grams[anchor[first]].view(np.int64)


def repeated_strings(data: np.ndarray, ends: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Starts of the strings of ``length`` bytes before ``ends`` that occur at least twice within their group.

    ``group`` rises; it gives the places before the first round.
    """
    at, place = ends.copy(), group
    for _ in range(length // 2):
        at -= 2
        before = data[at].astype(np.uint16) << 8 | data[at + 1]
        order = np.argsort(before, kind="stable")
        at, place, before = at[order], place[order], before[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (before[1:] != before[:-1]) | (place[1:] != place[:-1])
        shared = ~(new[:-1] & new[1:])
        at, place = at[shared], np.cumsum(new[:-1])[shared]
        if not len(at):
            break
    return at


def _text_contexts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                anchor, first, last, gram = contexts(data)
                if not len(anchor):
                    continue
                rows = list(zip(anchor.tolist(), first.tolist(), last.tolist()))
                hashes = [np.array(h, np.uint64).view(np.int64) for h in (
                    [digest(data[a:b + LENGTH], p - a) for p, a, b in rows],
                    [digest(data[max(0, p - SIDE):p + GRAM], 1) for p, a, b in rows],
                    [digest(data[p:p + GRAM + SIDE], 2) for p, a, b in rows])]
                yield pa.record_batch(
                    [pa.array(np.full(len(rows), key)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(gram), *map(pa.array, hashes)],
                    names=["text_key", "first", "last", "gram", "whole", "left", "right"])

    return docs.mapInArrow(_in_large_batches(run), "text_key long, first int, last int, gram long, "
                                                   "whole long, left long, right long")


def _in_large_batches(run, rows: int = 50_000):
    """Joins a function's small batches, so that Spark gets few."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return joined


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed contexts of each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            key, text, wanted = (c[row].as_py() for c in batch.columns)
            data = text.encode("utf-8", "surrogatepass")
            yield pa.record_batch([
                pa.array([w["meets"] for w in wanted], pa.int64()), pa.array([key] * len(wanted), pa.int64()),
                pa.array([w["first"] for w in wanted], pa.int32()),
                pa.array([data[w["first"]:w["last"] + LENGTH] for w in wanted], pa.binary())],
                names=["meets", "text_key", "first", "data"])


def _merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts of repeated strings; rows come ordered by ``meets``."""
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        meets, keys, firsts, parts = zip(*held)
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        ends = np.repeat(begins + LENGTH - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        group = np.repeat(np.cumsum([a != b for a, b in zip(meets, (None, *meets))]), counts)
        starts = np.sort(repeated_strings(np.frombuffer(b"".join(parts), np.uint8), ends, group))
        own = np.searchsorted(begins, starts, side="right") - 1
        new = np.ones(len(starts) + 1, bool)
        new[1:-1] = (starts[1:] != starts[:-1] + 1) | (own[1:] != own[:-1])
        one, two = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        shift = np.array(firsts, np.int64) - begins
        return pa.record_batch([
            pa.array(np.array(keys, np.int64)[own[one]]), pa.array((starts[one] + shift[own[one]]).astype(np.int32)),
            pa.array((starts[two] + shift[own[two]]).astype(np.int32))], names=["text_key", "first", "last"])

    last = None
    for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
        if size >= MERGED_BYTES and row[0] != last:
            yield merged()
            held, size = [], 0
        held.append(row)
        size += len(row[-1])
        last = row[0]
    if held:
        yield merged()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(text_key, ranges) for texts with repeated strings: ranges of their starts.  ``docs`` has text_key and text."""
    spark = docs.sparkSession
    found = _text_contexts(docs)
    again = found.groupBy("gram").count().filter("count > 1").select("gram")
    path = new_work_folder(spark, "repeated-contexts")
    found.join(again, "gram").write.parquet(path)
    found = spark.read.parquet(path)
    distinct = found.groupBy("gram", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "first", "last", "left", "right")).alias("c"))
    copied = found.join(distinct.filter("times > 1").select("gram", "whole"), ["gram", "whole"])
    sides = distinct.select("times", "c.*").select(
        "times", "text_key", "first", "last", F.explode(F.array("left", "right")).alias("meets"))
    # Contexts that occur in full more than once are needed beside the others, not among themselves.
    open_keys = sides.groupBy("meets").agg(F.count("*").alias("n"), F.min("times").alias("least")).filter("n > 1 and least = 1")
    wanted = sides.join(open_keys.select("meets"), "meets").groupBy("text_key").agg(
        F.collect_list(F.struct("meets", "first", "last")).alias("wanted"))
    merged = (docs.join(wanted, "text_key").select("text_key", "text", "wanted")
              .mapInArrow(_in_large_batches(_cut_contexts, 2_000), "meets long, text_key long, first int, data binary")
              .repartition("meets").sortWithinPartitions("meets")
              .mapInArrow(_merge_contexts, "text_key long, first int, last int"))
    return copied.select("text_key", "first", "last").union(merged).groupBy("text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))


def _without_ranges(text: str | None, ranges: list[dict] | None) -> dict:
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, removed, spans, end = [], 0, 0, 0
    reach = -1
    for first, last in sorted((r["first"], r["last"] + LENGTH) for r in ranges or []):
        if first > reach:
            kept.append(data[end:first])
            spans += 1
            removed += last - first
        elif last > reach:
            removed += last - reach
        reach = end = max(reach, last)
    kept.append(data[end:])
    return {"n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": b"".join(kept)}


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs``; ``kept`` holds the remaining bytes."""
    fields = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    strip = F.arrow_udf(lambda texts, ranges: pa.array(
        list(map(_without_ranges, texts.to_pylist(), ranges.to_pylist())), fields),
        "n_bytes long, n_removed long, n_spans long, kept binary")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).withColumn(
        "text_key", F.xxhash64(F.col("doc_id").cast("string"), "text"))
    ranges = repeated_ranges(texts.select("text_key", "text"))
    return texts.join(ranges, "text_key", "left").select("doc_id", strip("text", "ranges").alias("r")).select("doc_id", "r.*")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without the 200-byte strings that occur more than once, as counts and a digest."""
    return remove_repeats(read_corpus(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
