"""Token-id files: documents as ids under an adaptive context-mixing range coder.

The ids of consecutive documents form blocks.  Every block starts from the same fresh
model, carries a checksum and can be read alone.  The model predicts the next id from
three contexts.  Order 2 remembers the id that last followed the same two ids in the block.
Order 1 knows the id that most often follows one id, and order 0 how often each id occurs;
both come from statistics stored once for many blocks.  The weights of orders 1 and 2 adapt
to how often each was right of late.  The mixed prediction drives a range coder of 64 bits.

Blocks are coded side by side: one numpy operation makes the same step in all of them.

A file is a Parquet table with one row per pool of whole documents, so that Spark's
committer, not a task, decides which files count, and any store that Spark reaches will do:

* ``part``, ``pool``: order of the rows; document ids rise with both
* ``start``: ids in the same part before this pool
* ``doc_ids``, ``doc_tokens``: the pool's documents and their number of ids
* ``statistics``: what the blocks' models start from
* ``blocks``: coded blocks; ``block_tokens``, ``block_crc32``: ids in each, and their checksum

Null and empty texts hold the end id alone.  Repeated document ids stay separate
documents, ordered by text.  An empty table gives a file without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_corpus
from orderlake.llm.encoding import encoder, text_slices, vocabulary_path
from orderlake.session import new_work_folder

END_ID = 2
BLOCK_TOKENS = 1024
POOL_CHARS = 16_000_000

POOLS = ("part int, pool int, start long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
         "statistics binary, blocks array<binary>, block_tokens array<int>, block_crc32 array<long>")

_DIGIT = np.uint64(32)  # bits that leave the coder at a time
_REMEMBERED = 1024      # ids that order 2 can remember in a block; a power of two
_SCALE = 12             # bits of a chance
_SHARES = 18            # bits of the shares of order 0
_TRUSTS = 16            # classes of how surely an id tells the next one
_LEAST = 16             # lowest chance
#: Next state of a remembered id (0 none, 1 new, 2 right the last time, 3 wrong), by state and, from 4 on, if it was right.
_NEXT_STATE = np.array([1, 3, 3, 3, 2, 2, 2, 2])


class IdStatistics:
    """What a pool's ids have in common.  It is stored with the pool, and the model of every block starts from it.

    Order 0 is each id's share of the pool; order 1 is the id that most often follows each id, and how surely.
    """

    def __init__(self, share: np.ndarray, follower: np.ndarray, trust: np.ndarray):
        self.share, self.follower, self.trust = share.astype(np.int64), follower.astype(np.int64), trust.astype(np.int64)
        self.below = np.cumsum(self.share) - self.share
        self.owner = np.repeat(np.arange(len(share), dtype=np.uint16), self.share)

    @classmethod
    def even(cls) -> IdStatistics:
        """Nothing is known: all ids are equally likely."""
        nothing = np.zeros(1 << 16, np.int64)
        return cls(nothing + (1 << _SHARES - 16), nothing, nothing)

    @classmethod
    def of(cls, ids: np.ndarray) -> IdStatistics:
        if not len(ids):
            return cls.even()
        if int(ids.max()) > 0xFFFF:
            raise ValueError("ids must be below 65536")
        counts = np.bincount(ids, minlength=1 << 16)
        share = (counts > 0) + counts * ((1 << _SHARES) - np.count_nonzero(counts)) // len(ids)
        share[counts.argmax()] += (1 << _SHARES) - share.sum()
        follower, trust = np.zeros((2, 1 << 16), np.int64)
        pairs = np.sort(ids[:-1].astype(np.uint32) << 16 | ids[1:].astype(np.uint32))
        if len(pairs):
            starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            times, pairs = np.diff(starts, append=len(pairs)), pairs[starts].astype(np.int64)
            first = pairs >> 16
            starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
            best = np.maximum.reduceat(times << 16 | pairs & 0xFFFF, starts)
            # A pair seen once saves less than it takes to store.
            best, first = best[best >= 2 << 16], first[starts][best >= 2 << 16]
            follower[first] = best & 0xFFFF
            trust[first] = np.minimum((best >> 16) * _TRUSTS // counts[first], _TRUSTS - 1)
        return cls(share, follower, trust)

    def pack(self) -> bytes:
        return zlib.compress(self.share.astype("<u4").tobytes() + self.follower.astype("<u2").tobytes()
                             + self.trust.astype("u1").tobytes())

    @classmethod
    def unpack(cls, packed: bytes) -> IdStatistics:
        raw = zlib.decompress(packed)
        size = len(raw) // 7
        return cls(np.frombuffer(raw, "<u4", size), np.frombuffer(raw, "<u2", size, 4 * size),
                   np.frombuffer(raw, "u1", size, 6 * size))


class _Model:
    """The predictions for one id in each of several blocks.  Coder and decoder run the same steps."""

    def __init__(self, blocks: int, known: IdStatistics):
        self.known = known
        self.row = np.arange(blocks)
        #: For each pair of ids, the id that last followed it, times four, plus its state.
        self.memory = np.zeros(blocks * _REMEMBERED, np.int32)
        #: Chance in 1/4096 that order 2 is right, by state, and order 1 where order 2 is wrong, by trust.
        self.chance_two = np.tile(np.array([_LEAST, 1500, 3000, 600]), blocks)
        self.chance_one = np.tile((np.arange(_TRUSTS) * 2 + 1 << _SCALE) // (2 * _TRUSTS), blocks)
        self.last = np.zeros(blocks, np.int64)
        self.second_last = np.zeros(blocks, np.int64)

    def predict(self, n: int) -> None:
        """Predictions for the first ``n`` blocks."""
        last, row = self.last[:n], self.row[:n]
        self.slot = row * _REMEMBERED + (last * 31 + self.second_last[:n] * 1009 & _REMEMBERED - 1)
        kept = self.memory.take(self.slot).astype(np.int64)
        self.two, self.one = kept >> 2, self.known.follower.take(last)
        self.state = kept & 3
        self.at_two = row * 4 + self.state
        self.at_one = row * _TRUSTS + self.known.trust.take(last)
        self.two_right, self.one_right = self.chance_two.take(self.at_two), self.chance_one.take(self.at_one)
        #: Up to the first edge order 2 is right, up to the second order 1.
        rest = (1 << _SCALE) - self.two_right
        self.edge = self.two_right + (rest * self.one_right * (self.one != self.two) >> _SCALE)
        self.rest = (1 << _SCALE) - self.edge

    def interval(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids lie in the mixed prediction, and how much of it they take."""
        begin = (self.edge << _SHARES) + self.rest * self.known.below.take(ids)
        size = self.rest * self.known.share.take(ids)
        begin = np.where(by_one, self.two_right << _SHARES, begin) * ~by_two
        size = np.where(by_two, self.two_right << _SHARES, np.where(by_one, self.edge - self.two_right << _SHARES, size))
        return begin.view(np.uint64), size.view(np.uint64)

    def learn(self, n: int, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        most = (1 << _SCALE) - 2 * _LEAST
        self.chance_two[self.at_two] = self.two_right + (by_two * most + _LEAST - self.two_right >> 5)
        self.chance_one[self.at_one] = self.one_right + (by_one * most + _LEAST - self.one_right >> 5) * ~by_two
        self.memory[self.slot] = ids << 2 | _NEXT_STATE.take(self.state + by_two * 4)
        self.second_last[:n] = self.last[:n]
        self.last[:n] = ids


def encode_blocks(blocks: list[np.ndarray], known: IdStatistics | None = None) -> list[bytes]:
    """Code blocks of ids below 65,536.  They must come in descending order of length, and ``known`` cover their ids."""
    lengths = np.array([len(b) for b in blocks])
    if not len(lengths) or not lengths[0]:
        return [b""] * len(blocks)
    if max(int(b.max()) for b in blocks if len(b)) > 0xFFFF:
        raise ValueError("ids must be below 65536")
    steps = int(lengths[0])
    ids = np.zeros((steps, len(blocks)), np.int64)
    for k, b in enumerate(blocks):
        ids[:len(b), k] = b
    active = len(blocks) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
    # At most one digit an id; each block's first place only takes a carry that never comes.
    width = steps + 2
    digits = np.zeros(len(blocks) * width, np.int64)
    place = np.arange(len(blocks)) * width + 1
    low = np.zeros(len(blocks), np.uint64)
    span = np.full(len(blocks), ~np.uint64(0))
    model = _Model(len(blocks), known or IdStatistics.even())
    for t in range(steps):
        n = int(active[t])
        model.predict(n)
        by_two = model.two == ids[t, :n]
        by_one = (model.one == ids[t, :n]) & (model.edge > model.two_right) & ~by_two
        begin, size = model.interval(ids[t, :n], by_two, by_one)
        unit = span[:n] >> np.uint64(_SCALE + _SHARES)
        now, wide, at = low[:n] + unit * begin, unit * size, place[:n]
        digits[at - 1] += now < low[:n]
        digits[at] = (now >> _DIGIT).view(np.int64)
        short = wide >> _DIGIT == 0
        shift = short * _DIGIT
        low[:n], span[:n] = now << shift, wide << shift
        place[:n] += short
        model.learn(n, ids[t, :n], by_two, by_one)
    # The last digit is the least one whose followers may all be zero.
    last = low + np.uint64(0xFFFFFFFF)
    digits[place - 1] += last < low
    digits[place] = (last >> _DIGIT).view(np.int64)
    while (carry := digits >> 32).any():
        digits &= 0xFFFFFFFF
        digits[:-1] += carry[1:]
    digits = digits.astype("<u4")
    return [digits[k * width + 1:place[k] + 1].tobytes() for k in range(len(blocks))]


def decode_blocks(coded: list[bytes], lengths: np.ndarray, known: IdStatistics | None = None) -> list[np.ndarray]:
    """Ids of coded blocks, given in descending order of length."""
    steps = int(lengths[0]) if len(lengths) else 0
    if not steps:
        return [np.zeros(0, np.uint32) for _ in coded]
    active = len(coded) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
    # Zeros follow the digits of every block.
    digits = np.frombuffer(b"".join(c + bytes(8) for c in coded), "<u4").astype(np.uint64)
    sizes = np.array([len(c) // 4 + 2 for c in coded])
    place = np.cumsum(sizes) - sizes
    code = digits[place] << _DIGIT | digits[place + 1]
    place += 2
    span = np.full(len(coded), ~np.uint64(0))
    known = known or IdStatistics.even()
    model = _Model(len(coded), known)
    ids = np.zeros((steps, len(coded)), np.int64)
    for t in range(steps):
        n = int(active[t])
        model.predict(n)
        unit = span[:n] >> np.uint64(_SCALE + _SHARES)
        value = np.minimum((code[:n] // unit).view(np.int64), (1 << _SCALE + _SHARES) - 1)
        by_two = value >> _SHARES < model.two_right
        by_one = (value >> _SHARES < model.edge) & ~by_two
        # Exact: quotients have 18 bits, divisors 12.
        share = (np.maximum(value - (model.edge << _SHARES), 0) / model.rest).astype(np.int64)
        now = np.where(by_two, model.two, np.where(by_one, model.one, known.owner.take(share)))
        begin, size = model.interval(now, by_two, by_one)
        rest, wide = code[:n] - unit * begin, unit * size
        short = wide >> _DIGIT == 0
        shift = short * _DIGIT
        code[:n] = rest << shift | digits.take(place[:n], mode="clip") * short
        span[:n] = wide << shift
        place[:n] += short
        ids[t, :n] = now
        model.learn(n, now, by_two, by_one)
    return [ids[:n, k].astype(np.uint32) for k, n in enumerate(lengths)]


def _in_blocks(ids: np.ndarray) -> list[np.ndarray]:
    return [ids[k:k + BLOCK_TOKENS] for k in range(0, len(ids), BLOCK_TOKENS)]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ``path`` in ascending document order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(vocabulary).encode_ended
        part, start, pool = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            sizes = pc.utf8_length(texts).to_pylist()
            for low, high in text_slices(sizes, POOL_CHARS):
                ids, counts = (np.concatenate(x) for x in zip(*(
                    encode(texts[low + a:low + b].to_pylist(), end_id) for a, b in text_slices(sizes[low:high]))))
                blocks, known = _in_blocks(ids), IdStatistics.of(ids)
                row = {"part": part, "pool": pool, "start": start, "tokens": len(ids), "doc_ids": doc_ids[low:high],
                       "doc_tokens": counts.tolist(), "statistics": known.pack(), "blocks": encode_blocks(blocks, known),
                       "block_tokens": [len(b) for b in blocks],
                       "block_crc32": [zlib.crc32(b.astype("<u4").tobytes()) for b in blocks]}
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                start, pool = start + len(ids), pool + 1

    schema = pa.schema([
        ("part", pa.int32()), ("pool", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
        ("statistics", pa.binary()), ("blocks", pa.list_(pa.binary())),
        ("block_tokens", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64()))])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, POOLS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ids before it in the files, number, checksum and (``with_ids``) bytes of its own ids.

    The ids are little-endian unsigned 32-bit integers.  A block whose ids do not match its checksum is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool in range(batch.num_rows):
                row = batch.slice(pool, 1).to_pylist()[0]
                blocks = decode_blocks(row["blocks"], np.array(row["block_tokens"]), IdStatistics.unpack(row["statistics"]))
                raw = [b.astype("<u4").tobytes() for b in blocks]
                if [zlib.crc32(b) for b in raw] != row["block_crc32"]:
                    raise ValueError(f"damaged block in part {row['part']}, pool {row['pool']}")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                whole = b"".join(raw)
                own = [whole[4 * a:4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + ends - counts),
                    pa.array(counts), pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    pa.array(own if with_ids else [None] * len(own), pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.schema(POOLS).parquet(path)
    # One row per written partition, never per document: small enough for one window and a broadcast.
    totals = files.groupBy("part").agg(F.sum("tokens").alias("total")).collect()
    before, offsets = 0, []
    for part, total in sorted(totals):
        offsets.append((part, before))
        before += total
    offsets = spark.createDataFrame(offsets, "part int, before long")
    return files.join(F.broadcast(offsets), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def store_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the folder's ``documents`` as token files and report every document as the files give it back."""
    path = new_work_folder(spark, "token-files")
    docs = read_corpus(spark, folder)
    write_token_files(docs, path, vocabulary or vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False).drop("ids")
