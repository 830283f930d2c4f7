"""Pack documents into training sequences of equal length and similar attention cost.

Each task encodes its documents and packs pools of them on its own, so nothing is
shuffled.  Within a pool the sequences' lengths add up to exactly the pool's tokens:
full sequences, then for the tail one sequence per power of two in its binary form,
which need no padding.  Documents are taken in descending order; each goes to the
sequence of lowest estimated cost that has room for all of it.  The cost of a piece of
n tokens is ``n + n * n / capacity``: the linear layers plus attention within the piece.
A document longer than a sequence fills whole sequences first, and one that fits no
sequence any more is cut over the cheapest ones with room.

Null and empty texts are documents of the end id alone.  Repeated rows are packed
as often as they occur, and an empty table gives no rows.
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

CAPACITY = 2048
END_ID = 1

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def sequence_lengths(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of unpadded sequences for that many tokens: full ones, then distinct powers of two."""
    tail = tokens % capacity
    powers = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
    return np.array([capacity] * (tokens // capacity) + powers, np.int64)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence exactly."""
    pieces = []
    full = lengths // capacity
    sequence = 0
    for doc in np.flatnonzero(full):
        for part in range(full[doc]):
            pieces.append((int(doc), part * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths - full * capacity
    room = sequence_lengths(int(rest.sum()), capacity)
    size, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc] * capacity), int(rest[doc])
        while left:
            fitting = room >= left
            if not fitting.any():
                fitting = room > 0
            chosen = int(np.argmin(np.where(fitting, cost, np.inf)))
            taken = min(left, int(room[chosen]))
            pieces.append((int(doc), start, taken, sequence + chosen, int(size[chosen] - room[chosen])))
            room[chosen] -= taken
            cost[chosen] += taken + taken * taken / capacity
            start, left = start + taken, left - taken
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document and place there, its sequence and place there, and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers (null unless ``with_ids``).
    ``sequence_id`` is unique over the whole result.  Other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(vocabulary).encode_ended
        first_sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for low, high in text_slices(pc.utf8_length(texts).to_pylist()):
                ids, lengths = encode(texts[low:high].to_pylist(), end_id)
                begins = np.cumsum(lengths) - lengths
                pieces = pack(lengths, capacity)
                raw = ids.astype("<u4").tobytes()
                doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
                at = (begins[doc] + start) * 4
                own = [raw[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                yield pa.record_batch([
                    pa.array([doc_ids[low + d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(length),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(lengths[doc]),
                    pa.array(first_sequence + sequence), pa.array(offset),
                    pa.array(own if with_ids else [None] * len(own), pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
                first_sequence += int(sequence.max()) + 1

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, PIECES)


def pack_corpus(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document of the folder's ``documents`` table packed into sequences of 2048 tokens, without the ids."""
    docs = read_corpus(spark, folder)
    path = vocabulary or vocabulary_path("byte_bpe_50k.json")
    return pack_documents(docs, path, with_ids=False).drop("ids")
