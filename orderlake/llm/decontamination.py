"""Training texts that contain items of a benchmark, found with an inverted index of the items.

The benchmark is small and the corpus is not, so the items are indexed and every passage
of every text is a query.  Passages overlap by the length of the longest item, so each item
that a text contains lies whole in one of them.  Scores are BM25; an item is retrieved if
the passage reaches ``LEAST_SCORE`` of what the item's own text would score.

All retrieval is exact, with the skipping of block-max WAND: every term has
an upper bound for each block of items.  Passages whose bounds reach no block's lowest
threshold, and blocks that a passage cannot reach, are left out before any item is scored.

A retrieved item counts as leaked if the passage holds enough of its five-word shingles, both of
the question (the item's beginning) and of the answer (its last quarter, five words at least).
An item of fewer words is a single shingle, which the passage must hold.  In scripts written
without spaces every character counts as a word.

Items are taken in groups of bounded size, one index each.  Items and texts that are null
or have no words match nothing; repeated items are reported each under its own id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_corpus

K1, B = 1.2, 0.75
LEAST_SCORE = 0.75
LEAST_OVERLAP = 0.8
LEAST_ANSWER_OVERLAP = 0.5
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
#: Pairs of a passage and a block of items whose bounds are held at a time.
SLICE_CELLS = 2_000_000
#: Characters of items in one index, about a tenth of its size in memory.
GROUP_CHARS = 4_000_000

MATCH = "struct<item_id:long, score:double, question_overlap:double, answer_overlap:double>"
#: ASCII symbols, white space and controls part words; all other bytes belong to them.
_PARTED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
#: Punctuation that stands alone once those characters are split off.
_MARK = "[\u2010-\u2027\u3000-\u3003\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
_LONE_MARKS = re.compile(rf"{_MARK}(?<!\S.){_MARK}*(?!\S)")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8; characters of scripts without spaces are words of their own."""
    text = (text or "").lower()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        text = _LONE_MARKS.sub(" ", _UNSPACED.sub(r" \1 ", text))
    return text.encode("utf-8", "surrogatepass").translate(_PARTED).split()


def _shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))}


class ItemIndex:
    """Inverted index of benchmark items with score bounds."""

    def __init__(self, items: list[tuple[int, str]]):
        # Items of similar length share a block, so that its lowest threshold is not far below the others.
        known = sorted(((item, words) for item, text in items if (words := words_of(text))), key=lambda own: len(own[1]))
        self.ids = [item for item, _ in known]
        self.words = [words for _, words in known]
        self.terms: dict[bytes, int] = {}
        postings = [(self.terms.setdefault(t, len(self.terms)), at, n)
                    for at, words in enumerate(self.words) for t, n in Counter(words).items()]
        count = len(known)
        if not count:
            return
        lengths = np.array([len(w) for w in self.words], float)
        self.longest = int(lengths.max())
        term, item, tf = (np.array(x) for x in zip(*sorted(postings)))
        found_in = np.bincount(term)
        rarity = np.log(1 + (count - found_in + 0.5) / (found_in + 0.5))
        impact = rarity[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        self.threshold = LEAST_SCORE * np.bincount(item, impact, minlength=count)
        self.item, self.impact = item, impact
        self.first = np.concatenate([[0], np.cumsum(found_in)])
        self.block_threshold = np.minimum.reduceat(self.threshold, np.arange(0, count, BLOCK_ITEMS))
        # Blocks of a term's postings, with the highest impact in each.
        block = item // BLOCK_ITEMS
        starts = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])]))
        self.block, self.block_bound = block[starts], np.maximum.reduceat(impact, starts)
        self.first_block = np.concatenate([[0], np.cumsum(np.bincount(term[starts]))])

    @staticmethod
    def _postings(first: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Places of all postings of some terms."""
        sizes = first[terms + 1] - first[terms]
        return np.repeat(first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose threshold a passage with these distinct terms reaches, with their scores."""
        at = self._postings(self.first_block, terms)
        reach = np.bincount(self.block[at], self.block_bound[at], minlength=len(self.block_threshold))
        open_blocks = reach >= self.block_threshold - 1e-9
        if not open_blocks.any():
            return []
        at = self._postings(self.first, terms)
        at = at[open_blocks[self.item[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.item[at], self.impact[at], minlength=len(self.ids))
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= self.threshold - 1e-9) if scores[k] > 0]

    def _open(self, terms: np.ndarray, passages: int) -> Iterator[int]:
        """Passages that may reach an item in some block, by the bounds of their distinct terms.

        Passage k starts at word k times the longest item; a word lies in two passages that follow each other.
        A long text's passages are taken in slices, so that memory does not grow with it.
        """
        together = max(1, SLICE_CELLS // len(self.block_threshold))
        for first in range(0, passages, together):
            last = min(first + together, passages)
            own = terms[first * self.longest:(last + 1) * self.longest]
            for passage in self._open_in_slice(own, last - first):
                yield first + int(passage)

    def _open_in_slice(self, terms: np.ndarray, passages: int) -> np.ndarray:
        at = np.flatnonzero(terms >= 0)
        order = at[np.argsort(terms[at], kind="stable")]
        before = np.full(len(terms), -1)
        again = terms[order[1:]] == terms[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        blocks = len(self.block_threshold)
        reach = np.zeros(passages * blocks)
        for passage in (at // self.longest, at // self.longest - 1):
            own = (passage >= 0) & (passage < passages) & (before[at] < passage * self.longest)
            term = terms[at[own]]
            posting = self._postings(self.first_block, term)
            cell = np.repeat(passage[own] * blocks, self.first_block[term + 1] - self.first_block[term]) + self.block[posting]
            reach += np.bincount(cell, self.block_bound[posting], minlength=len(reach))
        return np.flatnonzero((reach.reshape(passages, blocks) >= self.block_threshold - 1e-9).any(axis=1))

    def leaks(self, text: str | None) -> list[dict]:
        """Items that the text contains, each once with its best passage."""
        if not self.ids or not text:
            return []
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        found: dict[int, dict] = {}
        for k in self._open(terms, len(starts)):
            own = np.unique(terms[starts[k]:ends[k]])
            passages: dict[int, set[tuple[bytes, ...]]] = {}
            for item, score in self.retrieve(own[own >= 0]):
                size = min(SHINGLE_WORDS, len(self.words[item]))
                if size not in passages:
                    passages[size] = _shingles(words[starts[k]:ends[k]], size)
                match = self._verify(item, passages[size])
                if match and score > found.get(item, {"score": 0.0})["score"]:
                    found[item] = {"item_id": self.ids[item], "score": score} | match
        return sorted(found.values(), key=lambda match: match["item_id"])

    def _verify(self, item: int, passage: set[tuple[bytes, ...]]) -> dict | None:
        words = self.words[item]
        cut = max(0, len(words) - max(SHINGLE_WORDS, len(words) // 4))
        question, answer = _shingles(words[:cut] if cut >= SHINGLE_WORDS else words), _shingles(words[cut:])
        in_question = len(question & passage) / len(question)
        in_answer = len(answer & passage) / len(answer)
        whole = _shingles(words)
        if len(whole & passage) < LEAST_OVERLAP * len(whole) or in_answer < LEAST_ANSWER_OVERLAP:
            return None
        return {"question_overlap": in_question, "answer_overlap": in_answer}


def item_groups(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[ItemIndex]:
    """Indexes over all items, each of a bounded number of characters."""
    group, held = [], 0
    for item, text in items.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).toLocalIterator():
        if group and held + len(text or "") > GROUP_CHARS:
            yield ItemIndex(group)
            group, held = [], 0
        group.append((item, text))
        held += len(text or "")
    yield ItemIndex(group)


def benchmark_leaks(items: DataFrame, text: Column) -> Column:
    """Array of the items (``MATCH``) that each text contains."""
    fields = pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    def search(index: ItemIndex) -> Column:
        return F.arrow_udf(lambda texts: pa.array([index.leaks(t) for t in texts.to_pylist()], pa.list_(fields)),
                           f"array<{MATCH}>")(text.cast("string"))

    return F.concat(*map(search, item_groups(items)))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder that contains an item of its ``benchmark``, with that item."""
    leaks = benchmark_leaks(read_corpus(spark, folder, "benchmark"), F.col("text"))
    return read_corpus(spark, folder).select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
