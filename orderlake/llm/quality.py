"""Quality of whole texts by weak supervision: rules vote or abstain, and their accuracy is estimated.

Each rule of ``RULES`` votes for or against a text, or abstains.  Rules for a text look at
measures of their own, so that a good text may have a defect.  How
often a rule is right is not known; expectation-maximisation finds it, and the share of
good texts, from how the rules agree over the whole corpus.  A text's posterior chance of
being good then replaces the demand that it pass every rule.  The corpus enters only as the
number of texts per pattern of votes: at most 3 to the power of the number of rules.

Words are runs of anything but ASCII white space.  Null and empty texts have no words; an
empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_corpus

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: A text fails outright below this many words, or if more than half of its words lie in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_lines": "long", "n_upper": "long", "n_marks": "long", "n_distinct": "long", "n_ends": "long", "n_common": "long",
}

#: Defect: SQL over the measures, and from where on it votes against the text.
DEFECTS = {
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.45),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1),
    "repeated_lines": ("(n_dup_lines - 1) / greatest(n_lines, 1)", 0.3),
    "capitals": ("n_upper / greatest(word_chars, 1)", 0.3),
    "exclamations": ("n_marks / greatest(n_words, 1)", 0.2),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6.5)", 5.0),
    "few_words": ("-n_words", -LEAST_WORDS + 1),
    "no_common_words": ("if(n_words < 100, 0, 1 - n_common / greatest(n_words, 1))", 0.96),
}
#: Merit: SQL condition over the measures under which it votes for the text.
MERITS = {
    "long": "n_words >= 200",
    "distinct_words": "n_distinct >= 6 * sqrt(n_words) and n_words > 0",
    "sentences": "n_words between 4 * n_ends and 25 * n_ends and n_words > 0",
    "common_words": "n_common >= 0.12 * n_words and n_words > 0",
}
RULES = [*DEFECTS, *MERITS]
#: Full stops, exclamation and question marks of common scripts.
_ENDS = tuple(mark.encode() for mark in ".!?\u0964\u061f\u3002\uff01\uff1f")


def _repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of three that the text holds twice or more, the first one included."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.array([k for k, own in enumerate(windows) if seen[own] > 1])
    np.add.at(covered, again, 1)
    np.add.at(covered, again + window, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def _common_words(words: list[bytes]) -> int:
    """Uses of short words that come again in the text, as articles and prepositions do in any language."""
    return sum(n for word, n in Counter(words).items()
               if n > 1 and len(word) <= 6 and (word[-1] >= 128 or word[-1:].isalpha()))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            sum(map(str.isupper, text)), text.count("!") + text.count("?"), len(set(words)),
            sum(word.endswith(_ENDS) for word in words), _common_words(words))


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` for a text column."""
    result = pa.struct([(name, pa.int64()) for name in MEASURES])

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in MEASURES.items()))
    def run(texts: pa.Array) -> pa.Array:
        columns = zip(*map(measure, texts.to_pylist())) if len(texts) else [[]] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(result))

    return run(text.cast("string"))


def votes() -> Column:
    """Array of 1 (good), -1 (bad) or 0 (abstains) per rule, over columns named as the measures."""
    against = [F.when(F.expr(value) >= bound, -1).otherwise(0) for value, bound in DEFECTS.values()]
    return F.array(*against, *[F.when(F.expr(merit), 1).otherwise(0) for merit in MERITS.values()])


def estimate(patterns: np.ndarray, texts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of being good per pattern of votes (rows), each held by so many texts.

    Rules are taken as independent given the quality, and an abstention says nothing.  A
    rule's accuracy compares its share of votes among good texts with that among bad ones, so that a
    merit that most bad texts have too gets little weight.  The share of good texts serves to tell the two
    apart; the result takes both as equally likely before any vote, so a text without votes gets
    one half.  Ten made-up votes per rule, nine of them right, keep the accuracy of rarely
    used rules in bounds, and ten made-up texts of each quality the shares.
    """
    if not len(patterns):
        return np.zeros(0)
    votes = texts @ np.abs(patterns)
    accuracy, odds = np.full(patterns.shape[1], 0.9), 1.0
    for k in range(rounds):
        good = 1 / (1 + np.exp(-patterns @ np.log(accuracy / (1 - accuracy))) / odds)
        n_good, n_bad = texts @ good + 10, texts @ (1 - good) + 10
        in_good, in_bad = (good / n_good)[:, None], ((1 - good) / n_bad)[:, None]
        right = texts @ np.where(patterns > 0, in_good, np.where(patterns < 0, in_bad, 0))
        wrong = texts @ np.where(patterns > 0, in_bad, np.where(patterns < 0, in_good, 0))
        accuracy = np.clip((votes * right / np.maximum(right + wrong, 1e-300) + 9) / (votes + 10), 0.5, 0.99)
        # Taken into account too early, a large share would draw undecided patterns to the good ones.
        odds = n_good / n_bad if k >= 5 else 1.0
    return 1 / (1 + np.exp(-patterns @ np.log(accuracy / (1 - accuracy))))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``quality`` (posterior chance) and ``kept`` per row of ``docs``."""
    found = docs.select(F.col(id_column).alias("doc_id"), measures(F.col(text_column)).alias("m")).select(
        "doc_id", "m.*").withColumn("votes", votes()).checkpoint()
    counted = found.groupBy("votes").count().collect()
    chances = estimate(np.array([row["votes"] for row in counted], int).reshape(-1, len(RULES)),
                       np.array([row["count"] for row in counted], float))
    posterior = docs.sparkSession.createDataFrame(
        [(row["votes"], float(chance)) for row, chance in zip(counted, chances)], "votes array<int>, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (found.join(F.broadcast(posterior), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes"))


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the folder."""
    return judge_quality(read_corpus(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
