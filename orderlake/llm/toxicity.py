"""Toxicity of whole texts by boosted trees over dense features, with isotonic calibration.

The lexicon is learned: word beginnings and whole words that occur in far more toxic than
other texts of the labelled sample, so it covers every language with labels.  Features are
the densities of strong and weak lexicon words, how close they stand to second-person
words, and the rates of capitals, exclamation and question marks, repeated letters and
letters replaced by digits or symbols.

At most about ``MOST_SAMPLED`` labelled texts per class are used.  Null and empty texts have all
features zero and are scored as such.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.boosting import fit_calibrated_trees, in_calibration
from orderlake.llm.corpus import hash_fold, read_corpus, sample_by_class

MOST_SAMPLED = 3000
THRESHOLD = 0.3
STEM = 5

#: Second-person words of common languages.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti tuyo usted ustedes vosotros".split())
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!*#][^\W\d_]")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")

FEATURES = ["strong", "strong_share", "weak_share", "near_you", "capitals", "marks", "stretched", "disguised"]


def _keys(word: str) -> tuple[str, ...]:
    """A word is known by itself, by its beginning, or by that beginning less its last letter."""
    return (word, word[:STEM] + "-", word[:STEM - 1] + "-") if len(word) > STEM else (word,)


def _distinct_keys(text: Column) -> Column:
    """Array of the distinct keys of a text's words."""

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({k for w in set(_WORD.findall((text or "").lower())) for k in _keys(w)})
                         for text in texts.to_pylist()], pa.list_(pa.string()))

    return run(text.cast("string"))


def learn_lexicons(sample: DataFrame, least_share: float = 0.01) -> list[dict[str, float]]:
    """Lexicons of the texts of half 0, of half 1, and of all (``half``, ``label``, ``text``).

    A lexicon holds the words and beginnings in at least ``least_share`` of toxic texts, with how much rarer they are
    elsewhere.  Texts are counted in Spark.  What reaches the driver is at most a hundred times as many words as a toxic
    text has on average, however many texts there are.
    """
    number = {(half, label): n for half, label, n in sample.groupBy("half", "label").count().collect()}
    seen = (sample.select("half", "label", F.explode(_distinct_keys(F.col("text"))).alias("key")).groupBy("key")
            .agg(*[F.count_if((F.col("half") == half) & (F.col("label") == label)).alias(f"seen_{half}{label}")
                   for half in (0, 1) for label in (0, 1)]).checkpoint())
    lexicons = []
    for halves in ((0,), (1,), (0, 1)):
        other, toxic = (sum(number.get((half, label), 0) for half in halves) for label in (0, 1))
        in_other, in_toxic = (sum(F.col(f"seen_{half}{label}") for half in halves) for label in (0, 1))
        ratio = (in_toxic / F.lit(max(1, toxic))) / ((in_other + 0.5) / F.lit(other + 1))
        lexicons.append(dict(seen.filter((in_toxic >= max(3, least_share * toxic)) & (ratio >= 4))
                             .select("key", ratio).collect()))
    return lexicons


class TextFeatures:
    """Computes the values of ``FEATURES``; looks every distinct word up once while it is cached."""

    def __init__(self, lexicon: dict[str, float]):
        self._kind = lru_cache(maxsize=500_000)(
            lambda word: "you" if word in SECOND_PERSON else self._strength(max(lexicon.get(k, 0.0) for k in _keys(word))))

    @staticmethod
    def _strength(ratio: float) -> str:
        return "strong" if ratio >= 20 else "weak" if ratio else ""

    def __call__(self, text: str | None) -> list[float]:
        if not text:
            return [0.0] * len(FEATURES)
        words = _WORD.findall(text)
        kinds = list(map(self._kind, map(str.lower, words)))
        n, size = max(1, len(words)), len(text)
        strong, weak = kinds.count("strong"), kinds.count("weak")
        near = 0
        if strong + weak and "you" in kinds:
            near = sum("you" in kinds[max(0, at - 5):at + 6] for at, kind in enumerate(kinds) if kind in ("strong", "weak"))
        return [float(strong), strong / n, weak / n, near / n, sum(map(str.isupper, words)) / n,
                (text.count("!") + text.count("?")) / size,
                len(_STRETCHED.findall(text)) / n, len(_DISGUISED.findall(text)) / n]


@lru_cache(maxsize=1)
def _measure_with(lexicon: tuple[tuple[str, float], ...]) -> TextFeatures:
    return TextFeatures(dict(lexicon))


def toxicity_features(text: Column, lexicon: dict[str, float]) -> Column:
    """Array of ``FEATURES`` for a text column."""

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        measure = _measure_with(tuple(lexicon.items()))
        return pa.array(list(map(measure, texts.to_pylist())), pa.list_(pa.float64()))

    return run(text.cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_SAMPLED) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``label``; rows with another label than 0 or 1 are not used, and repeated rows count
    each time.  Other columns of both tables are ignored.  An empty table gives no rows; without both labels all scores are
    the same.  Whole texts are measured, in time proportional to their length.
    """
    known = labels.select("doc_id", "label").filter("label in (0, 1)")
    sizes = dict(known.groupBy("label").count().collect())
    # At most two times ``most`` labels, so their side of the join is broadcast.
    chosen = F.broadcast(sample_by_class(known, "doc_id", "label", most))
    # Texts must not be measured with words they chose themselves, so each half uses the other half's lexicon.
    half = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("lexicon")), F.lit(2))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("half", half).checkpoint()
    lexicons = learn_lexicons(sample)

    def with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
        own = rows.withColumn("_values", toxicity_features(F.col("text"), lexicon)).drop("text")
        return own.withColumns({f"_{name}": F.col("_values")[k] for k, name in enumerate(FEATURES)}).drop("_values")

    measured = [with_features(sample.filter(F.col("half") == at).drop("half"), lexicons[1 - at]) for at in (0, 1)]
    columns = [f"_{name}" for name in FEATURES]
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    score = fit_calibrated_trees(measured[0].union(measured[1]), columns, in_calibration("doc_id"), positive_share=share)
    return score(with_features(docs.select("doc_id", "text"), lexicons[2])).select("doc_id", "score")


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; every fourth, by a hash of its id, is held out from fitting."""
    held_out = F.coalesce(hash_fold("doc_id", 4) == 2, F.lit(False))
    labels = read_corpus(spark, folder, "labels").select("doc_id", F.col("toxic").cast("int").alias("label"))
    scored = score_toxicity(read_corpus(spark, folder), labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
