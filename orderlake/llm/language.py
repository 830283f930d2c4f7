"""Language of whole texts by hierarchical discrimination: the family first, then the language within it.

Features are the relative frequencies of hashed byte trigrams of the lower-cased letters.
Linear support vector machines decide between two classes at a time: one set between
language families, then one set between the languages of the winning family.  The class
that wins most duels is taken, ties going to the larger sum of margins.

The machines are fitted on at most ``MOST_SAMPLED`` labelled texts, spread evenly over the
languages.  A text that is null or has no letter gets ``und``.  A training set without
labels predicts ``und`` throughout.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import hash_fold, read_corpus, sample_by_class

UNDETERMINED = "und"
BUCKETS = 2048
MOST_SAMPLED = 3000

#: Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Bytes of letters in lower-cased UTF-8 text; all others become a gap.
_LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def trigram_features(text: str) -> np.ndarray:
    """Square roots of trigram frequencies by bucket; their squares sum to one."""
    codes = _LETTER_BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    counts = np.bincount(mixed[(codes[1:-1] > 0)] % np.uint32(BUCKETS), minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_machine(rows: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, both classes weighing the same."""
    weight = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    w = previous = np.zeros(rows.shape[1], np.float32)
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - previous)
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        gradient = penalty * ahead - 2 * rows.T @ (weight * sign * slack)
        previous, w = w, ahead - 0.25 * gradient
    return w


class Duels:
    """One machine for every two classes."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            machines.append(fit_machine(rows[own], np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32)))
        self.machines = np.array(machines, np.float32).reshape(len(self.pairs), BUCKETS + 1)

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The winner, and its confidence from 0 to 1 by its narrowest duel."""
        margins = self.machines[:, :-1] @ row + self.machines[:, -1]
        wins, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        narrowest = np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins.tolist()):
            wins[a if margin >= 0 else b] += 1
            for k, own in ((a, margin), (b, -margin)):
                total[k] += own
                narrowest[k] = min(narrowest[k], own)
        best = max(range(len(self.classes)), key=lambda k: (wins[k], total[k]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(narrowest[best], -9, 9))))


class LanguageModel:
    """Family machines, and language machines for every family."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        labels = np.array(languages, object)
        families = np.array([FAMILY_OF.get(code, code) for code in languages], object)
        self.families = Duels(rows, families) if languages else None
        self.within = {f: Duels(rows[families == f], labels[families == f]) for f in set(families.tolist())}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = trigram_features(text)
        family, sure = self.families.decide(row)
        language, surer = self.within[family].decide(row)
        return language, min(sure, surer)


def fit_language_model(labelled: DataFrame, most: int = MOST_SAMPLED, id_column: str = "doc_id",
                       text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on at most about ``most`` rows whose label is not null."""
    known = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            F.col(label_column).alias("lang")).filter("lang is not null and text is not null")
    languages = max(1, known.select("lang").distinct().count())
    features = F.arrow_udf(lambda texts: pa.array(
        [trigram_features(t).tobytes() for t in texts.to_pylist()], pa.binary()), "binary")
    sample = sample_by_class(known, "doc_id", "lang", most // languages)
    rows = sorted(tuple(r) for r in sample.select("lang", features("text").alias("row")).collect())
    return LanguageModel(np.array([np.frombuffer(r, np.float32) for _, r in rows], np.float32).reshape(-1, BUCKETS),
                         [lang for lang, _ in rows])


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column."""
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.array([{"lang": code, "score": score} for code, score in found], result)

    # Otherwise a filter on the result runs the model a second time, in Python workers of its own.
    return run.asNondeterministic()(text.cast("string"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; every third, by a hash of its id, is held out from fitting."""
    docs = read_corpus(spark, folder)
    held_out = hash_fold("doc_id", 3) == 1
    model = fit_language_model(docs.filter(~F.coalesce(held_out, F.lit(False))))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
