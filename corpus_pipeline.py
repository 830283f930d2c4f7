"""Prepare a text corpus for training: five stages, each reading what the one before it wrote.

Stages take ``(spark, docs, folder)`` and return a DataFrame.  All but the last keep the
columns of ``docs``, whatever else it holds; the last returns the packed pieces with their
token ids.  Rows whose text is null or has no letter leave at the first stage, so later
stages see text only.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, language, packing, personal_data, simhash
from orderlake.llm.corpus import read_corpus, prepare_session
from orderlake.llm.encoding import vocabulary_path
from orderlake.session import new_work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts whose language cannot be told, and fill in the language of documents without a label.

    The model learns from the documents' own labels.  Without any label there is no language to
    tell, and every text with a letter stays.
    """
    prepare_session(spark)
    model = language.fit_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       language.language(model, F.col("text"))["lang"].alias("told"))
    filled = {"lang": F.coalesce("doc.lang", "told").alias("lang")}
    return told.filter(F.col("told") != language.UNDETERMINED).select(
        *[filled.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    A document is its id and text together, so different texts under one id, or without an id,
    are judged one by one.  Rows that repeat both are copies: one of them stays.
    """
    prepare_session(spark)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    found = simhash.near_duplicates(keyed.select("key", "doc.text"), id_column="key").groupBy(
        F.col("doc_id").alias("key")).agg(F.first("component_id").alias("group"), F.count("*").alias("rows")).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = keyed.select("key", "doc.doc_id").join(found, "key").groupBy("group").agg(F.min(order)["key"].alias("key"))
    rest = keyed.join(found.join(kept, "key", "left_anti").select("key"), "key", "left_anti")
    if not found.filter("rows > 1").isEmpty():
        rest = rest.dropDuplicates(["key"])
    return rest.select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    leaks = decontamination.benchmark_leaks(read_corpus(spark, folder, "benchmark"), F.col("text"))
    return docs.filter(F.size(leaks) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars``, if there, follows the new text."""
    found = personal_data.find_personal_data(docs).select(
        F.col("text_key").alias("key"), F.concat("certain", "added").alias("spans")).filter(
        F.size("spans") > 0).dropDuplicates(["key"])
    joined = docs.join(found, personal_data.text_key(docs["doc_id"], docs["text"]) == found["key"], "left")
    text = F.when(found["spans"].isNull(), docs["text"]).otherwise(personal_data.redacted(docs["text"], found["spans"]))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    prepare_session(spark)
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; every stage's result is written and read again."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        path = new_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
