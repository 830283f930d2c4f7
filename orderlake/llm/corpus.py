"""Reading the corpus, and bounded samples of its labelled rows."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import orderlake
from orderlake.session import checkpoint_root


def prepare_session(spark: SparkSession) -> None:
    """Once per session: make sure of a checkpoint folder, and send this package to the executors' Python workers."""
    context = spark.sparkContext
    if getattr(context, "_orderlake_shipped", False):
        return
    checkpoint_root(spark)
    package = os.path.dirname(os.path.abspath(orderlake.__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="orderlake-code-"), "orderlake"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
    context._orderlake_shipped = True


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of the corpus folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sample_by_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of every class, chosen by a hash of ``key``; all rows of smaller classes.

    Classes are few (languages, labels); their sizes are counted first.
    """
    sizes = {value: n for value, n in rows.groupBy(label).count().collect() if value is not None}
    share: Column = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / n))).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    return rows.filter(place < share)


def hash_fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def look_up(rows: DataFrame, facts: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` left-joined with ``facts`` on ``key``, without a hot key in one task.

    ``facts`` has one row per key; its column ``uses`` tells how many of ``rows`` ask for it, and is
    dropped.  Keys that over a thousandth of these rows ask for are fewer than a thousand: they are
    broadcast, so ``facts`` must hold no long values.  All others meet their rows by key.
    """
    most = (facts.agg(F.sum(uses)).first()[0] or 0) // 1000 + 1
    hot = facts.filter(F.col(uses) > most).drop(uses).withColumn("is_hot", F.lit(True))
    other = facts.filter(F.col(uses) <= most).drop(uses)
    marked = rows.join(F.broadcast(hot), key, "left")
    return marked.filter("is_hot").drop("is_hot").unionByName(
        marked.filter("is_hot is null").select(*rows.columns).join(other, key, "left"))
