"""Parquet tables in a folder, and versioned tables that are replaced atomically.

A *folder of tables* holds one ``<name>.parquet`` per table (a file or a
directory of part files).  A *versioned table* is a directory of complete
versions, each in a folder of its own, plus commit markers written last, so a
reader never sees a half-written table and a failed rewrite leaves the old
version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
               format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.<format>`` (Parquet by default); ``columns`` prunes the scan early."""
    df = spark.read.format(format).options(**(options or {})).load(f"{folder.rstrip('/')}/{name}.{format}")
    return df.select(*columns) if columns else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores if it arrives in fewer splits.

    Decoding JSON is CPU-bound; a source of a few large files would
    otherwise be decoded by a few tasks.  Sources already split at least
    as finely as the cluster's parallelism are left as they are, so large
    inputs gain no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", format: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write ``df`` as a table at ``path``; by default only if nothing is there yet."""
    writer = df.write.mode(mode).format(format).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _markers(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def committed_ids(spark: SparkSession, markers: str, key: str, extra: str | None = None) -> DataFrame | None:
    """Commit markers under ``markers`` as a DataFrame of ``key`` (and ``extra`` fields), or None.

    Each commit is its own new directory ``<key>=<n>``; a marker is only ever
    added, never rewritten, so a reader sees either the old or the new state.
    """
    fields = f"committed boolean, {key} bigint" + (f", {extra}" if extra else "")
    names = [key] + ([e.split()[0] for e in extra.split(",")] if extra else [])
    try:
        return spark.read.schema(fields).json(markers).filter(F.col("committed")).select(*names)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            return None
        raise


def write_marker(spark: SparkSession, markers: str, key: str, value: int, **info) -> None:
    """Add the marker ``<key>=<value>``; fails if it already exists."""
    cols = [F.lit(True).alias("committed")] + [F.lit(v).alias(k) for k, v in info.items()]
    (spark.range(1).select(*cols).coalesce(1)
     .write.mode("errorifexists").json(f"{markers}/{key}={value}"))


def _latest(spark: SparkSession, path: str, version: int | None = None, extra: str = ""):
    ids = committed_ids(spark, _markers(path), "version", extra="folder string" + extra)
    if ids is None:
        return None
    if version is not None:
        ids = ids.filter(F.col("version") == version)
    row = ids.orderBy(F.col("version").desc()).limit(1).collect()
    return tuple(row[0]) if row else None


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version number of a versioned table, or None."""
    latest = _latest(spark, path)
    return None if latest is None else latest[0]


def read_versioned(spark: SparkSession, path: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
    """The current version of a versioned table, or the committed ``version`` given.

    A partitioned table without rows has no files to take a schema from and needs ``schema``.
    """
    latest = _latest(spark, path, version)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path.rstrip('/')}/{latest[1]}")


def replace_versioned(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      max_records_per_file: int | None = None, **info) -> int:
    """Write ``df`` as the next version of the table at ``path`` and make it current.

    The version goes into a folder of its own; the commit marker naming it
    (with any ``info`` fields) is written only after its files are complete, so readers switch from the
    old complete table to the new one, and a failed rewrite leaves nothing a
    reader would see.  Old versions stay for readers still scanning them.
    """
    spark = df.sparkSession
    version = (current_version(spark, path) or 0) + 1
    folder = f"v={version}-{uuid.uuid4().hex[:12]}"
    # Files become visible through the marker, not the directory, so tasks may
    # commit straight into the version folder (one rename per file, not two).
    writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{folder}")
    write_marker(spark, _markers(path), "version", version, folder=folder, **info)
    return version


def create_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Create the store's tables as empty versioned tables under ``location`` if absent.

    Returns the path of each table.  Existing tables are left untouched.
    """
    from orderlake.schemas import CUSTOMERS, DAILY_ROLLUP, ORDERS, PRODUCTS

    paths = {}
    for name, schema in {"orders": ORDERS, "daily_sales": DAILY_ROLLUP, "products": PRODUCTS,
                         "customers": CUSTOMERS}.items():
        path = f"{location.rstrip('/')}/{name}"
        if current_version(spark, path) is None:
            replace_versioned(spark.createDataFrame([], schema), path)
        paths[name] = path
    return paths
