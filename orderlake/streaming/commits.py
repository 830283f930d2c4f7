"""Per-batch outputs made visible together by a commit marker.

Each run of a micro-batch is an *attempt* with its own id.  The attempt
writes each of its outputs into ``<output>/batch_id=<n>/attempt=<id>`` and
then adds the marker ``_commits/batch_id=<n>`` naming the attempt.  Readers
take, for every committed batch, only the files of its committed attempt,
so a batch's outputs appear together or not at all, files left by a failed
attempt are never read, and nothing is ever deleted or overwritten.  A
batch id that already has a marker is skipped when it is delivered again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.tables import committed_ids, replace_versioned


def new_attempt() -> str:
    return uuid.uuid4().hex[:16]


class BatchLog:
    """``by_last_column`` names outputs kept in folders by the last column of their schema, so readers can skip folders."""

    def __init__(self, spark: SparkSession, location: str, by_last_column: dict[str, StructType] | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.by_last_column = by_last_column or {}

    def _read(self, output: str, base: str, paths: list[str]) -> DataFrame:
        """Folders of one output, all below ``base``."""
        schema = self.by_last_column.get(output)
        if schema is None:
            return self.spark.read.parquet(*paths)
        # A partitioned output without rows has no file that could tell its schema.
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)

    def _folders(self, output: str) -> list[str]:
        return self.by_last_column[output].names[-1:] if output in self.by_last_column else []

    @property
    def markers(self) -> str:
        return f"{self.location}/_commits"

    def path(self, output: str) -> str:
        return f"{self.location}/{output}"

    def committed(self) -> DataFrame | None:
        """(batch_id, attempt) of every committed batch, or None before the first commit.

        Lists every marker; readers outside the stream use it.  The stream's
        own batches use the point reads below, since Spark runs batch n only
        after batch n - 1 has committed.
        """
        return committed_ids(self.spark, self.markers, "batch_id", extra="attempt string")

    def last_committed(self) -> int | None:
        done = self.committed()
        return None if done is None else done.agg(F.max("batch_id")).collect()[0][0]

    def marker(self, batch_id: int) -> dict:
        """The marker of one batch ({} if it has none), read by its own path."""
        try:
            rows = self.spark.read.json(f"{self.markers}/batch_id={batch_id}").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return rows[0].asDict() if rows else {}

    def is_committed(self, batch_id: int) -> bool:
        return bool(self.marker(batch_id).get("committed"))

    def attempts(self, after: int, upto: int) -> list[tuple[int, str]]:
        """(batch, attempt) for the committed batches after ``after`` up to ``upto``,
        read from their markers by explicit path (no listing of older markers)."""
        if upto <= after:
            return []
        paths = [f"{self.markers}/batch_id={b}" for b in range(after + 1, upto + 1)]
        rows = self.spark.read.schema("committed boolean, attempt string, batch bigint").json(paths).collect()
        return sorted((r["batch"], r["attempt"]) for r in rows if r["committed"])

    def write(self, df: DataFrame, output: str, batch_id: int, attempt: str) -> None:
        """Write one attempt's part of ``output`` into a folder of its own."""
        (df.write.mode("errorifexists").partitionBy(*self._folders(output))
         .parquet(f"{self.path(output)}/batch_id={batch_id}/attempt={attempt}"))

    def read_attempt(self, output: str, batch_id: int, attempt: str) -> DataFrame:
        return self._read(output, self.path(output), [f"{self.path(output)}/batch_id={batch_id}/attempt={attempt}"])

    def read_batch(self, output: str, batch_id: int) -> DataFrame:
        """One committed batch's part of ``output``."""
        return self.read_attempt(output, batch_id, self.marker(batch_id)["attempt"])

    def folded_path(self, output: str) -> str:
        return f"{self.location}/{output}_folded"

    def folded_segments(self, output: str) -> list[tuple[int, str, int]]:
        """(segment, folder, last batch) of every folded segment of ``output``, oldest first."""
        segments = committed_ids(self.spark, f"{self.folded_path(output)}/_commits", "version",
                                 extra="folder string, upto bigint")
        return [] if segments is None else sorted(tuple(r) for r in segments.collect())

    def read_committed(self, output: str, upto: int | None = None) -> DataFrame | None:
        """All committed rows of an appended output, up to batch ``upto`` (a batch known
        to be committed) or, if not given, up to the newest marker.

        Rows of folded segments (see ``fold``) come from those; later batches
        are read from their committed attempts' folders by explicit path, so
        old batch folders and markers are never listed.
        """
        last = upto if upto is not None else self.last_committed()
        if last is None:
            return None
        folded, after = [], -1
        for _, folder, seg_upto in self.folded_segments(output):
            if seg_upto <= last:
                folded.append(f"{self.folded_path(output)}/{folder}")
                after = max(after, seg_upto)
        recent = [f"{self.path(output)}/batch_id={b}/attempt={a}" for b, a in self.attempts(after, last)]
        parts = [self._read(output, base, paths) for base, paths in
                 ((self.folded_path(output), folded), (self.path(output), recent)) if paths]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def fold(self, output: str, rows_per_file: int = 2_000_000) -> int | None:
        """Rewrite the committed batches since the previous fold into one new segment of
        the output's folded table, so readers open a few large files instead of one
        folder per batch.  Each fold writes only new batches.  Returns the last batch
        folded.  Batch folders stay in place (they are only no longer read); the
        stream may keep running meanwhile.
        """
        last = self.last_committed()
        if last is None:
            return None
        segments = self.folded_segments(output)
        after = max((seg[2] for seg in segments), default=-1)
        if last <= after:
            return after
        paths = [f"{self.path(output)}/batch_id={b}/attempt={a}" for b, a in self.attempts(after, last)]
        replace_versioned(self._read(output, self.path(output), paths), self.folded_path(output), partition_by=self._folders(output),
                          max_records_per_file=rows_per_file, upto=last)
        return last

    def commit(self, batch_id: int, attempt: str, **info) -> None:
        """Make the attempt's outputs visible.  Fails if the batch already has a marker."""
        cols = [F.lit(True).alias("committed"), F.lit(attempt).alias("attempt"),
                F.lit(batch_id).cast("bigint").alias("batch")]
        cols += [F.lit(v).alias(k) for k, v in info.items()]
        (self.spark.range(1).select(*cols).coalesce(1)
         .write.mode("errorifexists").json(f"{self.markers}/batch_id={batch_id}"))
