"""Consuming the order topic into the fact table, the daily rollup and a dashboard snapshot.

One checkpointed ``foreachBatch`` query does, per micro-batch:

1. decode and validate the messages (parsed once, kept for the batch);
2. write refused messages with their reasons to the quarantine table;
3. append each order id's first accepted arrival in the batch, with its place
   in the arrival order; readers of the fact table take the earliest arrival
   of each id that is not stored already;
4. add the batch's totals and counts to the rollup, per order date: every
   accepted message (``rollup_counts="accepted"``) or only orders that enter
   the fact table (``"inserted"``);
5. optionally keep per-product-name totals of the fact table and write a
   fresh dashboard snapshot from them and the rollup;
6. write the batch's commit marker, which makes 2-5 visible together.

Every run of a batch writes into folders of its own attempt, and readers
take only the attempt a marker names (see ``commits``).  Batches run in
order, and a batch id that already has a marker is skipped, so a restart
from the checkpoint neither loses nor double-counts a batch.
Topic partitions may be read in any order: when an order's earlier arrival
comes in a later batch, it takes the place of the arrival counted before, so
the result does not depend on how the topic is split into batches.

A batch costs what it holds.  With ``"inserted"`` counts or snapshots it must
know which of its ids are new.  Order ids rise over time, so history is kept in
folders of consecutive ids, and a batch reads only the folders its own ids lie
in: mostly the newest ones, and an old one for a late redelivery.  The first
batch files the stored orders' ids in the same way, once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.aggregates import zero_if_null_money
from orderlake.functions.time import utc_date
from orderlake.operators.decode import ARRIVAL_ORDER, classify_messages
from orderlake.operators.dedup import fact_changes, first_arrivals, near_ids_of, with_id_block
from orderlake.operators.rollup import add_to_running_rollup, rollup_from_running, running_rollup
from orderlake.plans import dashboard
from orderlake.schemas import ARRIVALS, DAILY_ROLLUP, MONEY_SUM, ORDER_FIELDS, ORDER_IDS
from orderlake.sources.tables import spread_for_cpu
from orderlake.streaming.commits import BatchLog, new_attempt

FACTS, REJECTS, CHANGES, ROLLUP = "facts", "rejects", "fact_changes", "rollup"
PRODUCT_TOTALS, SNAPSHOTS, STORED_IDS = "product_totals", "snapshots", "stored_ids"


@dataclass
class IngestTables:
    """Where the ingest keeps its outputs, and how to read their committed state."""

    spark: SparkSession
    location: str
    stored_orders: DataFrame
    stored_rollup: DataFrame

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.spark, self.location, {FACTS: ARRIVALS, STORED_IDS: ORDER_IDS})

    def fact_table(self) -> DataFrame:
        """Stored orders plus the earliest committed arrival of every other order id."""
        base = self.stored_orders.select(*ORDER_FIELDS)
        added = self.log.read_committed(FACTS)
        if added is None:
            return base
        new = first_arrivals(added).join(base.select("order_id"), "order_id", "left_anti")
        return base.unionByName(new.select(*ORDER_FIELDS))

    def rollup(self) -> DataFrame:
        """The committed rollup; the stored one before any batch."""
        last = self.log.last_committed()
        if last is None:
            return self.stored_rollup.select(*DAILY_ROLLUP.fieldNames())
        return rollup_from_running(self.log.read_batch(ROLLUP, last))

    def rejects(self) -> DataFrame | None:
        return self.log.read_committed(REJECTS)

    def fold(self) -> int | None:
        """Fold committed batches of the fact and quarantine outputs into one table each
        (run now and then, for example daily); returns the last batch folded."""
        self.log.fold(REJECTS)
        return self.log.fold(FACTS)

    def snapshot(self) -> DataFrame | None:
        last = self.log.last_committed()
        if last is None:
            return None
        attempt = self.log.marker(last)["attempt"]
        return self.spark.read.text(f"{self.log.path(SNAPSHOTS)}/batch_id={last}/attempt={attempt}")


def _add_product_totals(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product name: orders, and sums and non-NULL counts of quantity and total, after ``changes``."""
    sign = F.col("sign")
    add = changes.select("product_name", (sign * F.col("quantity")).alias("qty"),
                         F.when(F.col("quantity").isNotNull(), sign).alias("qty_n"),
                         (sign * F.col("total")).alias("rev"),
                         F.when(F.col("total").isNotNull(), sign).alias("rev_n"), sign.alias("orders"))
    both = add if previous is None else previous.unionByName(add)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("qty", "qty_n", "rev_n", "orders")]
    return (both.groupBy("product_name")
            .agg(F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("rev"), *counts)
            .filter("orders > 0"))


def _snapshot_from_totals(totals: DataFrame, rollup: DataFrame, as_of: dt.date) -> DataFrame:
    per_name = totals.select("product_name",
                             F.when(F.col("qty_n") > 0, F.col("qty")).alias("total_quantity"),
                             F.when(F.col("rev_n") > 0, F.col("rev")).alias("total_revenue"))
    total = totals.agg(zero_if_null_money(F.sum("rev")).alias("total_sales"))
    return dashboard.assemble_snapshot(total, dashboard.today_sales(rollup, as_of),
                                       dashboard.rank_top_products(per_name), dashboard.sales_trend(rollup, as_of))


def changes_of_batch(log: BatchLog, firsts: DataFrame, last: int | None, stored: DataFrame) -> DataFrame:
    """What a batch's first arrivals change in the fact table after batch ``last``, read from the blocks of its ids."""
    earlier = near_ids_of(log.read_committed(FACTS, upto=last), firsts) if last is not None else None
    return fact_changes(firsts, earlier, near_ids_of(stored, firsts))


class OrderIngest:
    """The per-batch work of the ingest stream (see module docstring)."""

    def __init__(self, tables: IngestTables, rollup_counts: str = "accepted",
                 snapshot: bool = False, as_of: dt.date | None = None, fold_every: int | None = None):
        if rollup_counts not in ("accepted", "inserted"):
            raise ValueError("rollup_counts must be 'accepted' or 'inserted'")
        self.tables = tables
        self.rollup_counts = rollup_counts
        self.snapshot = snapshot
        self.as_of = as_of
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log = self.tables.log
        if log.is_committed(batch_id):
            return  # already committed before a restart
        # Spark starts batch n only after batch n - 1 has committed.
        last = batch_id - 1 if batch_id > 0 else None
        spark = batch.sparkSession
        classified = classify_messages(spread_for_cpu(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(spark, log, last, classified, batch_id, new_attempt())
        finally:
            classified.unpersist()
        if self.fold_every and (batch_id + 1) % self.fold_every == 0:
            self.tables.fold()

    def _process(self, spark, log: BatchLog, last, classified: DataFrame, batch_id: int, attempt: str) -> None:
        log.write(classified.filter(F.col("reject_reason").isNotNull())
                  .select("seq", "topic_partition", "msg_offset", "payload", "reject_reason"),
                  REJECTS, batch_id, attempt)

        accepted = classified.filter(F.col("reject_reason").isNull())
        log.write(with_id_block(first_arrivals(accepted, keep_arrival=True).select(*ARRIVAL_ORDER, *ORDER_FIELDS)),
                  FACTS, batch_id, attempt)

        changes = None
        if self.snapshot or self.rollup_counts == "inserted":
            if last is None:
                log.write(with_id_block(self.tables.stored_orders.select("order_id")), STORED_IDS, batch_id, attempt)
                stored = log.read_attempt(STORED_IDS, batch_id, attempt)
            else:
                stored = log.read_batch(STORED_IDS, 0)
            firsts = log.read_attempt(FACTS, batch_id, attempt)
            log.write(changes_of_batch(log, firsts, last, stored), CHANGES, batch_id, attempt)
            changes = log.read_attempt(CHANGES, batch_id, attempt)

        previous = log.read_batch(ROLLUP, last) if last is not None else running_rollup(self.tables.stored_rollup)
        counted = accepted.withColumn("sign", F.lit(1)) if self.rollup_counts == "accepted" else changes
        log.write(add_to_running_rollup(previous, counted), ROLLUP, batch_id, attempt)

        info = {}
        if self.snapshot:
            rollup = rollup_from_running(log.read_attempt(ROLLUP, batch_id, attempt))
            before = (log.read_batch(PRODUCT_TOTALS, last) if last is not None else
                      _add_product_totals(None, self.tables.stored_orders.withColumn("sign", F.lit(1))))
            log.write(_add_product_totals(before, changes), PRODUCT_TOTALS, batch_id, attempt)
            totals = log.read_attempt(PRODUCT_TOTALS, batch_id, attempt)
            as_of = self.as_of or self._latest_arrival(log, last, classified)
            info["as_of"] = as_of.isoformat()
            snap = dashboard.snapshot_json(_snapshot_from_totals(totals, rollup, as_of))
            snap.coalesce(1).write.mode("errorifexists").text(
                f"{log.path(SNAPSHOTS)}/batch_id={batch_id}/attempt={attempt}")
        log.commit(batch_id, attempt, **info)

    @staticmethod
    def _latest_arrival(log: BatchLog, last, classified: DataFrame) -> dt.date:
        """'Today' for a live dashboard: the UTC date of the newest message received so far."""
        newest = classified.agg(F.max(utc_date("broker_ts"))).collect()[0][0]
        before = log.marker(last).get("as_of") if last is not None else None
        dates = [d for d in (newest, dt.date.fromisoformat(before) if before else None) if d]
        return max(dates) if dates else dt.date.today()


def start_ingest(stream: DataFrame, tables: IngestTables, *, rollup_counts: str = "accepted",
                 snapshot: bool = False, as_of: dt.date | None = None, fold_every: int | None = 100,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest query; its checkpoint lives beside its outputs.

    ``fold_every`` folds the committed fact and quarantine batches into a new
    segment after every that many batches, so readers keep opening few files.
    """
    handler = OrderIngest(tables, rollup_counts, snapshot, as_of, fold_every)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{tables.location}/checkpoint"))
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()
