"""Bursts of orders, reported while the order topic is read as a stream.

The first arrival of an order id counts.  An earlier one may still come in a later batch and give the order to another
customer, time or total.  So every batch first works out which orders enter and which leave, from the folders of
its own order ids, and keeps these signed changes.  Adding them up gives a customer's present orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.bursts import order_bursts
from orderlake.operators.decode import accepted_messages
from orderlake.operators.dedup import fact_changes, first_arrivals, near_ids_of, with_id_block
from orderlake.operators.joins import maybe_broadcast
from orderlake.schemas import ARRIVALS, ORDERS
from orderlake.sources.tables import spread_for_cpu
from orderlake.streaming.commits import BatchLog, new_attempt

ARRIVED, CHANGES, REPORTS = "arrivals", "order_changes", "bursts"
_ORDER = ["order_id", "customer_id", "order_date", "total"]


def _log(spark: SparkSession, location: str) -> BatchLog:
    return BatchLog(spark, location, {ARRIVED: ARRIVALS})


def _present(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_ORDER).agg(F.sum("sign").alias("held")).filter("held > 0").drop("held")


def bursts_after(changes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The bursts, as they stand after ``changes``, of every customer that gained or lost an order by them.

    A customer without a burst has one row of NULLs, which withdraws earlier reports.  Earlier changes are scanned for
    these customers; only theirs are grouped.
    """
    customers = maybe_broadcast(changes.select("customer_id").filter("customer_id IS NOT NULL").distinct())
    history = reduce(DataFrame.unionByName, [changes] if earlier is None else [earlier, changes])
    found = order_bursts(_present(history.join(customers, "customer_id", "left_semi")))
    return customers.join(found, "customer_id", "left")


class _ReportBursts:
    def __init__(self, log: BatchLog, fold_every: int | None):
        self.log = log
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log, attempt = self.log, new_attempt()
        if log.is_committed(batch_id):
            return  # already committed before a restart
        firsts = with_id_block(first_arrivals(accepted_messages(spread_for_cpu(batch)), keep_arrival=True))
        log.write(firsts.select(*ARRIVALS.names), ARRIVED, batch_id, attempt)
        new = log.read_attempt(ARRIVED, batch_id, attempt)
        before = log.read_committed(ARRIVED, upto=batch_id - 1) if batch_id else None
        changes = fact_changes(new, None if before is None else near_ids_of(before, new), new.limit(0))
        log.write(changes.select("sign", *_ORDER), CHANGES, batch_id, attempt)
        earlier = log.read_committed(CHANGES, upto=batch_id - 1) if batch_id else None
        log.write(bursts_after(log.read_attempt(CHANGES, batch_id, attempt), earlier), REPORTS, batch_id, attempt)
        log.commit(batch_id, attempt)
        if self.fold_every and (batch_id + 1) % self.fold_every == 0:
            log.fold(ARRIVED)
            log.fold(CHANGES)


def start_bursts(messages: DataFrame, location: str, trigger: dict | None = None,
                 fold_every: int | None = 100) -> StreamingQuery:
    """Write each batch's new and changed bursts to ``<location>/bursts``; checkpoint beside it.

    A customer's latest report replaces all earlier ones.  Every ``fold_every`` batches, kept orders are rewritten as
    one segment, so readers open few files.
    """
    writer = (messages.writeStream.foreachBatch(_ReportBursts(_log(messages.sparkSession, location), fold_every))
              .option("checkpointLocation", f"{location}/checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_bursts(spark: SparkSession, location: str) -> DataFrame:
    """All bursts as they stand after the last committed batch."""
    changes = _log(spark, location).read_committed(CHANGES)
    return order_bursts(spark.createDataFrame([], ORDERS) if changes is None else _present(changes))
