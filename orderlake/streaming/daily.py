"""Running daily sales from the order stream alone.

A streaming aggregation keyed by order date keeps, per date, the sum of
accepted totals, the number of messages and the number of non-NULL totals.
There is no watermark: a message of any lateness updates its own date,
exactly as the rollup does.  State holds one row per date, so it stays
small however long the stream runs.  After each batch the updated dates
are merged into a result table whose batches appear through commit
markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.aggregates import row_count
from orderlake.functions.time import calendar_date
from orderlake.operators.decode import accepted_messages
from orderlake.schemas import MONEY_SUM
from orderlake.streaming.commits import BatchLog, new_attempt

DAILY = "daily_sales"


def daily_sales_stream(messages: DataFrame) -> DataFrame:
    """Streaming per-date sum (NULL once any total is NULL) and count of accepted messages."""
    return (accepted_messages(messages)
            .groupBy(calendar_date("order_date").alias("sales_date"))
            .agg(F.sum("total").alias("sum_total"), F.count("total").alias("totals"),
                 row_count().alias("order_count"))
            .select("sales_date",
                    F.when(F.col("totals") == F.col("order_count"), F.col("sum_total"))
                    .cast(MONEY_SUM).alias("total_sales"),
                    "order_count"))


class _MergeUpdates:
    def __init__(self, log: BatchLog):
        self.log = log

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return  # already committed before a restart
        last = batch_id - 1 if batch_id > 0 else None  # Spark runs n only after n - 1 committed
        merged = updates
        if last is not None:
            previous = self.log.read_batch(DAILY, last)
            merged = previous.join(updates.select("sales_date"), "sales_date", "left_anti").unionByName(updates)
        attempt = new_attempt()
        self.log.write(merged, DAILY, batch_id, attempt)
        self.log.commit(batch_id, attempt)


def start_daily_sales(messages: DataFrame, location: str, trigger: dict | None = None,
                      spread_partitions: int | None = None) -> StreamingQuery:
    """Start the query.  ``spread_partitions`` round-robins each batch over that many
    tasks before decoding, for sources that deliver fewer splits than there are
    cores (a topic with few partitions, or a few unsplittable files)."""
    log = BatchLog(messages.sparkSession, location)
    if spread_partitions:
        messages = messages.repartition(spread_partitions)
    writer = (daily_sales_stream(messages).writeStream.outputMode("update")
              .foreachBatch(_MergeUpdates(log))
              .option("checkpointLocation", f"{location}/checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_daily_sales(spark, location: str) -> DataFrame | None:
    log = BatchLog(spark, location)
    last = log.last_committed()
    return None if last is None else log.read_batch(DAILY, last)
