"""Deduplicating the order topic as a stream, with no stored table.

Accepted messages are appended by Spark's own file sink, whose log shows readers the files of complete batches only
and keeps a replayed batch from counting twice.  So a batch costs what it holds, whatever came before.  Readers take
the earliest arrival of each order id, by (broker_ts, topic_partition, msg_offset), over all batches; the result is
the same however the topic is split into batches and in whatever order its partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.decode import ARRIVAL_ORDER, accepted_messages
from orderlake.operators.dedup import first_arrivals
from orderlake.schemas import ORDER_FIELDS, ORDERS


def start_dedup(messages: DataFrame, location: str, trigger: dict | None = None,
                spread_partitions: int | None = None) -> StreamingQuery:
    """Append accepted messages to ``<location>/orders``; checkpoint beside it.

    ``spread_partitions`` deals each batch over that many tasks before decoding, for sources that arrive in few splits.
    """
    dealt = messages.repartition(spread_partitions) if spread_partitions else messages
    writer = (accepted_messages(dealt).select(*ARRIVAL_ORDER, *ORDER_FIELDS).writeStream.format("parquet")
              .option("path", f"{location}/orders").option("checkpointLocation", f"{location}/checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_dedup_output(spark: SparkSession, location: str) -> DataFrame:
    """The first arrivals over all complete batches (empty before the first one)."""
    try:
        arrived = spark.read.parquet(f"{location}/orders")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ORDERS)
        raise
    return first_arrivals(arrived).select(*ORDER_FIELDS)
