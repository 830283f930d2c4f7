"""The order topic: reading it as a stream and publishing encoded orders to it.

Offline, the topic is a folder of Parquet message files with the columns
of ``schemas.ORDER_MESSAGES`` (seq, topic_partition, msg_offset, broker_ts,
payload), consumed oldest file first (by modification time), so files must be
written in arrival order.  Online, it is a Kafka
topic read from the earliest offset; Kafka needs the spark-sql-kafka
package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_FIELDS, ORDER_MESSAGES

# Kafka offsets are per partition; seq = partition * 2^40 + offset keeps them unique.
_PARTITION_SHIFT = 1 << 40


def read_order_stream(spark: SparkSession, folder: str | None = None, *, files: str | None = None,
                      kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """The topic as a streaming DataFrame with the message columns, from the start.

    Offline, ``folder`` holds the message files (or is a glob of them); ``files`` is an optional
    glob on file names (such as ``order_messages*.parquet``) when the
    folder holds other tables too; ``recursive`` also reads files in
    sub-folders.  ``max_files_per_trigger`` bounds the size of a batch;
    on Kafka, ``maxOffsetsPerTrigger`` does (5 million messages if not given).
    """
    if kafka is not None:
        raw = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
               .option("maxOffsetsPerTrigger", 5_000_000)
               .options(**kafka).load())
        return kafka_records_to_messages(raw)
    reader = spark.readStream.schema(ORDER_MESSAGES)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Kafka records (partition, offset, timestamp, value) as order messages.

    The payload is the value decoded as UTF-8; seq is unique across partitions.
    """
    return records.select(
        (F.col("partition").cast("bigint") * F.lit(_PARTITION_SHIFT) + F.col("offset")).alias("seq"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("payload"))


def order_time_text(ts: str = "order_date") -> F.Column:
    """yyyy-MM-ddTHH:mm:ss, plus a six-digit fraction only when microseconds are not zero."""
    # The text of a zone-less time is the same in every session zone; it drops trailing zeros.
    text = F.translate(F.col(ts).cast("string"), " ", "T")
    return F.when(F.instr(text, ".") == 0, text).otherwise(F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Each order row as (order_id, payload): a JSON object with exactly the ten keys,
    NULLs written as null, money as JSON numbers equal to the stored decimals."""
    fields = [order_time_text().alias("order_date") if f == "order_date" else F.col(f) for f in ORDER_FIELDS]
    return orders.select(
        "order_id",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"))


def publish_orders(orders: DataFrame, path: str | None = None, *, kafka: dict[str, str] | None = None) -> None:
    """Write encoded orders to the topic with no message key (or as text lines to ``path``)."""
    payloads = encode_orders(orders).select(F.col("payload").alias("value"))
    if kafka is not None:
        payloads.write.format("kafka").options(**kafka).save()
    else:
        payloads.write.mode("errorifexists").text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written offline by ``publish_orders``, as (order_id, payload)."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.order_id").cast("bigint").alias("order_id"),
                       F.col("value").alias("payload"))
