"""Data logic of the Kafka and database connectors, on made-up records (no broker or database here)."""

import datetime as dt

from orderlake.operators.decode import classify_messages
from orderlake.sources.database import rows_to_export
from orderlake.sources.messages import encode_orders, kafka_records_to_messages
from orderlake.sources.tables import read_table

KAFKA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_kafka_records_become_messages(spark):
    t = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up topic records: two partitions with overlapping offsets.
    records = spark.createDataFrame([
        (None, b'{"order_id": 1}', "orders", 0, 5, t),
        (None, '{"x": "é"}'.encode(), "orders", 1, 5, t),
    ], KAFKA)
    rows = kafka_records_to_messages(records).orderBy("seq").collect()
    assert [r["payload"] for r in rows] == ['{"order_id": 1}', '{"x": "é"}']
    assert rows[0]["seq"] != rows[1]["seq"]
    assert [(r["topic_partition"], r["msg_offset"]) for r in rows] == [(0, 5), (1, 5)]


def test_published_payloads_read_back_from_kafka_records(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/sf0.001", "store_orders")
    records = encode_orders(orders).selectExpr(
        "CAST(NULL AS BINARY) AS key", "CAST(payload AS BINARY) AS value", "'orders' AS topic",
        "0 AS partition", "order_id AS offset", "current_timestamp() AS timestamp")
    decoded = classify_messages(kafka_records_to_messages(records))
    assert decoded.filter("reject_reason IS NOT NULL").count() == 0
    back = decoded.select(*orders.columns)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_export_skips_ids_already_present(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/odd", "store_orders")
    present = orders.filter("order_id % 3 = 0").select("order_id")
    new = rows_to_export(orders, present)
    assert new.count() == orders.filter("order_id % 3 <> 0").count()
    assert rows_to_export(orders, orders.select("order_id")).count() == 0
