"""Publishing stored orders as messages and reading them back."""

import json

from orderlake.operators.decode import classify_messages
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.messages import encode_orders, publish_orders, read_published
from orderlake.sources.tables import read_table
from pyspark.sql import functions as F


def test_encode_then_decode_is_identity(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/odd", "store_orders")
    encoded = encode_orders(orders)
    messages = encoded.select(F.col("order_id").alias("seq"), F.lit(0).alias("topic_partition"),
                              F.col("order_id").alias("msg_offset"), F.current_timestamp().alias("broker_ts"),
                              "payload")
    decoded = classify_messages(messages)
    # Only rows that break a stored check themselves may be refused.
    refused = decoded.filter(F.col("reject_reason").isNotNull()).select("seq").collect()
    breaking = orders.filter(F.col("order_id").isNull() | F.col("order_date").isNull()
                             | (F.char_length("product_name") > 100) | (F.char_length("payment_method") > 50)
                             | (F.char_length("shipping_address") > 200)).select("order_id").collect()
    assert sorted(refused) == sorted(breaking)
    back = decoded.filter(F.col("reject_reason").isNull()).select(*ORDER_FIELDS)
    kept = orders.join(decoded.filter(F.col("reject_reason").isNull()).select(F.col("seq").alias("order_id")),
                       "order_id", "left_semi")
    assert back.exceptAll(kept).count() == 0 and kept.exceptAll(back).count() == 0


def test_payload_shape(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/odd", "store_orders")
    for row in encode_orders(orders).limit(200).collect():
        body = json.loads(row["payload"])
        assert list(body) == ORDER_FIELDS and body["order_id"] == row["order_id"]
        date = body["order_date"]
        assert "T" in date and (len(date) == 19 or len(date) == 26)


def test_publish_to_folder(spark, data_dir, scratch):
    orders = read_table(spark, f"{data_dir}/sf0.001", "store_orders")
    publish_orders(orders, f"{scratch}/topic")
    back = read_published(spark, f"{scratch}/topic")
    assert back.count() == orders.count()
    assert back.select("order_id").exceptAll(orders.select("order_id")).count() == 0
