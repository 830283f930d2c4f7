"""Table and message schemas.

Ids and counts are 64-bit; money is decimal(10,2) per row and decimal(20,2)
once summed; order times are zone-less wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten keys of an order message, in the producer's order.
ORDER_FIELDS = [
    "order_id", "customer_id", "product_id", "product_name", "quantity",
    "price", "total", "order_date", "payment_method", "shipping_address",
]

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("total", MONEY),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

#: Orders with their place in the arrival order, in folders by range of order ids.
ARRIVALS = T.StructType([
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    *ORDERS.fields,
    T.StructField("id_block", T.LongType()),
])

ORDER_IDS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("id_block", T.LongType()),
])

DAILY_ROLLUP = T.StructType([
    T.StructField("sales_date", T.DateType()),
    T.StructField("total_sales", MONEY_SUM),
    T.StructField("order_count", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("category", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

BASKET_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

CATALOG_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Text limits of the stored order table (characters).
TEXT_LIMITS = {"product_name": 100, "payment_method": 50, "shipping_address": 200}
