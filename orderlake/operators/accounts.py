"""Customer accounts: loading them from orders, and erasing personal data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import calendar_date
from orderlake.operators.decode import ARRIVAL_ORDER, classify_messages
from orderlake.schemas import CUSTOMERS, ORDER_FIELDS


def register_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The customers table with an account for every buyer.

    New accounts have no name or email; they joined on the date of their first order.  Existing rows stay as they are.
    """
    existing = customers.select(*CUSTOMERS.fieldNames())
    buyers = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(calendar_date(F.min("order_date")).alias("join_date")))
    new = buyers.join(existing.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("string").alias("customer_name"), F.lit(None).cast("string").alias("email"),
        "join_date")
    return existing.unionByName(new)


def erase_from_orders(orders: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """Orders without the customer id and shipping address of the given customers; all else stays."""
    erased = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    gone = {c: F.when(~erased, F.col(c)).alias(c) for c in ("customer_id", "shipping_address")}
    return orders.select(*[gone.get(c, F.col(c)) for c in ORDER_FIELDS])


def erase_accounts(customers: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """The customers table without the given accounts."""
    return customers.filter(~F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False)))


def _records(table: DataFrame, source: str, record_id: str, columns: list[str], line_no: str = "CAST(NULL AS INT)") -> DataFrame:
    record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return table.select(F.col("owner").alias("customer_id"), F.lit(source).alias("source"),
                        F.col(record_id).cast("bigint").alias("record_id"), F.expr(line_no).cast("int").alias("line_no"),
                        record.alias("record"))


def stored_records(customer_ids: Iterable[int], customers: DataFrame, orders: DataFrame, lines: DataFrame,
                   messages: DataFrame) -> DataFrame:
    """Everything stored about the given customers: one row per record, with all its columns as a JSON object.

    Basket lines belong to the customer of their stored order; copies of a line count once.  Messages belong to the
    customer that they name, whether they were accepted, refused or sent again.
    """
    wanted = F.col("customer_id").isin(list(customer_ids))
    own_orders = orders.filter(wanted).withColumn("owner", F.col("customer_id"))
    own_lines = lines.distinct().join(own_orders.select("order_id", "owner"), "order_id")
    sent = ["seq", *ARRIVAL_ORDER, "payload"]
    own_messages = classify_messages(messages).filter(wanted).withColumnRenamed("customer_id", "owner").select("owner", *sent)
    return (_records(customers.filter(wanted).withColumn("owner", F.col("customer_id")), "customers", "owner", customers.columns)
            .unionByName(_records(own_orders, "store_orders", "order_id", orders.columns))
            .unionByName(_records(own_lines, "basket_lines", "order_id", lines.columns, "line_no"))
            .unionByName(_records(own_messages, "order_messages", "seq", sent)))
