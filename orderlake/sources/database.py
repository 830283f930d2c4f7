"""Copying the order fact table into a relational database over JDBC.

The export is safe to rerun: ids already in the database table are read
back (in parallel ranges of order_id) and anti-joined away before the
append, and the table's primary key rejects anything that slips through a
concurrent run.  Rows are written over ``write_connections`` parallel
connections in batches.  The database's JDBC driver must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_FIELDS

ORDER_TABLE_DDL = """CREATE TABLE IF NOT EXISTS {table} (
    order_id BIGINT PRIMARY KEY,
    customer_id BIGINT,
    product_id BIGINT,
    product_name VARCHAR(100),
    quantity INTEGER,
    price DECIMAL(10,2),
    total DECIMAL(10,2),
    order_date TIMESTAMP,
    payment_method VARCHAR(50),
    shipping_address VARCHAR(200)
)"""


def _options(url: str, table: str, properties: dict[str, str] | None) -> dict[str, str]:
    return {"url": url, "dbtable": table, **(properties or {})}


def read_orders_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                      read_connections: int = 8, columns: list[str] | None = None) -> DataFrame:
    """The database table read in ``read_connections`` parallel ranges of order_id.

    The id range comes from one MIN/MAX query pushed to the database.
    ``order_date`` is read as a zone-less timestamp.
    """
    opts = _options(url, table, properties)
    bounds = (spark.read.format("jdbc")
              .options(**{k: v for k, v in opts.items() if k != "dbtable"})
              .option("query", f"SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM {table}")
              .load().collect())
    lo, hi = bounds[0][0], bounds[0][1]
    reader = (spark.read.format("jdbc").options(**opts)
              .option("preferTimestampNTZ", "true")
              .option("customSchema", "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
                                      "price DECIMAL(10,2), total DECIMAL(10,2)"))
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", "order_id").option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1)).option("numPartitions", str(read_connections)))
    df = reader.load()
    return df.select(*(columns or ORDER_FIELDS))


def create_orders_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create the keyed table if absent, as the session statement of a trivial read."""
    (spark.read.format("jdbc").options(**{k: v for k, v in _options(url, table, properties).items()
                                          if k != "dbtable"})
     .option("sessionInitStatement", ORDER_TABLE_DDL.format(table=table))
     .option("query", "SELECT 1 AS ready").load().collect())


def rows_to_export(orders: DataFrame, present_ids: DataFrame) -> DataFrame:
    """The order rows whose id the database table does not hold yet (NULL ids cannot be keyed)."""
    return (orders.select(*ORDER_FIELDS).filter(F.col("order_id").isNotNull())
            .join(present_ids.select("order_id"), "order_id", "left_anti"))


def export_orders(orders: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  write_connections: int = 8, read_connections: int = 8, batch_rows: int = 10_000) -> int:
    """Append the orders whose id the database table does not hold yet; returns rows written."""
    spark = orders.sparkSession
    create_orders_table(spark, url, table, properties)
    present = read_orders_table(spark, url, table, properties, read_connections, columns=["order_id"])
    new = rows_to_export(orders, present).persist()
    try:
        count = new.count()
        (new.repartition(write_connections).write.format("jdbc")
         .options(**_options(url, table, properties))
         .option("batchsize", str(batch_rows)).option("isolationLevel", "READ_COMMITTED")
         .mode("append").save())
    finally:
        new.unpersist()
    return count


__all__ = ["export_orders", "read_orders_table", "create_orders_table", "rows_to_export", "ORDER_TABLE_DDL"]
