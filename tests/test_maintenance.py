"""Compaction, rollup restatement, catalog loading and the nightly run."""

from pyspark.sql import functions as F

from orderlake.operators.catalog import catalog_feed_rejects, seed_products
from orderlake.plans import maintenance
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.tables import current_version, read_table, read_versioned


def test_compaction_keeps_every_row_and_swaps_versions(spark, data_dir, scratch):
    orders = read_table(spark, f"{data_dir}/odd", "store_orders")
    path = f"{scratch}/orders"
    maintenance.compact_order_table(orders, path, rows_per_file=1000)
    maintenance.compact_order_table(orders.filter(F.col("order_id") % 2 == 0), path, rows_per_file=1000)
    assert current_version(spark, path) == 2
    back = maintenance.read_order_table(spark, path)
    assert back.schema == orders.filter(F.col("order_id") % 2 == 0).schema
    assert back.exceptAll(orders.filter(F.col("order_id") % 2 == 0)).count() == 0
    # The first version stays complete for readers that started on it.
    first = read_versioned(spark, path, version=1).drop(maintenance.ORDER_DAY).select(*ORDER_FIELDS)
    assert first.exceptAll(orders).count() == 0 and orders.exceptAll(first).count() == 0


def test_rollup_replacement(spark, data_dir, scratch):
    orders = read_table(spark, f"{data_dir}/odd", "store_orders")
    maintenance.replace_rollup(orders, f"{scratch}/rollup")
    rollup = read_versioned(spark, f"{scratch}/rollup")
    assert rollup.agg(F.sum("order_count")).collect()[0][0] == orders.count()


def test_catalog_load(spark, data_dir):
    products = read_table(spark, f"{data_dir}/odd", "products")
    feed = read_table(spark, f"{data_dir}/odd", "catalog_feed")
    catalog = seed_products(products, feed)
    assert catalog.count() == catalog.select("product_id").distinct().count()
    assert products.exceptAll(catalog).count() == 0
    refused = catalog_feed_rejects(feed).select("feed_seq")
    assert feed.join(refused, "feed_seq", "left_semi").join(catalog, ["product_id", "product_name", "price"],
                                                            "left_semi").filter("product_id is null").count() == 0


def test_nightly_reports(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    orders = read_table(spark, folder, "store_orders")
    lines = read_table(spark, folder, "basket_lines")
    products = read_table(spark, folder, "products")
    summary = maintenance.run_nightly_reports(orders, lines, products, f"{scratch}/nightly")
    written = {r["report"]: (r["path"], r["rows"]) for r in summary.collect()}
    direct = maintenance.nightly_report_plans(orders, lines, products)
    assert set(written) == set(direct) and len(written) == 10
    for name, plan in direct.items():
        path, count = written[name]
        back = spark.read.parquet(path)
        assert count == plan.count()
        assert back.exceptAll(plan).count() == 0 and plan.exceptAll(back).count() == 0, name


def test_create_tables_is_idempotent(spark, scratch):
    from orderlake.sources.tables import create_tables

    paths = create_tables(spark, f"{scratch}/store")
    again = create_tables(spark, f"{scratch}/store")
    assert paths == again
    assert all(current_version(spark, p) == 1 for p in paths.values())
    assert read_versioned(spark, paths["daily_sales"]).columns == ["sales_date", "total_sales", "order_count"]


def test_table_round_trip_in_other_formats(spark, data_dir, scratch):
    from orderlake.sources.tables import write_table

    products = read_table(spark, f"{data_dir}/odd", "products")
    for fmt in ("orc", "json"):
        write_table(products, f"{scratch}/products.{fmt}", format=fmt)
        back = read_table(spark, scratch, "products", format=fmt).select(*products.columns)
        if fmt == "json":
            back = back.select([back[c].cast(products.schema[c].dataType) for c in products.columns])
        assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0
