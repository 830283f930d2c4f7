"""Jobs: each operator bound to a folder of Parquet tables.

Every function takes ``(spark, tables)`` where ``tables`` is a folder
holding ``<name>.parquet`` for the store's tables (``store_orders``,
``order_messages``, ``basket_lines``, ``customers``, ``products``,
``catalog_feed``, ``rollup_state``), and returns the result DataFrame.
Jobs that keep state or write tables work under a fresh folder beneath
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators import accounts, bundles, catalog, decode, identities, pairs, prices, recommend, schema_profile
from orderlake.operators import sequences, sketches, summaries, taste
from orderlake.plans import customers as cust
from orderlake.plans import clustering, dashboard, forecast, monitoring, quality, reports, sales_shifts, scores, survival, unusual_days
from orderlake.plans import maintenance
from orderlake.schemas import DAILY_ROLLUP
from orderlake.session import new_work_folder
from orderlake.sources import messages as topic
from orderlake.sources.tables import read_table, read_versioned, replace_versioned, spread_for_cpu, write_table
from orderlake.streaming import bursts as burst_stream
from orderlake.streaming import daily as daily_stream
from orderlake.streaming import dedup as dedup_stream
from orderlake.streaming.ingest import IngestTables, start_ingest


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "store_orders")


def _rollup(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "rollup_state")


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables, "order_messages"))


#: Last day of the stored history, and of the topic: the dashboard's "today" unless another is given.
STORED_UNTIL = "2024-05-31"
TOPIC_UNTIL = "2024-09-30"


# Reports over stored orders.

def daily_sales_performance(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_sales_performance(_orders(spark, tables))


def product_performance(spark: SparkSession, tables: str) -> DataFrame:
    return reports.product_performance(_orders(spark, tables))


def top_customers(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    return reports.top_customers(_orders(spark, tables), n)


def hourly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hourly_sales(_orders(spark, tables))


def payment_method_sales(spark: SparkSession, tables: str) -> DataFrame:
    return reports.payment_method_sales(_orders(spark, tables))


def payment_method_sales_normalised(spark: SparkSession, tables: str) -> DataFrame:
    return reports.payment_method_sales_normalised(_orders(spark, tables))


def payment_method_share_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.payment_method_share_by_month(_orders(spark, tables))


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_cohorts(_orders(spark, tables), wrap_months=True)


def customer_cohorts_elapsed(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_cohorts(_orders(spark, tables), wrap_months=False)


def repeat_customer_rate(spark: SparkSession, tables: str) -> DataFrame:
    return reports.repeat_customer_rate(_orders(spark, tables))


def monthly_sales_growth(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_sales_growth(_orders(spark, tables))


def customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_lifetime_value(_orders(spark, tables))


def customer_lifetime_value_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_lifetime_value_by_cohort(_orders(spark, tables))


def sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sales_cube(_orders(spark, tables), read_table(spark, tables, "products"))


def product_pairs(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return reports.product_pairs(read_table(spark, tables, "basket_lines"),
                                 read_table(spark, tables, "products"), n)


def product_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    return pairs.product_pair_counts(read_table(spark, tables, "basket_lines"),
                                     read_table(spark, tables, "products"))


def recommend_products(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return recommend.recommend_products(_orders(spark, tables), read_table(spark, tables, "basket_lines"),
                                        read_table(spark, tables, "products"), n)


def product_demand_forecast(spark: SparkSession, tables: str, as_of: str | dt.date = "2024-05-04") -> DataFrame:
    return forecast.product_demand_forecast(_orders(spark, tables), read_table(spark, tables, "products"), as_of)


def unusual_sales_days(spark: SparkSession, tables: str) -> DataFrame:
    return unusual_days.unusual_sales_days(_orders(spark, tables))


# Customers.

def customer_rfm_scores(spark: SparkSession, tables: str, as_of: str | dt.date = STORED_UNTIL) -> DataFrame:
    return scores.customer_rfm_scores(_orders(spark, tables), as_of)


def customer_return_scores(spark: SparkSession, tables: str, cutoff: str | dt.date = "2024-03-01") -> DataFrame:
    return scores.customer_return_scores(_orders(spark, tables), cutoff)


def customer_order_summary(spark: SparkSession, tables: str) -> DataFrame:
    return cust.customer_order_summary(_orders(spark, tables))


def customer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return cust.customer_profiles(read_table(spark, tables, "customers"), _orders(spark, tables))


def cohorts_by_join_month(spark: SparkSession, tables: str) -> DataFrame:
    return cust.cohorts_by_join_month(_orders(spark, tables), read_table(spark, tables, "customers"))


def cohort_retention_rates(spark: SparkSession, tables: str) -> DataFrame:
    return cust.cohort_retention_rates(_orders(spark, tables))


def new_vs_returning_daily(spark: SparkSession, tables: str) -> DataFrame:
    return cust.new_vs_returning_daily(_orders(spark, tables))


def customer_order_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return cust.customer_order_gaps(_orders(spark, tables))


def repeat_purchase_intervals(spark: SparkSession, tables: str) -> DataFrame:
    return cust.repeat_purchase_intervals(_orders(spark, tables))


def customer_email_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return cust.customer_email_duplicates(read_table(spark, tables, "customers"))


# Sketches.

def approx_cohort_customers(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_cohort_customers(_orders(spark, tables))


def approx_daily_distinct_customers(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_daily_distinct_customers(_orders(spark, tables))


def approx_order_value_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_order_value_percentiles(_orders(spark, tables))


# Dashboard.

def total_sales(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard.total_sales(_orders(spark, tables))


def today_sales(spark: SparkSession, tables: str, as_of: str | dt.date = STORED_UNTIL) -> DataFrame:
    return dashboard.today_sales(_rollup(spark, tables), as_of)


def top_products(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return dashboard.top_products(_orders(spark, tables), n)


def sales_trend(spark: SparkSession, tables: str, as_of: str | dt.date = STORED_UNTIL, days: int = 7) -> DataFrame:
    return dashboard.sales_trend(_rollup(spark, tables), as_of, days)


def dashboard_snapshot(spark: SparkSession, tables: str, as_of: str | dt.date = STORED_UNTIL) -> DataFrame:
    """The snapshot written as one JSON document, read back as its columns."""
    snapshot = dashboard.dashboard_snapshot(_orders(spark, tables), _rollup(spark, tables), as_of)
    path = new_work_folder(spark, "dashboard_snapshot")
    dashboard.snapshot_json(snapshot).coalesce(1).write.text(path)
    return dashboard.parse_snapshot(spark.read.text(path))


# Catalog and baskets.

def top_products_by_category(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    return quality.top_products_by_category(_orders(spark, tables), read_table(spark, tables, "products"), n)


def basket_attach_rate(spark: SparkSession, tables: str) -> DataFrame:
    return pairs.basket_attach_rate(read_table(spark, tables, "basket_lines"),
                                    read_table(spark, tables, "products"))


def price_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.price_order_lines(read_table(spark, tables, "basket_lines"),
                                     read_table(spark, tables, "products"))


def order_basket_totals(spark: SparkSession, tables: str) -> DataFrame:
    return quality.order_basket_totals(read_table(spark, tables, "basket_lines"))


def sales_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return quality.sales_by_category(_orders(spark, tables), read_table(spark, tables, "products"))


def catalog_feed_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.catalog_feed_rejects(read_table(spark, tables, "catalog_feed"))


def order_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    return quality.order_total_mismatches(_orders(spark, tables))


def catalog_price_drift(spark: SparkSession, tables: str) -> DataFrame:
    return quality.catalog_price_drift(_orders(spark, tables), read_table(spark, tables, "products"))


def product_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.product_name_conflicts(read_table(spark, tables, "products"))


def orphan_order_references(spark: SparkSession, tables: str) -> DataFrame:
    return quality.orphan_order_references(_orders(spark, tables), read_table(spark, tables, "customers"),
                                           read_table(spark, tables, "products"))


# Topic messages.

def decode_order_messages(spark: SparkSession, tables: str) -> DataFrame:
    return decode.decode_order_messages(_messages(spark, tables))


def order_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Refused messages written to a quarantine table, read back."""
    path = new_work_folder(spark, "order_quarantine")
    write_table(decode.order_rejects(_messages(spark, tables)), path)
    return spark.read.parquet(path)


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.reject_summary(_messages(spark, tables))


def duplicate_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.duplicate_order_ids(_messages(spark, tables), _orders(spark, tables))


def late_order_messages(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.late_order_messages(_messages(spark, tables))


def future_dated_orders(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.future_dated_orders(_messages(spark, tables))


def rollup_fact_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.rollup_fact_reconciliation(_messages(spark, tables), _orders(spark, tables))


# Table maintenance.

def rollup_restatement_diff(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.rollup_restatement_diff(_rollup(spark, tables), _orders(spark, tables))


def rebuild_daily_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Restate the rollup from stored orders and replace the rollup table with it.

    The stored rollup (one row per date) is installed as the table's first
    version; the restated rollup replaces it as the next, and is read back.
    """
    path = new_work_folder(spark, "daily_rollup")
    replace_versioned(_rollup(spark, tables).select(*DAILY_ROLLUP.fieldNames()).coalesce(1), path)
    maintenance.replace_rollup(_orders(spark, tables), path)
    return read_versioned(spark, path)


def compact_order_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the order fact table into the first version of a new table, and read it back."""
    path = new_work_folder(spark, "order_facts")
    maintenance.compact_order_table(_orders(spark, tables), path)
    return maintenance.read_order_table(spark, path)


def cluster_order_facts(spark: SparkSession, tables: str, files: int = 64) -> DataFrame:
    """Lay the order fact table out by product and customer in a new table, and read it back with each row's file."""
    path = new_work_folder(spark, "clustered_orders")
    clustering.cluster_order_table(_orders(spark, tables), path, files)
    return clustering.read_clustered_table(spark, path)


def seed_products(spark: SparkSession, tables: str) -> DataFrame:
    """Load the catalog feed into the catalog table (the stored catalog as its first
    version, the loaded catalog as the next); refused feed rows go to their own table."""
    path = new_work_folder(spark, "catalog")
    products = read_table(spark, tables, "products")
    replace_versioned(products, f"{path}/products")
    maintenance.load_catalog(read_versioned(spark, f"{path}/products"), read_table(spark, tables, "catalog_feed"),
                             f"{path}/products", f"{path}/feed_rejects")
    return read_versioned(spark, f"{path}/products")


def register_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Write the customers table with an account for every buyer, and read it back."""
    path = new_work_folder(spark, "customers")
    replace_versioned(accounts.register_customers(read_table(spark, tables, "customers"), _orders(spark, tables)), path)
    return read_versioned(spark, path)


def erase_customers(spark: SparkSession, tables: str,
                    customer_ids: tuple[int, ...] = (1000000001, 1000000002, 1000000003)) -> DataFrame:
    """Write the orders and customers tables anew without the given customers' personal data; returns the orders.

    The new tables have a single version, so none of their files ever held the erased data.  Whoever owns the
    source tables removes them once readers have moved over.
    """
    path = new_work_folder(spark, "erasure")
    replace_versioned(accounts.erase_accounts(read_table(spark, tables, "customers"), customer_ids), f"{path}/customers")
    replace_versioned(accounts.erase_from_orders(_orders(spark, tables), customer_ids), f"{path}/orders")
    return read_versioned(spark, f"{path}/orders")


def sales_range_estimates(spark: SparkSession, tables: str,
                          ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Store a summary of every day, then answer the ranges from the stored summaries alone.

    By default, every range of whole months in the stored history.
    """
    path = new_work_folder(spark, "daily_summaries")
    write_table(summaries.daily_summaries(_orders(spark, tables)), path)
    ranges = ranges or summaries.month_ranges(dt.date(2021, 1, 1), dt.date.fromisoformat(STORED_UNTIL))
    return summaries.range_estimates(spark.read.parquet(path),
                                     spark.createDataFrame(ranges, "first_date date, last_date date"))


def basket_prices_in_force(spark: SparkSession, tables: str) -> DataFrame:
    return prices.basket_prices_in_force(_orders(spark, tables), read_table(spark, tables, "basket_lines"))


def product_bundles(spark: SparkSession, tables: str, min_share: float = 0.001, min_baskets: int = 5) -> DataFrame:
    return bundles.product_bundles(read_table(spark, tables, "basket_lines"), read_table(spark, tables, "products"),
                                   min_share, min_baskets)


def next_purchase_patterns(spark: SparkSession, tables: str, min_share: float = 0.1, min_customers: int = 5) -> DataFrame:
    return sequences.next_purchase_patterns(_orders(spark, tables), read_table(spark, tables, "products"),
                                            min_share, min_customers)


def customer_survival(spark: SparkSession, tables: str, as_of: str | dt.date = STORED_UNTIL,
                      quiet_days: int = 180) -> DataFrame:
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return survival.customer_survival(_orders(spark, tables), as_of, quiet_days)


def customer_identities(spark: SparkSession, tables: str) -> DataFrame:
    return identities.customer_identities(read_table(spark, tables, "customers"))


def customer_data_export(spark: SparkSession, tables: str,
                         customer_ids: tuple[int, ...] = (1000000001, 1000000002, 1000000003)) -> DataFrame:
    """Write all records about each given customer to a folder of their own, and read them back."""
    path = new_work_folder(spark, "customer_data_export")
    records = accounts.stored_records(customer_ids, read_table(spark, tables, "customers"), _orders(spark, tables),
                                      read_table(spark, tables, "basket_lines"), _messages(spark, tables))
    write_table(records, path, partition_by=["customer_id"])
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def topic_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    return schema_profile.topic_schema_profile(_messages(spark, tables))


def recommend_by_taste(spark: SparkSession, tables: str, cutoff: str | dt.date = "2024-03-01", n: int = 5) -> DataFrame:
    cutoff = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    return taste.recommend_by_taste(_orders(spark, tables), read_table(spark, tables, "products"), cutoff, n)


def product_sales_shifts(spark: SparkSession, tables: str) -> DataFrame:
    return sales_shifts.product_sales_shifts(_orders(spark, tables), read_table(spark, tables, "products"))


def nightly_reports(spark: SparkSession, tables: str) -> DataFrame:
    return maintenance.run_nightly_reports(_orders(spark, tables), read_table(spark, tables, "basket_lines"),
                                           read_table(spark, tables, "products"),
                                           new_work_folder(spark, "nightly_reports"))


def publish_order_messages(spark: SparkSession, tables: str) -> DataFrame:
    path = new_work_folder(spark, "published_orders")
    topic.publish_orders(_orders(spark, tables), path)
    return topic.read_published(spark, path)


# Streams over the topic, replayed from the message table from its start.

#: Message files that one batch reads at most, the first batch included.
FILES_PER_BATCH = 256


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    # As a glob, the name stands for one file as well as for a folder of files.
    return topic.read_order_stream(spark, f"{tables}/{{order_messages.parquet}}", max_files_per_trigger=FILES_PER_BATCH)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _run_ingest(spark: SparkSession, tables: str, **options) -> IngestTables:
    ingest_tables = IngestTables(spark, new_work_folder(spark, "ingest"), _orders(spark, tables),
                                 _rollup(spark, tables))
    _drain(start_ingest(_topic(spark, tables), ingest_tables, trigger={"availableNow": True}, **options))
    return ingest_tables


def ingest_order_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _run_ingest(spark, tables).fact_table()


def ingest_rollup_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _run_ingest(spark, tables, rollup_counts="accepted").rollup()


def ingest_rollup_stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return _run_ingest(spark, tables, rollup_counts="inserted").rollup()


def stream_dashboard_snapshot(spark: SparkSession, tables: str, as_of: str | dt.date = TOPIC_UNTIL) -> DataFrame:
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    ingest_tables = _run_ingest(spark, tables, snapshot=True, as_of=as_of)
    snap = ingest_tables.snapshot()
    if snap is None:
        return dashboard_snapshot(spark, tables, as_of)
    return dashboard.parse_snapshot(snap)


def _spread(spark: SparkSession, tables: str) -> int | None:
    """The number of cores if the topic arrives in fewer splits."""
    cores = spark.sparkContext.defaultParallelism
    return cores if read_table(spark, tables, "order_messages").rdd.getNumPartitions() < cores else None


def stream_dedup_orders(spark: SparkSession, tables: str) -> DataFrame:
    location = new_work_folder(spark, "dedup")
    _drain(dedup_stream.start_dedup(_topic(spark, tables), location, trigger={"availableNow": True},
                                    spread_partitions=_spread(spark, tables)))
    return dedup_stream.read_dedup_output(spark, location)


def stream_order_bursts(spark: SparkSession, tables: str) -> DataFrame:
    location = new_work_folder(spark, "bursts")
    _drain(burst_stream.start_bursts(_topic(spark, tables), location, trigger={"availableNow": True}))
    return burst_stream.read_bursts(spark, location)


def stream_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    location = new_work_folder(spark, "daily_sales")
    _drain(daily_stream.start_daily_sales(_topic(spark, tables), location, trigger={"availableNow": True},
                                          spread_partitions=_spread(spark, tables)))
    result = daily_stream.read_daily_sales(spark, location)
    return result if result is not None else spark.createDataFrame([], DAILY_ROLLUP)
