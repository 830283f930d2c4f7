"""Physical plans: no Python in the hot path, no Cartesian products, filters and columns pushed to the scan."""

import contextlib
import io

import pytest

from orderlake import jobs
from orderlake.operators.sequences import extend_patterns


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH = ["daily_sales_performance", "product_performance", "top_customers", "hourly_sales",
         "payment_method_sales", "customer_cohorts", "repeat_customer_rate", "monthly_sales_growth",
         "customer_lifetime_value", "product_pairs", "product_pair_counts", "dashboard_snapshot",
         "decode_order_messages", "order_rejects", "duplicate_order_ids", "orphan_order_references",
         "new_vs_returning_daily", "cohorts_by_join_month", "customer_profiles", "rollup_restatement_diff",
         "rollup_fact_reconciliation", "payment_method_sales_normalised", "customer_email_duplicates",
         "top_products_by_category", "basket_attach_rate", "approx_cohort_customers",
         "repeat_purchase_intervals", "customer_order_gaps"]


@pytest.mark.parametrize("name", BATCH)
def test_jvm_only_and_no_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_trend_filter_reaches_scan(spark, data_dir):
    text = plan_text(jobs.sales_trend(spark, f"{data_dir}/sf0.001", as_of="2024-05-31"))
    assert "PushedFilters: [IsNotNull(sales_date), GreaterThanOrEqual(sales_date,2024-05-24)]" in text


def test_reports_read_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.hourly_sales(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<total:decimal(10,2),order_date:timestamp_ntz>" in text


def test_catalog_is_broadcast(spark, data_dir):
    text = plan_text(jobs.price_order_lines(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_history_probe_scans_one_column_without_shuffling_history(spark, data_dir):
    from orderlake.operators.decode import accepted_messages
    from orderlake.operators.dedup import first_arrivals, known_ids
    from orderlake.sources.tables import read_table

    folder = f"{data_dir}/sf0.001"
    batch = first_arrivals(accepted_messages(read_table(spark, folder, "order_messages"))).cache()
    text = plan_text(known_ids(read_table(spark, folder, "store_orders"), batch))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "ReadSchema: struct<order_id:bigint>" in text
    batch.unpersist()


def test_ingest_batches_read_only_the_id_folders_they_touch(spark, scratch):
    from orderlake.operators.dedup import IDS_A_BLOCK, with_id_block
    from orderlake.schemas import ARRIVALS, DAILY_ROLLUP, ORDERS
    from orderlake.streaming.ingest import FACTS, STORED_IDS, IngestTables, changes_of_batch

    log = IngestTables(spark, scratch, spark.createDataFrame([], ORDERS), spark.createDataFrame([], DAILY_ROLLUP)).log

    def arrivals(ids):
        return spark.createDataFrame([(None, 0, k, i, *[None] * 9, None) for k, i in enumerate(ids)], ARRIVALS)

    for batch, ids in enumerate([[1, 2], [5 * IDS_A_BLOCK, 9 * IDS_A_BLOCK + 1], [9 * IDS_A_BLOCK, 9 * IDS_A_BLOCK + 1]]):
        log.write(with_id_block(arrivals(ids)), FACTS, batch, "a")
        if batch == 0:
            log.write(with_id_block(arrivals([9 * IDS_A_BLOCK, 7]).select("order_id")), STORED_IDS, 0, "a")
        log.commit(batch, "a")
    changes = changes_of_batch(log, log.read_attempt(FACTS, 2, "a"), 1, log.read_batch(STORED_IDS, 0))
    scans = [line for line in plan_text(changes).splitlines() if "PartitionFilters" in line and "id_block" in line]
    assert len(scans) >= 2 and all("= 9)" in line or "IN (9)" in line for line in scans)
    assert changes.count() == 0      # one id is stored, the other arrived earlier


def test_orders_are_not_shuffled_to_find_unknown_references(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.orphan_order_references(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    tree = text[:text.index("(1) Scan")]
    # Only the distinct customer ids meet the customers by key; both joins of orders are broadcast.
    assert tree.count("BroadcastHashJoin LeftOuter") == 2 and tree.count("SortMergeJoin") == 1


def test_profile_and_patterns_are_reduced_without_sorting_rows(spark, data_dir):
    # The few rows per topic partition that are left may be sorted.
    assert "HashAggregate" in plan_text(jobs.topic_schema_profile(spark, f"{data_dir}/sf0.001")).replace("ObjectHashAggregate", "")
    at = "decimal(38,0)"
    followed = spark.createDataFrame([], f"customer_id bigint, pattern array<string>, done {at}")
    bought = spark.createDataFrame([], f"customer_id bigint, category string, at {at}")
    assert "SortAggregate" not in plan_text(extend_patterns(followed, bought))
