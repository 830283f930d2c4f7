"""Results that must not depend on the session zone, on rounding twice or on how a topic is stored."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions.aggregates import percent
from orderlake.functions.time import wall_clock_micros, whole_days_between
from orderlake.operators.decode import classify_messages
from orderlake.plans.monitoring import rollup_restatement_diff
from orderlake.session import checkpoint_root
from orderlake.sources.messages import order_time_text


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_inside_a_clock_change(new_york):
    row = new_york.sql("""SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-11 02:29:00' AS b,
                                 timestamp_ntz'2024-03-10 02:30:00.0205' AS c""").select(
        whole_days_between("a", "b").alias("days"), order_time_text("a").alias("a"), order_time_text("c").alias("c"),
        wall_clock_micros("c").alias("micros")).collect()[0]
    assert row.days == 0
    assert (row.a, row.c) == ("2024-03-10T02:30:00", "2024-03-10T02:30:00.020500")
    assert row.micros == int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6 + 20_500


@pytest.mark.parametrize("a,b,expected", [(5001, 10001, 50.0), (1, 3, 33.33), (-1, 8, -12.5), (-5001, 10001, -50.0),
                                          (1, 800, 0.13), (-1, 800, -0.13), (1, 0, None), (None, 3, None), (0, 5, 0.0)])
def test_percentages_round_once(spark, a, b, expected):
    row = spark.createDataFrame([(a, b)], "a long, b long").select(percent(F.col("a"), F.col("b")).alias("p"))
    assert row.collect()[0].p == expected


#: Made-up payloads: one good order, then texts that are not exactly one JSON object.
ORDER = {"order_id": 1, "customer_id": 2, "product_id": 3, "product_name": "n", "quantity": 1, "price": 1.5, "total": 1.5,
         "order_date": "2024-06-01T10:00:00", "payment_method": "Card", "shipping_address": "s"}


def test_only_one_strict_json_object_is_an_order(spark):
    good = json.dumps(ORDER)
    repeated = good[:-1] + ', "quantity": 2}'
    bad = [good + good, good + "}", good + " junk {}", good.replace('"', "'"), good.replace('"n"', '"n\t"'), "[1]", "null", ""]
    rows = [(k, p) for k, p in enumerate([good, repeated, *bad])]
    found = classify_messages(spark.createDataFrame(rows, "seq long, payload string")).orderBy("seq").collect()
    assert [r.reject_reason for r in found] == [None, None] + ["malformed"] * len(bad)
    assert all(r[f] is None for r in found[2:] for f in ORDER)


def test_order_date_ends_with_the_time(spark):
    payload = json.dumps(ORDER | {"order_date": "2024-06-01\n"})
    row = classify_messages(spark.createDataFrame([(1, payload)], "seq long, payload string")).collect()[0]
    assert row.reject_reason == "bad_value"


def test_restatement_shows_days_outside_the_rollup(spark):
    rollup = spark.sql("SELECT date'2024-03-02' AS sales_date, cast(5 AS decimal(20,2)) AS total_sales, 1L AS order_count")
    orders = spark.sql("""SELECT cast(d AS timestamp_ntz) AS order_date, cast(5 AS decimal(10,2)) AS total
                          FROM VALUES ('2024-03-01 10:00:00'), ('2024-03-02 10:00:00'), ('2024-03-04 10:00:00') AS t(d)""")
    found = {str(r.sales_date): r.count_gap for r in rollup_restatement_diff(rollup, orders).collect()}
    assert found == {"2024-03-01": -1, "2024-03-02": 0, "2024-03-04": -1}


@pytest.mark.parametrize("job", ["stream_dedup_orders", "stream_daily_sales", "ingest_order_stream"])
def test_streams_read_a_topic_stored_as_a_folder(spark, data_dir, scratch, job):
    source = f"{data_dir}/sf0.001"
    for table in ("store_orders", "rollup_state"):
        shutil.copy(f"{source}/{table}.parquet", f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{source}/order_messages.parquet").repartitionByRange(3, "seq").write.parquet(
        f"{scratch}/order_messages.parquet")
    rows = [sorted(map(str, getattr(jobs, job)(spark, folder).collect())) for folder in (source, scratch)]
    assert rows[0] == rows[1] and rows[0]


def test_a_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        conf = {}
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_first_arrival_wins_across_batches_and_partitions(spark, scratch):
    """The message read last arrived first, in another partition."""
    from orderlake.sources.messages import read_order_stream
    from orderlake.streaming.dedup import read_dedup_output, start_dedup

    messages = [(1, 0, 5, "2024-06-01 12:01:20", json.dumps(ORDER | {"quantity": 7})),
                (2, 1, 3, "2024-06-01 12:01:00", json.dumps(ORDER | {"quantity": 8}))]
    for k, row in enumerate(messages):
        (spark.createDataFrame([row], "seq long, topic_partition int, msg_offset long, broker_ts string, payload string")
         .withColumn("broker_ts", F.col("broker_ts").cast("timestamp")).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/topic"))
        topic = read_order_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        start_dedup(topic, f"{scratch}/out", trigger={"availableNow": True}).awaitTermination()
    assert [r.quantity for r in read_dedup_output(spark, f"{scratch}/out").collect()] == [8]
