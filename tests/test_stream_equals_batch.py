"""Streams over the real (dirty) topic in several batches give the batch reference answer."""

import datetime as dt
import os

import pytest

from orderlake import reference_sql
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.messages import read_order_stream
from orderlake.sources.tables import read_table
from orderlake.streaming import bursts
from orderlake.streaming.ingest import IngestTables, start_ingest
from tests.compare import diff, duck_rows, duckdb_over, norm, same_rows, spark_rows

AVAILABLE_NOW = {"availableNow": True}
SPLITS = 4


@pytest.fixture(scope="module")
def topic_folder(spark, data_dir, tmp_path_factory):
    """The sf0.001 topic as files split by ranges of seq, written in arrival order."""
    folder = str(tmp_path_factory.mktemp("topic"))
    messages = read_table(spark, f"{data_dir}/sf0.001", "order_messages")
    bounds = messages.approxQuantile("seq", [i / SPLITS for i in range(1, SPLITS)], 0.0)
    edges = [None, *bounds, None]
    for i in range(SPLITS):
        part = messages
        if edges[i] is not None:
            part = part.filter(messages.seq > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(messages.seq <= edges[i + 1])
        path = f"{folder}/part-{i:03d}"
        part.orderBy("seq").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return folder


def _stream(spark, folder):
    return read_order_stream(spark, folder, files="*.parquet", max_files_per_trigger=1, recursive=True)


def _reference(data_dir, name):
    return duck_rows(duckdb_over(f"{data_dir}/sf0.001"), reference_sql.statement(name))


def test_ingest_in_batches(spark, data_dir, topic_folder, scratch):
    tables = IngestTables(spark, f"{scratch}/ingest", read_table(spark, f"{data_dir}/sf0.001", "store_orders"),
                          read_table(spark, f"{data_dir}/sf0.001", "rollup_state"))
    start_ingest(_stream(spark, topic_folder), tables, trigger=AVAILABLE_NOW).awaitTermination()
    assert tables.log.last_committed() == SPLITS - 1
    facts = spark_rows(tables.fact_table().select(*ORDER_FIELDS))
    assert same_rows(facts, _reference(data_dir, "ingest_order_stream")), diff(facts, [])
    rollup = spark_rows(tables.rollup())
    expected = _reference(data_dir, "ingest_rollup_stream")
    assert same_rows(rollup, expected), diff(rollup, expected)


def test_bursts_in_batches(spark, data_dir, topic_folder, scratch):
    bursts.start_bursts(_stream(spark, topic_folder), scratch, trigger=AVAILABLE_NOW).awaitTermination()
    expected = _reference(data_dir, "stream_order_bursts")
    got = spark_rows(bursts.read_bursts(spark, scratch))
    assert same_rows(got, expected), diff(got, expected)
    # Every customer's latest report is the final one.
    latest = {}
    for row in sorted(spark.read.parquet(f"{scratch}/bursts").drop("attempt").collect(), key=lambda r: r.batch_id):
        reports = latest.setdefault(row.customer_id, {})
        latest[row.customer_id] = {row.batch_id: [*reports.get(row.batch_id, []), row]}
    final = [tuple(map(norm, row[:5])) for reports in latest.values() for rows in reports.values() for row in rows
             if row.burst_start]
    assert same_rows(final, expected), diff(final, expected)


def test_bursts_move_and_vanish(spark):
    at = dt.datetime(2024, 6, 1)
    schema = "sign int, order_id bigint, customer_id bigint, order_date timestamp_ntz, total decimal(10,2)"
    earlier = spark.createDataFrame([(1, k, 7 if k < 4 else 8, at, None) for k in range(1, 6)], schema)
    # Order 1 goes from customer 7 to customer 8.
    changes = spark.createDataFrame([(-1, 1, 7, at, None), (1, 1, 8, at, None), (1, 9, None, at, None)], schema)
    assert sorted(map(tuple, bursts.bursts_after(changes, earlier).collect())) == [(7, None, None, None, None), (8, at, at, 3, None)]
