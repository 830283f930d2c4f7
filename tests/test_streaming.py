"""Streams over a folder of message files: batching, restarts and retries leave the same result."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlake.operators.decode import accepted_messages
from orderlake.operators.dedup import first_arrivals, with_id_block
from orderlake.operators.rollup import daily_deltas
from orderlake.schemas import DAILY_ROLLUP, ORDER_MESSAGES, ORDERS
from orderlake.sources.messages import read_order_stream
from orderlake.streaming import daily, dedup
from orderlake.streaming.ingest import IngestTables, OrderIngest, start_ingest
from tests.messages import eleven_payloads, message_rows, messages_df

D = Decimal
AVAILABLE_NOW = {"availableNow": True}


def write_topic(spark, folder, payloads, splits):
    """Message files in arrival order, one per split, with rising modification times."""
    rows = message_rows(payloads)
    bounds = [0, *splits, len(rows)]
    for i in range(len(bounds) - 1):
        path = f"{folder}/part-{i:03d}"
        spark.createDataFrame(rows[bounds[i]:bounds[i + 1]], "seq bigint, topic_partition int, "
                              "msg_offset bigint, broker_ts timestamp, payload string").coalesce(1) \
            .write.mode("overwrite").parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def topic(spark, folder, per_trigger=1):
    return read_order_stream(spark, folder, files="*.parquet", max_files_per_trigger=per_trigger,
                             recursive=True)


def empty_tables(spark, location):
    return IngestTables(spark, location, spark.createDataFrame([], ORDERS),
                        spark.createDataFrame([], DAILY_ROLLUP))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_three_batches_matches_one_batch(spark, scratch):
    write_topic(spark, f"{scratch}/topic", eleven_payloads(), [4, 9])
    batched = empty_tables(spark, f"{scratch}/batched")
    start_ingest(topic(spark, f"{scratch}/topic", 1), batched, trigger=AVAILABLE_NOW).awaitTermination()
    assert batched.log.last_committed() == 2
    whole = empty_tables(spark, f"{scratch}/whole")
    start_ingest(topic(spark, f"{scratch}/topic", 100), whole, trigger=AVAILABLE_NOW).awaitTermination()
    assert whole.log.last_committed() == 0

    expected_facts = first_arrivals(accepted_messages(messages_df(spark, eleven_payloads()))).select(*ORDERS.fieldNames())
    assert sorted_rows(batched.fact_table()) == sorted_rows(whole.fact_table()) == sorted_rows(expected_facts)
    assert batched.fact_table().count() == 9
    rollup = {r[0]: (r[1], r[2]) for r in batched.rollup().collect()}
    assert len(rollup) == 10 and sum(v[1] for v in rollup.values()) == 11
    assert sum(v[0] for v in rollup.values()) == D("9849.77")
    assert sorted_rows(batched.rollup()) == sorted_rows(whole.rollup())


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    payloads = eleven_payloads()
    write_topic(spark, f"{scratch}/topic", payloads[:9], [4])
    tables = empty_tables(spark, f"{scratch}/ingest")
    start_ingest(topic(spark, f"{scratch}/topic"), tables, trigger=AVAILABLE_NOW).awaitTermination()
    assert tables.log.last_committed() == 1
    # The rest of the topic arrives while the query is stopped.
    rest = message_rows(payloads)[9:]
    spark.createDataFrame(rest, "seq bigint, topic_partition int, msg_offset bigint, broker_ts timestamp, "
                                "payload string").coalesce(1).write.parquet(f"{scratch}/topic/part-009")
    start_ingest(topic(spark, f"{scratch}/topic"), tables, trigger=AVAILABLE_NOW).awaitTermination()
    assert tables.log.last_committed() == 2
    assert tables.fact_table().count() == 9
    assert sum(r[2] for r in tables.rollup().collect()) == 11


def test_replayed_batch_is_skipped(spark, scratch):
    tables = empty_tables(spark, f"{scratch}/ingest")
    handler = OrderIngest(tables)
    batch = messages_df(spark, eleven_payloads())
    handler(batch, 0)
    handler(batch, 0)  # the same batch id delivered again after a failure
    assert tables.fact_table().count() == 9
    assert sum(r[2] for r in tables.rollup().collect()) == 11


def test_failed_attempt_is_never_read(spark, scratch):
    tables = empty_tables(spark, f"{scratch}/ingest")
    batch = messages_df(spark, eleven_payloads())
    # A failed attempt left facts (all eleven rows, as if undeduplicated) but no commit marker.
    tables.log.write(with_id_block(accepted_messages(batch).select(*ORDERS.fieldNames())), "facts", 0, "failed")
    assert tables.log.last_committed() is None
    OrderIngest(tables)(batch, 0)
    assert tables.fact_table().count() == 9
    assert os.path.isdir(f"{scratch}/ingest/facts/batch_id=0/attempt=failed")


def test_inserted_only_rollup_and_stored_history(spark, scratch):
    payloads = eleven_payloads()
    stored = first_arrivals(accepted_messages(messages_df(spark, payloads[:2]))).select(*ORDERS.fieldNames())
    stored_rollup = daily_deltas(stored)
    tables = IngestTables(spark, f"{scratch}/ingest", stored, stored_rollup)
    handler = OrderIngest(tables, rollup_counts="inserted")
    handler(messages_df(spark, payloads), 0)
    facts = tables.fact_table()
    assert facts.count() == 9
    # Messages 1 and 2 are already stored: their dates keep the stored count of 1.
    counts = {r[0]: r[2] for r in tables.rollup().collect()}
    assert counts[dt.date(2024, 1, 1)] == 1 and counts[dt.date(2024, 1, 3)] == 1
    assert sum(counts.values()) == 9


def test_snapshot_stream(spark, scratch):
    write_topic(spark, f"{scratch}/topic", eleven_payloads(), [4, 9])
    tables = empty_tables(spark, f"{scratch}/ingest")
    start_ingest(topic(spark, f"{scratch}/topic"), tables, snapshot=True, as_of=dt.date(2025, 2, 10),
                 trigger=AVAILABLE_NOW).awaitTermination()
    [doc] = tables.snapshot().collect()
    assert doc[0].startswith('{"total_sales":8049.83,"today_sales":1999.92,"today_orders":2,')


def test_dedup_stream(spark, scratch):
    write_topic(spark, f"{scratch}/topic", eleven_payloads(), [4, 9])
    dedup.start_dedup(topic(spark, f"{scratch}/topic"), f"{scratch}/dedup", trigger=AVAILABLE_NOW).awaitTermination()
    out = dedup.read_dedup_output(spark, f"{scratch}/dedup")
    expected = first_arrivals(accepted_messages(messages_df(spark, eleven_payloads()))).select(*ORDERS.fieldNames())
    assert sorted_rows(out) == sorted_rows(expected)


def test_daily_sales_stream(spark, scratch):
    write_topic(spark, f"{scratch}/topic", eleven_payloads(), [4, 9])
    daily.start_daily_sales(topic(spark, f"{scratch}/topic"), f"{scratch}/daily",
                            trigger=AVAILABLE_NOW).awaitTermination()
    out = daily.read_daily_sales(spark, f"{scratch}/daily")
    expected = daily_deltas(accepted_messages(messages_df(spark, eleven_payloads())))
    assert sorted_rows(out) == sorted_rows(expected)


@pytest.mark.parametrize("null_first", [True, False])
def test_null_total_poisons_rollup_date(spark, scratch, null_first):
    payloads = eleven_payloads()[:2]
    null_total = payloads[0].replace('"total": 999.99', '"total": null')
    batches = [[null_total], [payloads[0]]] if null_first else [[payloads[0]], [null_total]]
    tables = empty_tables(spark, f"{scratch}/ingest")
    handler = OrderIngest(tables)
    for i, b in enumerate(batches):
        handler(messages_df(spark, b, first_seq=10 * i + 1), i)
    [(day, total, count)] = tables.rollup().collect()
    assert day == dt.date(2024, 1, 1) and total is None and count == 2


def test_folding_keeps_results(spark, scratch):
    payloads = eleven_payloads()
    tables = empty_tables(spark, f"{scratch}/ingest")
    handler = OrderIngest(tables)
    handler(messages_df(spark, payloads[:4]), 0)
    handler(messages_df(spark, payloads[4:9], first_seq=5), 1)
    before = sorted_rows(tables.fact_table())
    assert tables.fold() == 1
    assert sorted_rows(tables.fact_table()) == before
    # Batches after the fold are read from their own folders, beside the folded table.
    handler(messages_df(spark, payloads[9:], first_seq=10), 2)
    expected = first_arrivals(accepted_messages(messages_df(spark, payloads))).select(*ORDERS.fieldNames())
    assert sorted_rows(tables.fact_table()) == sorted_rows(expected)
    assert tables.fold() == 2
    assert sorted_rows(tables.fact_table()) == sorted_rows(expected)
    assert tables.fold() == 2  # nothing new to fold
    segments = tables.log.folded_segments("facts")
    assert [s[2] for s in segments] == [1, 2]
    # Each segment holds only the batches since the previous fold.
    assert spark.read.parquet(f"{scratch}/ingest/facts_folded/{segments[1][1]}").count() == 2
    assert tables.rejects() is not None


def test_ingest_folds_as_it_goes(spark, scratch):
    write_topic(spark, f"{scratch}/topic", eleven_payloads(), [4, 9])
    tables = empty_tables(spark, f"{scratch}/ingest")
    start_ingest(topic(spark, f"{scratch}/topic"), tables, fold_every=2, trigger=AVAILABLE_NOW).awaitTermination()
    assert [s[2] for s in tables.log.folded_segments("facts")] == [1]
    expected = first_arrivals(accepted_messages(messages_df(spark, eleven_payloads()))).select(*ORDERS.fieldNames())
    assert sorted_rows(tables.fact_table()) == sorted_rows(expected)


@pytest.mark.parametrize("counts", ["accepted", "inserted"])
def test_earlier_arrival_in_a_later_batch_wins(spark, scratch, counts):
    """Two topic partitions read one after the other give what one batch gives."""
    base = eleven_payloads()
    other = base[0].replace("2024-01-01T", "2024-05-05T").replace('"Laptop"', '"Old laptop"')
    null_total = base[1].replace('"total": 449.97', '"total": null')
    minute = dt.timedelta(minutes=1)
    start = dt.datetime(2025, 2, 11, 12, 0, tzinfo=dt.timezone.utc)
    first = [(1, 0, 1, start + 20 * minute, other), (2, 0, 2, start + 21 * minute, null_total)]
    later = [(3, 1, 1, start, base[0]), (4, 1, 2, start + minute, base[1]), (5, 1, 3, start + 30 * minute, other)]
    results = []
    for name, batches in {"split": [first, later], "whole": [first + later]}.items():
        tables = empty_tables(spark, f"{scratch}/{name}")
        handler = OrderIngest(tables, rollup_counts=counts, snapshot=True, as_of=dt.date(2024, 1, 3))
        for i, rows in enumerate(batches):
            handler(spark.createDataFrame(rows, ORDER_MESSAGES), i)
        results.append((sorted_rows(tables.fact_table()), sorted(tables.rollup().collect(), key=str),
                        tables.snapshot().collect()))
    assert results[0] == results[1]
    assert [(r[0], r[3]) for r in results[0][0]] == [(1001, "Laptop"), (1002, "Headphones")]
    if counts == "inserted":
        assert [tuple(r) for r in results[0][1]] == [(dt.date(2024, 1, 1), D("999.99"), 1),
                                                     (dt.date(2024, 1, 3), D("449.97"), 1)]
