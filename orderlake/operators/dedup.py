"""First-arrival deduplication of orders.

An order id is stored once, from its first accepted arrival; later messages
with a known id (exact replays or different orders) add nothing.  Arrival
order is (broker_ts, topic_partition, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.decode import ARRIVAL_ORDER
from orderlake.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, maybe_broadcast
from orderlake.schemas import ORDER_FIELDS


def first_arrivals(accepted: DataFrame, order_by: list[str] | None = None, keep_arrival: bool = False) -> DataFrame:
    """One row per order_id: the fields of its earliest message by ``order_by`` (also returned if ``keep_arrival``).

    A minimum over (arrival key, fields) is an aggregate with a map-side
    step, so a burst of redeliveries of one id is reduced before the
    shuffle instead of landing whole in one task.
    """
    order_by = order_by or ARRIVAL_ORDER
    rest = [f for f in ORDER_FIELDS if f != "order_id"]
    keep = [c for c in ["seq"] if c in accepted.columns]
    arrival = order_by if keep_arrival else []
    return (accepted.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct(*order_by, *rest, *keep)).alias("first"))
            .select("order_id", *[F.col(f"first.{c}").alias(c) for c in [*arrival, *rest, *keep]]))


#: Order ids are handed out in rising order; history is kept in folders of this many consecutive ids.
IDS_A_BLOCK = 1_000_000
#: Up to this many blocks are named one by one; more are read as one range.
MOST_BLOCKS = 10_000


def with_id_block(orders: DataFrame) -> DataFrame:
    """``orders`` with the block its id lies in, as the last column."""
    return orders.withColumn("id_block", F.floor(F.col("order_id") / IDS_A_BLOCK).cast("bigint"))


def near_ids_of(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The part of ``history`` in the id blocks of ``batch``; other folders of history are not read.

    Both have ``id_block``, and history is stored by it.  A batch is bounded, and so are its blocks.
    """
    blocks = [row[0] for row in batch.select("id_block").distinct().collect()]
    if len(blocks) > MOST_BLOCKS:
        return history.filter(F.col("id_block").between(min(blocks), max(blocks)))
    return history.filter(F.col("id_block").isin(blocks))


def known_ids(history_ids: DataFrame, candidate_ids: DataFrame,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The candidate order ids already present in ``history_ids``.

    The candidates (one micro-batch) are usually far smaller than history,
    so they are broadcast after a size check and history is scanned, not
    shuffled; only the order_id column of history is read.
    """
    candidates = candidate_ids.select("order_id").distinct()
    if fits_broadcast(candidates, max_broadcast_rows):
        candidates = F.broadcast(candidates)
    return history_ids.select("order_id").join(candidates, "order_id", "left_semi").distinct()


def insert_orders(existing: DataFrame, incoming: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """The rows to append to an order table: first arrivals of ids it does not hold yet."""
    firsts = first_arrivals(incoming, order_by)
    present = known_ids(existing, firsts)
    return firsts.join(present, "order_id", "left_anti").select(*ORDER_FIELDS)


def fact_changes(firsts: DataFrame, earlier: DataFrame | None, stored: DataFrame) -> DataFrame:
    """What a batch's first arrivals change in the fact table: order rows with ``sign``.

    Orders that enter have sign 1.  Where an ``earlier`` batch holds a later arrival of the same
    id, that row leaves with sign -1.  Ids of ``stored`` orders change nothing.  ``firsts`` and
    ``earlier`` carry their place in the arrival order.
    """
    order = F.struct(*ARRIVAL_ORDER, *ORDER_FIELDS)
    new = (firsts.join(known_ids(stored, firsts), "order_id", "left_anti")
           .select("order_id", order.alias("new")))
    if earlier is None:
        return new.select(F.lit(1).alias("sign"), *[F.col(f"new.{c}").alias(c) for c in ORDER_FIELDS])
    touched = earlier.join(maybe_broadcast(firsts.select("order_id")), "order_id", "left_semi")
    old = first_arrivals(touched, keep_arrival=True).select("order_id", order.alias("old"))
    changed = new.join(old, "order_id", "left").filter(F.col("old").isNull() | (F.col("new") < F.col("old")))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
                               F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))).alias("change")
    return (changed.select(signed).filter(F.col("change.row").isNotNull())
            .select("change.sign", *[F.col(f"change.row.{c}").alias(c) for c in ORDER_FIELDS]))
