"""Joins against dimension tables with a checked broadcast.

A dimension is broadcast only after counting it: a table at or under
``max_rows`` is shipped to every task so the fact side is never shuffled
(which also keeps a hot fact key, such as a best-selling product, from
landing in one shuffle partition).  Above the limit the join is left to
the planner, where adaptive execution picks sort-merge or shuffled hash
and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 2 million narrow rows is a few tens of MB per executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True if ``dim`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str] | Column,
                   how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``fact`` joined to a dimension that is broadcast when its size allows."""
    return fact.join(maybe_broadcast(dim, max_rows), on, how)
