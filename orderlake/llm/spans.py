"""Spans in texts as comma-joined ``kind:start:end`` (code points, end exclusive)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int, kind_no:int, end:int>"


#: Elements that a step of a long array's work may copy.
_BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column) -> Column:
    """The array cut into arrays of bounded size."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(_BLOCK)),
                       lambda first: F.slice(values, first + 1, F.lit(_BLOCK)))


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, all earlier ones combined (a sum or a maximum); 0 for the first.

    Every step copies what it has gathered, so blocks are combined first, and then their results.
    """
    nothing = F.expr("cast(array() as array<int>)")

    def gather(part: Column) -> Column:
        return F.aggregate(part, F.struct(F.lit(0).alias("now"), nothing.alias("earlier")), lambda state, value: F.struct(
            combine(state["now"], value).alias("now"), F.concat(state["earlier"], F.array(state["now"])).alias("earlier")))

    return once(F.transform(in_blocks(values), gather), lambda blocks: F.flatten(F.zip_with(
        blocks, gather(F.transform(blocks, lambda b: b["now"]))["earlier"],
        lambda block, start: F.transform(block["earlier"], lambda value: combine(start, value)))))


def joined(spans: Column, kinds: list[str]) -> Column:
    """Spans (``start``, ``kind_no``, ``end``) by start, then in the order of ``kinds``, as one string."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def number_of(spans: Column, kind_no: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_no"] == kind_no)).cast("long")


def digest(joined_spans: Column) -> Column:
    return F.sha2(joined_spans, 256)
