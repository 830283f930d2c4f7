"""Fields and value types that the topic's messages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count
from orderlake.functions.time import instant_micros, sortable
from orderlake.operators.decode import ARRIVAL_ORDER, is_json_object
from orderlake.schemas import ORDER_FIELDS

_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_STRICT = {"allowSingleQuotes": "false"}


def _value_type(key: Column, value: Column, payload: Column) -> Column:
    """A value's JSON type; numbers written without point and exponent are integers, all others fractions."""
    kind = F.schema_of_variant(value)
    # Numbers beyond a bigint look alike once parsed, so these few are judged as written.
    written = F.element_at(F.from_json(payload, "map<string,string>", _STRICT), key)
    named = F.when(kind.startswith("OBJECT"), F.lit("object")).when(kind.startswith("ARRAY"), F.lit("array"))
    for name, label in _TYPES.items():
        named = named.when(kind == name, F.lit(label))
    beyond = kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$") | (kind == "DOUBLE")
    return named.when(beyond & written.rlike("^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("fraction"))


def topic_schema_profile(messages: DataFrame) -> DataFrame:
    """One row per top-level field and value type: number of messages, and the first and last one by arrival.

    Payloads that are no JSON objects are left out.  For each of the ten order fields, value type ``missing`` counts
    the objects without it.  A field that an object repeats counts once per type; objects that repeat a field inside
    a nested value are left out.
    """
    payload = F.col("payload")
    fields = F.from_json(payload, "map<string,variant>", _STRICT)
    # The generator keeps later steps from parsing the payload once more.
    parsed = messages.filter(is_json_object(payload)).select("seq", *ARRIVAL_ORDER, "payload", F.inline(F.array(F.struct(fields.alias("fields")))))
    present = F.transform(F.map_entries("fields"), lambda e: F.struct(
        e["key"].alias("field"), _value_type(e["key"], e["value"], payload).alias("value_type")))
    absent = F.transform(F.array_except(F.array(*map(F.lit, ORDER_FIELDS)), F.map_keys("fields")), lambda f: F.struct(
        f.alias("field"), F.lit("missing").alias("value_type")))
    # Within a topic partition, time and offset give the order; the results of the few partitions are then put together.
    micros = F.coalesce(instant_micros("broker_ts"), F.lit(-2**63))
    place = sortable(instant_micros("broker_ts"), F.col("msg_offset"))
    of_partition = (parsed.select("seq", "topic_partition", micros.alias("micros"), place.alias("place"),
                                  F.inline(F.array_distinct(F.concat(present, absent))))
                    .groupBy("field", "value_type", "topic_partition")
                    .agg(row_count().alias("messages"), F.min("micros").alias("first"), F.max("micros").alias("last"),
                         F.min_by("seq", "place").alias("first_seq"), F.max_by("seq", "place").alias("last_seq")))
    return of_partition.groupBy("field", "value_type").agg(
        F.sum("messages").alias("messages"), F.min_by("first_seq", F.struct("first", "topic_partition")).alias("first_seq"),
        F.max_by("last_seq", F.struct("last", "topic_partition")).alias("last_seq"))
