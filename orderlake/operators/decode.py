"""Decoding and validating order messages.

One pass over the payload column yields, for every message, the ten typed
order fields and the first reason (if any) the ingest refuses it:

``malformed``      the payload is not a JSON object
``missing_field``  one of the ten order keys is absent
``null_required``  ``order_id`` or ``order_date`` is JSON null
``bad_value``      a present, non-null field does not convert
``too_long``       text longer than the stored column allows

Conversion rules: integer fields take JSON integers or quoted integer text
(no fractions); money takes numbers or quoted numbers, rounded half away
from zero to 2 places *as written* (the raw number text is lifted from the
payload, so ``496.665`` rounds up even though its nearest double is below
it) and must fit decimal(10,2); ``order_date`` takes ``yyyy-MM-dd``
optionally followed by ``T`` or a space and a time with up to six
fractional digits, and an optional zone offset or ``Z`` that is dropped,
keeping the wall-clock time.  Text is kept exactly.

Everything is built from Spark's JSON and string functions, so decoding
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import MONEY, ORDER_FIELDS, TEXT_LIMITS

INTEGER_FIELDS = {"order_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "quantity": "int"}
MONEY_FIELDS = ["price", "total"]
TEXT_FIELDS = ["product_name", "payment_method", "shipping_address"]
ARRIVAL_ORDER = ["broker_ts", "topic_partition", "msg_offset"]

#: Holds the payload if the parser refuses it.
_REFUSED = "_refused"
_AS_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in [*ORDER_FIELDS, _REFUSED]])
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _REFUSED}
_JSON_SPACE = " \t\r\n"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_ORDER_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
               r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?"
               r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z")


def _braced(payload: Column) -> Column:
    """Payload text is one brace-delimited value (nothing after the object).

    As the value of one key it must leave the key after it in place; text after the
    object would end the outer one early.
    """
    body = F.btrim(payload, F.lit(_JSON_SPACE))
    outer = F.json_object_keys(F.concat(F.lit('{"payload":'), payload, F.lit(',"end":1}')))
    return body.startswith("{") & body.endswith("}") & F.coalesce(
        outer == F.array(F.lit("payload"), F.lit("end")), F.lit(False))


def is_json_object(payload: Column) -> Column:
    """The payload is one JSON object, as the ingest judges it; never NULL."""
    refused = F.from_json(payload, T.StructType([T.StructField(_REFUSED, T.StringType())]), _STRICT)[_REFUSED]
    return F.coalesce(F.json_object_keys(payload).isNotNull() & _braced(payload) & refused.isNull(), F.lit(False))


def _raw_number(payload: Column, field: str) -> Column:
    """The literal text of a bare JSON number under key ``field``, or NULL.

    A quote cannot appear unescaped inside a JSON string, so ``"field"``
    followed by a colon is always a key; the pattern starts with that
    literal, which lets the matcher skip ahead instead of trying every
    position.
    """
    pattern = r'"' + field + r'"\s*:\s*(' + _JSON_NUMBER + r')\s*[,}]'
    text = F.regexp_extract(payload, pattern, 1)
    return F.when(text != "", text)


def _to_integer(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def _to_money(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(MONEY))


def _to_order_time(text: Column) -> Column:
    day = F.regexp_extract(text, _ORDER_TIME, 1)
    clock = F.regexp_extract(text, _ORDER_TIME, 2)
    local = F.when(clock != "", F.concat(day, F.lit(" "), clock)).otherwise(day)
    return F.when(text.rlike(_ORDER_TIME), local.try_cast("timestamp_ntz"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their ten typed fields and ``reject_reason`` (NULL when accepted).

    Keeps the message columns present in the input (seq, topic_partition,
    msg_offset, broker_ts, payload) in front.  Three functions read the payload
    (its outline, its keys, its fields), each once a message;
    later steps read the parsed columns, not the payload again.
    """
    front = [c for c in ["seq", *ARRIVAL_ORDER, "payload"] if c in messages.columns]
    payload = F.col("payload")

    # 1. Parse: key list, every field as JSON text, raw text of money
    #    numbers.  The one-row inline is a generator, so later filters (such
    #    as "rejected only") are applied to its output and never rewritten
    #    into extra per-field parses of the payload.
    parse = F.struct(
        _braced(payload).alias("_braced"),
        F.json_object_keys(payload).alias("_keys"),
        F.from_json(payload, _AS_TEXT, _STRICT).alias("_text"),
        *[_raw_number(payload, f).alias(f"_raw_{f}") for f in MONEY_FIELDS])
    parsed = (messages.select(*front, F.inline(F.array(parse)))
              .withColumn("_is_object", F.col("_keys").isNotNull() & F.col("_braced") & F.col(f"_text.{_REFUSED}").isNull()))

    # 2. Convert each field from its text.
    text = {f: F.col(f"_text.{f}") for f in ORDER_FIELDS}
    for f in MONEY_FIELDS:
        # The raw text is used only when it is the top-level value (same number);
        # a nested or repeated key falls back to the parsed top-level text.
        raw = F.col(f"_raw_{f}")
        text[f] = F.when(raw.try_cast("double") == text[f].try_cast("double"), raw).otherwise(text[f])
    typed = {f: _to_integer(text[f], t) for f, t in INTEGER_FIELDS.items()}
    typed.update({f: _to_money(text[f]) for f in MONEY_FIELDS})
    typed["order_date"] = _to_order_time(text["order_date"])
    typed.update({f: text[f] for f in TEXT_FIELDS})
    converted = parsed.select(
        *front, "_is_object", "_keys",
        *[text[f].alias(f"_in_{f}") for f in ORDER_FIELDS],
        *[typed[f].alias(f) for f in ORDER_FIELDS])

    # 3. The first failing check.
    keys = F.col("_keys")
    missing = F.size(F.array_except(F.array(*[F.lit(f) for f in ORDER_FIELDS]), keys)) > 0
    given = {f: F.col(f"_in_{f}") for f in ORDER_FIELDS}
    null_required = given["order_id"].isNull() | given["order_date"].isNull()
    bad_value = F.lit(False)
    for f in [*INTEGER_FIELDS, *MONEY_FIELDS, "order_date"]:
        bad_value = bad_value | (given[f].isNotNull() & F.col(f).isNull())
    too_long = F.lit(False)
    for f, limit in TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(given[f]) > limit, F.lit(False))
    is_object = F.col("_is_object")
    reason = (F.when(~is_object, F.lit("malformed"))
              .when(missing, F.lit("missing_field"))
              .when(null_required, F.lit("null_required"))
              .when(bad_value, F.lit("bad_value"))
              .when(too_long, F.lit("too_long")))
    return converted.select(*front, *[F.when(is_object, F.col(f)).alias(f) for f in ORDER_FIELDS],
                            reason.alias("reject_reason"))


def validate_orders(messages: DataFrame) -> DataFrame:
    """Messages with decoded fields and ``reject_reason``; NULL reason means accepted."""
    return classify_messages(messages)


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Every message's seq and ten typed order fields (all NULL when not a JSON object)."""
    return classify_messages(messages).select("seq", *ORDER_FIELDS)


def order_rejects(messages: DataFrame) -> DataFrame:
    """The refused messages with their first failing reason."""
    return (classify_messages(messages)
            .filter(F.col("reject_reason").isNotNull())
            .select("seq", "topic_partition", "msg_offset", "payload", "reject_reason"))


def accepted_messages(messages: DataFrame) -> DataFrame:
    """The accepted messages: arrival columns plus the ten decoded fields."""
    classified = classify_messages(messages)
    front = [c for c in ["seq", *ARRIVAL_ORDER] if c in classified.columns]
    return (classified.filter(F.col("reject_reason").isNull())
            .select(*front, *ORDER_FIELDS))
