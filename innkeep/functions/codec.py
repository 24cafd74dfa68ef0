"""Sale messages: JSON bytes to typed sales and back.

A sale has five fields: ``memberEmail``, ``roomType``, ``roomPrice``,
``guestNumber`` and ``timestamp``.  Messages are UTF-8 JSON objects.  Decoding
never fails and never drops a row:

* a value that is not one JSON object (null, empty, truncated, an array, plain
  text, an object with anything but white space behind it) gives five nulls;
* keys are matched exactly and case-sensitively, other keys are ignored, and a
  missing or null key gives null;
* ``memberEmail`` and ``roomType`` keep a JSON string as is, and a JSON number
  becomes the text of its value (``7.10`` gives ``7.1``); a boolean, array or
  object there is a bad field;
* ``roomPrice`` and ``guestNumber`` accept only JSON integers within 32 bits;
* ``timestamp`` accepts ISO-8601 date-time text, with or without a fraction,
  where no offset means UTC and ``Z`` or ``+hh:mm`` is converted to UTC, or a
  JSON integer of epoch seconds.  Any other text is null.

A bad field nulls only itself.  Everything runs inside the JVM (``from_json``
plus a VARIANT probe of the timestamp's JSON type), so decoding stays in
whole-stage code generation and parses each message once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE_FIELDS = ("memberEmail", "roomType", "roomPrice", "guestNumber", "timestamp")

# JSON types accepted per field when parsing; texts and the timestamp are parsed
# as a VARIANT, which tells strings, numbers, booleans and nested values apart.
_PARSE_TYPES = {
    "memberEmail": "VARIANT",
    "roomType": "VARIANT",
    "roomPrice": "INT",
    "guestNumber": "INT",
    "timestamp": "VARIANT",
    # Optional keys some clients add; read only by the jobs that ask for them.
    "channel": "STRING",
    "couponCode": "STRING",
}

# ISO-8601 date-time text: date, 'T', time, optional fraction, optional offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
ISO_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"

# Epoch seconds that map to years 0001..9999.
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799

# Options of the JSON parser: single-quoted texts are not JSON.
STRICT = {"allowSingleQuotes": "false"}

_INTEGRAL_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def _parse_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"`{f}` {_PARSE_TYPES[f]}" for f in fields)


def event_time_from_variant(raw: Column) -> Column:
    """Event time from the JSON value of ``timestamp`` held as a VARIANT."""
    json_type = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    as_long = F.try_variant_get(raw, "$", "bigint")
    iso_text = F.when(as_text.rlike(ISO_OFFSET), as_text).otherwise(F.concat(as_text, F.lit("Z")))
    from_text = F.when(as_text.rlike(ISO_DATETIME), iso_text.try_cast("timestamp"))
    from_epoch = F.when(as_long.between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.timestamp_seconds(as_long))
    return (F.when(json_type == "STRING", from_text)
            .when(json_type.isin(*_INTEGRAL_VARIANTS), from_epoch))


def text_from_variant(raw: Column) -> Column:
    """Text of a JSON string or number held as a VARIANT; null for anything else."""
    plain = F.schema_of_variant(raw).rlike("^(STRING|TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return F.when(plain, F.try_variant_get(raw, "$", "string"))


def integer_from_variant(raw: Column) -> Column:
    """A JSON integer of 32 bits held as a VARIANT; null for anything else."""
    return F.when(F.schema_of_variant(raw).isin(*_INTEGRAL_VARIANTS), F.try_variant_get(raw, "$", "int"))


def parse_whole(value: Column, kind: str) -> Column:
    """A message that is one JSON value, read as type ``kind``, else null.

    The parser stops behind the first value of a text, so the message is put
    into an array within another object: only if nothing follows the message's
    value does the array end, and the key behind it can be read.
    """
    wrapped = F.concat(F.lit('{"v":['), message_text(value), F.lit('],"end":1}'))
    parsed = F.from_json(wrapped, f"v ARRAY<{kind}>, end INT", STRICT)
    # The lambda keeps the optimizer from parsing once per use of the result.
    whole = F.transform(F.array(parsed), lambda p: F.when((p["end"] == 1) & (F.size(p["v"]) == 1), p["v"][0]))
    return whole[0]


def parse_object(value: Column, schema: str) -> Column:
    """The keys of ``schema`` of a message that is one JSON object, else null."""
    return parse_whole(value, f"STRUCT<{schema}>")


def parse_json_sale(value: Column, fields: Sequence[str] = SALE_FIELDS) -> Column:
    """The raw parsed JSON of a message: a struct of the requested keys, or null.

    Pass only the fields a plan needs: ``from_json`` skips unrequested keys,
    which is the column pruning a JSON payload allows.  The timestamp is still
    a VARIANT here; ``typed_fields`` turns it into an event time.
    """
    return parse_object(value, _parse_schema(fields))


def typed_fields(parsed: Column, fields: Sequence[str] = SALE_FIELDS) -> list[Column]:
    """Typed sale columns read from a ``parse_json_sale`` struct."""
    cols = []
    for name in fields:
        col = parsed.getField(name)
        if name == "timestamp":
            col = event_time_from_variant(col)
        elif name in ("memberEmail", "roomType"):
            col = text_from_variant(col)
        cols.append(col.alias(name))
    return cols


def decode_sales(messages: DataFrame, fields: Sequence[str] = SALE_FIELDS,
                 keep: Iterable[str] = ("partition", "offset"),
                 value: str = "value") -> DataFrame:
    """Turn topic records into typed sales, one row per record.

    ``keep`` names record columns carried through (by default the record's
    partition and offset); ``fields`` the sale fields to decode.

    The JSON is parsed once per record, in its own projection.  The typed
    fields are then produced by a one-row generator (``inline`` of a
    one-element array): the optimizer cannot push a filter on a generated
    column below the generator, so a later ``timestamp IS NOT NULL`` or
    ``roomType = ...`` filter is applied to the parsed fields instead of
    being rewritten into a second parse of the raw bytes.
    """
    keep = list(keep)
    parsed = messages.select(*keep, parse_json_sale(F.col(value), fields).alias("_sale"))
    typed = F.inline(F.array(F.struct(*typed_fields(F.col("_sale"), fields))))
    return parsed.select(*keep, typed)


def encode_sale(cols: Sequence[Column] | None = None) -> Column:
    """UTF-8 JSON bytes of a sale with microsecond UTC timestamps.

    Keys are written in schema order and null fields as JSON null.
    """
    if cols is None:
        cols = [F.col(f) for f in SALE_FIELDS]
    return F.to_json(
        F.struct(*cols),
        {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "timeZone": "UTC",
            "ignoreNullFields": "false",
        },
    ).cast("binary")


def encode_sales(sales: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Turn sales into message values: ``keep`` columns plus ``value`` bytes."""
    keep = [c for c in keep]
    return sales.select(*keep, encode_sale().alias("value"))


def is_json_object(value: Column) -> Column:
    """True when the message bytes hold one JSON object (any keys)."""
    return parse_object(value, "`timestamp` VARIANT").isNotNull()
