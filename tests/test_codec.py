"""Decoding and encoding of sale messages, including malformed input."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from innkeep.functions.codec import SALE_FIELDS, decode_sales, encode_sales, is_json_object

UTC = dt.timezone.utc


def _decode(spark, texts):
    rows = [(i, 0, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset bigint, partition int, value binary")
    out = decode_sales(df).orderBy("offset").collect()
    return [r.asDict() for r in out]


def _sale(**changes):
    base = {"memberEmail": "a@example.com", "roomType": "garden_twin", "roomPrice": 85000,
            "guestNumber": 2, "timestamp": "2024-01-01T12:00:00.123456"}
    base.update(changes)
    import json

    return json.dumps(base)


def _utc(*args):
    return dt.datetime(*args)


def test_timestamp_forms(spark):
    texts = [_sale(timestamp="2024-01-01T12:00:00.123456"), _sale(timestamp="2024-01-01T12:00:00"),
             _sale(timestamp="2024-01-01T21:00:00+09:00"), _sale(timestamp="2024-01-01T12:00:00Z"),
             _sale(timestamp=1704110400), _sale(timestamp="2024-01-01T12:00:00 3424634"),
             _sale(timestamp="2024/01/01 12:00:00"), _sale(timestamp="1704110400"), _sale(timestamp=1.5e9),
             _sale(timestamp=None)]
    got = [r["timestamp"] for r in _decode(spark, texts)]
    noon = _utc(2024, 1, 1, 12, 0, 0)
    assert got == [_utc(2024, 1, 1, 12, 0, 0, 123456), noon, noon, noon, noon, None, None, None, None, None]


def test_mistyped_fields_null_only_themselves(spark):
    texts = [_sale(roomPrice="1"), _sale(roomPrice=1.5), _sale(roomPrice=3000000000), _sale(roomType=7),
             _sale(guestNumber="4")]
    got = _decode(spark, texts)
    assert [r["roomPrice"] for r in got] == [None, None, None, 85000, 85000]
    assert got[3]["roomType"] == "7"
    assert got[4]["guestNumber"] is None and got[4]["memberEmail"] == "a@example.com"
    assert all(r["timestamp"] is not None for r in got)


def test_keys_exact_and_extra_keys_ignored(spark):
    import json

    wrong_case = json.dumps({"RoomType": "garden_twin", "roomPrice": 1})
    extra = _sale()[:-1] + ', "channel": "web", "note": "' + "x" * 20000 + '"}'
    got = _decode(spark, [wrong_case, extra])
    assert got[0]["roomType"] is None and got[0]["roomPrice"] == 1
    assert got[1]["roomType"] == "garden_twin"


def test_unusable_values_give_all_nulls(spark):
    texts = [_sale()[:40], "not json", "[" + _sale() + "]", "{}", "", None]
    for row in _decode(spark, texts):
        assert [row[f] for f in SALE_FIELDS] == [None] * 5
    assert len(_decode(spark, texts)) == len(texts)


_names = st.one_of(st.none(), st.text(max_size=30))
_ints = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
_times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_names, _names, _ints, _ints, _times), min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    data = [(i, 0, *r) for i, r in enumerate(rows)]
    schema = ("offset bigint, partition int, memberEmail string, roomType string, roomPrice int, "
              "guestNumber int, timestamp timestamp")
    sales = spark.createDataFrame(data, schema)
    back = decode_sales(encode_sales(sales, keep=("offset", "partition")), keep=("offset",))
    left = {r["offset"]: tuple(r[f] for f in SALE_FIELDS) for r in sales.collect()}
    right = {r["offset"]: tuple(r[f] for f in SALE_FIELDS) for r in back.collect()}
    assert left == right


def test_invalid_utf8_never_fails(spark):
    # Made-up byte strings that are not valid UTF-8.
    rows = [(0, 0, b'{"roomType":"\xff\xfe","roomPrice":1,"timestamp":"2024-01-01T00:00:00"}'), (1, 0, b"\xff\xff")]
    df = spark.createDataFrame(rows, "offset bigint, partition int, value binary")
    got = decode_sales(df).orderBy("offset").collect()
    assert got[0].roomPrice == 1 and got[0].timestamp == dt.datetime(2024, 1, 1)
    assert [got[1][f] for f in SALE_FIELDS] == [None] * 5


def test_only_strings_and_numbers_become_text(spark):
    # Malformed messages made up for the test.
    texts = ['{"roomType":true,"memberEmail":["x"]}', '{"roomType":{"a":1},"memberEmail":12}', "{'roomType':'a'}"]
    messages = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset int, value binary")
    found = decode_sales(messages, keep=("offset",)).orderBy("offset").collect()
    assert [(r.roomType, r.memberEmail) for r in found] == [(None, None), (None, "12"), (None, None)]
    assert messages.where(is_json_object(F.col("value"))).count() == 2
