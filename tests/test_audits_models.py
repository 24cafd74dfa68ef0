"""Audit, producer and model jobs checked by rank bounds, brute force and laws."""

from __future__ import annotations

import collections
import math

import numpy as np
import pandas as pd

from innkeep.plans import producer, records, streams, trends
from tests import brute
from tests.oracle import duckdb_result


def _rank_ok(values: np.ndarray, v: float, q: float, slack: float) -> bool:
    """Some 1-based rank of ``v`` lies within ``slack`` of ceil(q * n)."""
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    target = math.ceil(q * n)
    return lo <= hi and lo - slack * n <= target <= hi + slack * n


def test_send_latency_quantiles(spark, medium_dir):
    log = duckdb_result(medium_dir, """
        SELECT b.producer, (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 AS ms
        FROM (SELECT DISTINCT ON (send_id) * FROM send_log WHERE acked_at IS NOT NULL) s
        JOIN producer_batches b USING (batch_id)""")
    rows = producer.send_latency_quantiles(spark, medium_dir).collect()
    assert len(rows) == 3 * log.producer.nunique()
    for r in rows:
        values = log[log.producer == r.producer].ms.to_numpy()
        assert r.sends == len(values)
        assert _rank_ok(values, r.latency_ms, r.q, 0.01)


def test_dedup_stream_matches_greedy_rule(spark, medium_dir):
    topic = duckdb_result(medium_dir, 'SELECT "partition", "offset", epoch_us("timestamp") AS us, value '
                                      'FROM booking_messages WHERE value IS NOT NULL')
    topic["value"] = [bytes(v) for v in topic.value]
    topic = topic.sort_values(["us", "partition", "offset"])
    last = {}
    kept = set()
    for r in topic.itertuples():
        prev = last.get(r.value)
        if prev is None or r.us - prev > 3_600_000_000:
            kept.add((r.partition, r.offset))
            last[r.value] = r.us
    got = {(r.partition, r.offset) for r in streams.dedup_stream(spark, medium_dir).collect()}
    assert got == kept


def test_published_topic_holds_every_encoded_sale(spark, medium_dir):
    published = collections.Counter(bytes(r.value) for r in streams.topic_sink_job(spark, medium_dir).collect())
    encoded = records.encode_sales_job(spark, medium_dir)
    decoded = brute.decoded(medium_dir)
    with_time = set(zip(decoded[decoded.timestamp.notna()].partition, decoded[decoded.timestamp.notna()].offset))
    want = collections.Counter(bytes(r.value) for r in encoded.collect() if (r.partition, r.offset) in with_time)
    assert published == want


def test_encoded_values_decode_back(spark, medium_dir):
    row = records.json_roundtrip_check(spark, medium_dir).first()
    assert row.mismatches == 0 and row.messages > 0


def test_producer_job_publishes_adjusted_volumes(spark, small_dir):
    want = duckdb_result(small_dir, """
        SELECT coalesce(sum(greatest(CAST(round_even(n::DOUBLE
          * CASE WHEN month(slot_ts AT TIME ZONE 'UTC') IN (6, 7, 8) THEN 1.5::DOUBLE ELSE 0.7::DOUBLE END
          * CASE WHEN slot_ts AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2023-11-15 00:00:00'
                 AND TIMESTAMP '2023-11-30 00:00:00' THEN 1.2::DOUBLE ELSE 1.0::DOUBLE END, 0) AS BIGINT), 0)), 0)
          AS k FROM demand_slots""").k.iloc[0]
    rows = producer.booking_producer_job(spark, small_dir)
    assert rows.count() == want
    assert rows.where("key IS NOT NULL").count() == 0


def test_forecast_beats_weekly_naive(spark, medium_dir):
    sales = brute.decoded(medium_dir)
    hours = sales[sales.timestamp.notna()].timestamp.dt.floor("h").value_counts()
    pred = {pd.Timestamp(r.hour): r.predicted for r in trends.hourly_demand_forecast(spark, medium_dir).collect()}
    start = pd.Timestamp("2023-12-15")
    last = hours.index.max()
    grid = pd.date_range(start, last, freq="h")
    assert set(pred) == set(grid)
    y = hours.reindex(grid, fill_value=0).to_numpy(dtype=float)
    naive = hours.reindex(grid - pd.Timedelta(days=7), fill_value=0).to_numpy(dtype=float)
    p = np.array([pred[h] for h in grid])
    assert (p >= 0).all()
    assert np.abs(p - y).mean() <= np.abs(naive - y).mean()


def test_volume_anomaly_model_scores_every_hour(spark, small_dir):
    rows = trends.booking_volume_anomaly_model(spark, small_dir).collect()
    assert rows and all(r.expected is None or r.expected >= 0 for r in rows)
    per_type = collections.Counter(r.room_type for r in rows)
    assert len(set(per_type.values())) == 1
    scored = [r for r in rows if r.expected is not None]
    assert scored and all(r.std >= 1.0 for r in scored)
    assert all(r.anomaly == (abs(r.z) >= 3) for r in scored)


def test_encoded_values_have_the_message_format(spark, medium_dir):
    import json
    import re

    stamp = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$")
    rows = records.encode_sales_job(spark, medium_dir).collect()
    assert rows
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["memberEmail", "roomType", "roomPrice", "guestNumber", "timestamp"]
        assert obj["timestamp"] is None or stamp.match(obj["timestamp"])
