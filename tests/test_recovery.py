"""Lost sales and the revenue bridge against SQL; a rerun sends nothing again."""

from __future__ import annotations

from pyspark.sql import functions as F

from innkeep.plans import catalog
from innkeep.plans.common import sales


def test_capacity_utilization(spark, small_dir):
    guests = {r.room_type: r.max_guests for r in spark.read.parquet(f"{small_dir}/room_catalog.parquet").collect()}
    kind = {(r.partition, r.offset): r.room_type for r in catalog.room_type_normalize(spark, small_dir).collect()}
    want = {}
    for r in sales(spark, small_dir, ("guestNumber", "timestamp")).where(F.col("timestamp").isNotNull()).collect():
        room = kind[r.partition, r.offset]
        if room:
            row = want.setdefault((r.timestamp.date(), room), [0, 0, 0])
            row[0] += 1
            if r.guestNumber is not None:
                row[1] += r.guestNumber
                row[2] += guests[room]
    found = {(r.day, r.room_type): (r.sales, r.guests, r.capacity, r.utilization)
             for r in catalog.capacity_utilization_daily(spark, small_dir).collect()}
    assert found == {k: (n, g, c, g / c if c else None) for k, (n, g, c) in want.items()}
