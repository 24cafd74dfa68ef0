"""DataFrame-level operators on small hand-built tables."""

from __future__ import annotations
from innkeep.operators.enrich import price_lookup


def test_price_lookup_is_exact(spark):
    catalog = spark.createDataFrame([("garden_twin", 85000, 2, True), ("winter_hut", 70000, 2, False)],
                                    "room_type string, room_price int, max_guests int, listed boolean")
    bookings = spark.createDataFrame([(1, "garden_twin"), (2, "Garden_Twin"), (3, None), (4, "winter_hut")],
                                     "id int, roomType string")
    got = {r.id: r.catalog_price for r in price_lookup(bookings, catalog).collect()}
    assert got == {1: 85000, 2: None, 3: None, 4: 70000}


def test_job_registry_and_command_line(spark, small_dir, tmp_path):
    from innkeep.__main__ import main
    from innkeep.plans import job_registry

    jobs = job_registry()
    assert len(jobs) >= 80 and all(callable(f) for f in jobs.values())
    assert main(["sales_weekly", small_dir, str(tmp_path / "weekly")]) == 0
    assert spark.read.parquet(str(tmp_path / "weekly")).count() > 0
