"""Lookups of sales against dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_lookup(bookings: DataFrame, catalog: DataFrame, room_type: str = "roomType",
                 out: str = "catalog_price") -> DataFrame:
    """Attach the catalogue list price of each booking's room type text.

    Matching is exact (case and blanks matter); unknown or null room types
    get a null price, and delisted types still match.  Spark broadcasts the
    catalogue while it is below its own threshold.  The same function serves
    batch frames and streams (a stream-static join).
    """
    dim = catalog.select(F.col("room_type").alias(room_type), F.col("room_price").alias(out))
    return bookings.join(dim, room_type, "left")
