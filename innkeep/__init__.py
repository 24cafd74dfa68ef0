"""innkeep: booking and sales analytics for a lodging chain on Spark.

The library turns a topic of JSON booking messages into typed sales, enriches
them with the room catalogue and the trading calendar, and computes revenue
series, audits and streaming jobs on the DataFrame and Structured Streaming
APIs.  Every function takes and returns DataFrames (or streaming queries), so
the same transforms serve batch backfills and live streams.
"""

from innkeep.functions.codec import SALE_FIELDS, decode_sales, encode_sales
from innkeep.operators.windows import windowed_sales

__all__ = ["SALE_FIELDS", "decode_sales", "encode_sales", "windowed_sales"]
