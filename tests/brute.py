"""Plain-Python restatements of job results, for checks without SQL."""

from __future__ import annotations

import unicodedata

import pandas as pd

from innkeep.plans.common import DECODED_SALES_SQL
from tests.oracle import duckdb_result


def decoded(data_dir: str) -> pd.DataFrame:
    """Decoded sales (DuckDB statement of the codec) with record columns."""
    return duckdb_result(data_dir, DECODED_SALES_SQL + " SELECT * FROM sales")


def catalog(data_dir: str) -> pd.DataFrame:
    return duckdb_result(data_dir, "SELECT * FROM room_catalog")


def canonical(text, types: set):
    """Catalogue type a room type text names: NFKC, strip, lower-case, exact match."""
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    key = unicodedata.normalize("NFKC", text).strip().lower()
    return key if key in types else None


def member_key(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    key = text.strip().lower()
    return key or None
