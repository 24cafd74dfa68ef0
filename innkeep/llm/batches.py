"""Slices of Arrow batches that hold a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_AT_ONCE = 1_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``limit`` bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
