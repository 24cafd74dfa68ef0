"""Remove passages that an earlier document holds.

Documents are factored against all documents with smaller ids.  The reference
is indexed by blocks chosen by content, so equal passages have equal blocks
wherever they stand.  A run of blocks found in an earlier document is a factor;
where a factor ends, its border is checked word by word.  Factors of at least
``WINDOW`` words are duplicate spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innkeep.llm.components import saved
from innkeep.llm.repeats import covered, repeated_windows, with_row_key
from innkeep.llm.rolling import prefix_sums, text_bytes, word_hashes, word_spans

WINDOW = 50
REACH = 16


def word_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(word_hashes(data))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, digests = [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                data = text_bytes(text)
                starts, ends = word_spans(data)
                gone = covered(repeats.values, len(starts), window)
                raw = data.tobytes()
                kept = b" ".join([raw[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
                sizes.append(len(starts))
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])
    return run


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Cut every word covered by ``window`` words that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; earlier means a smaller id, and a null
    id counts as the largest.  Passages are judged on the input.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (digest
    of the words left, joined by one space).  A null text has no words.  Rows that
    share an id are not earlier than each other.  Other columns are ignored.
    """
    keyed = with_row_key(docs)
    repeats = saved(repeated_windows(keyed, word_sums, window, reach, earlier=True))
    return keyed.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(
        _cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
