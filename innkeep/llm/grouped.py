"""Helpers for Arrow functions that see rows sorted by a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a partition sorted by ``key`` into one table per key value.

    Only the rows of the current key are held, so a task needs memory for its
    largest group, whose size the caller bounds when it forms the keys.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(links: np.ndarray) -> np.ndarray:
    """Smallest row index reachable from each row of a symmetric link matrix."""
    roots = np.arange(len(links))
    linked = np.flatnonzero(links.any(axis=1))
    if not len(linked):
        return roots
    seen = np.zeros(len(links), dtype=bool)
    for start in linked:
        if seen[start]:
            continue
        member = np.zeros(len(links), dtype=bool)
        member[start] = True
        front = np.array([start])
        while len(front):
            reached = links[front].any(axis=0) & ~member
            member |= reached
            front = np.flatnonzero(reached)
        roots[member] = start
        seen |= member
    return roots
