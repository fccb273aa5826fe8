"""Work on groups of rows inside a task: helpers for operators that compare rows in bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def by_group(compare: Callable[[pa.Table], pa.RecordBatch], *keys: str) -> Callable:
    """Apply ``compare`` to each run of rows that are equal in ``keys`` (``part`` if none is named).

    The keys are numbers, and the rows come sorted by them.
    """
    keys = keys or ("part",)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(k).to_numpy() for k in keys]
            changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
            edges = [0, *changes.tolist(), len(batch)]
            for start, end in zip(edges, edges[1:], strict=False):
                key = tuple(c[start] for c in columns)
                if held and last != key:
                    yield compare(pa.Table.from_batches(held))
                    held = []
                last = key
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's component, from a matrix of links."""
    near = linked | np.eye(len(linked), dtype=bool)
    root = np.arange(len(linked))
    while True:
        new = np.where(near, root, len(root)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new
