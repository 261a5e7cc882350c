"""Small array helpers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def pass_small_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Have the session pass rows to Python tasks in batches of about `max_bytes`.

    A batch is held several times over, by the JVM and by Python, so batches of
    thousands of long texts fill an executor. A size that the session already
    has stays.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(max_bytes))


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about `max_bytes`, one row at least.

    Long texts make a batch of many rows large; working on slices keeps the
    memory of a task bounded by one slice and its longest row. At the end, freed
    memory goes back to the system, as Python workers wait for further tasks.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), table.num_rows - cut
        # A long run waits for its end without being copied for every batch.
        min_rows = max(min_rows, 2 * rows)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked items; `root` names each item's smallest member.

    Takes links as index pairs (a[i], b[i]) and returns the new roots. Every
    item keeps one root, so a group of n items needs n - 1 links at most to
    describe it, however many pairs are linked.
    """
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        root = root.copy()
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
