"""Per-partition scans run inside Arrow tasks."""

from __future__ import annotations


def segment_runs(batches):
    """Summarize runs of a true flag per key segment of a sorted partition.

    Input columns: key, flag, part (rows sorted by key, then order). Output
    per key segment: key, part, n (rows), prefix (leading true run), suffix
    (trailing true run), best (longest true run).
    """
    import pyarrow as pa

    schema = pa.schema(
        [
            ("key", pa.string()),
            ("part", pa.int32()),
            ("n", pa.int64()),
            ("prefix", pa.int64()),
            ("suffix", pa.int64()),
            ("best", pa.int64()),
        ]
    )
    cur = None
    part = None
    n = prefix = run = best = 0
    leading = True
    out = {name: [] for name in schema.names}

    def flush():
        out["key"].append(cur)
        out["part"].append(part)
        out["n"].append(n)
        out["prefix"].append(prefix)
        out["suffix"].append(run)
        out["best"].append(best)

    for batch in batches:
        keys = batch.column(0).to_pylist()
        flags = batch.column(1).to_pylist()
        parts = batch.column(2).to_pylist()
        for k, f, p in zip(keys, flags, parts):
            if n and k != cur:
                flush()
                n = prefix = run = best = 0
                leading = True
            cur, part = k, p
            n += 1
            if f:
                run += 1
                if run > best:
                    best = run
                if leading:
                    prefix += 1
            else:
                run = 0
                leading = False
        if len(out["key"]) >= 10000:
            yield pa.RecordBatch.from_pydict(out, schema=schema)
            out = {name: [] for name in schema.names}
    if n:
        flush()
    if out["key"]:
        yield pa.RecordBatch.from_pydict(out, schema=schema)
