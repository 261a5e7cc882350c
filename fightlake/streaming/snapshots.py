"""Versioned result snapshots written from `foreachBatch`.

Each micro-batch writes its result to a new folder named after the batch
id; a snapshot is complete once Spark has committed it (the folder holds a
_SUCCESS marker). Readers take the complete snapshot with the greatest
batch id. A batch replayed after a restart writes a fresh folder with the
same content, so replays never double count, and no folder is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's result under `root` and return its folder."""
    path = f"{root.rstrip('/')}/batch={batch_id:020d}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def subfolders(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders right below a path."""
    fs, p = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()}


def snapshot_number(path: str | None) -> int:
    """The batch id that a snapshot's folder names; -1 without one."""
    return -1 if path is None else int(path.rstrip("/").rsplit("batch=", 1)[1].split("-", 1)[0])


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the complete snapshot with the greatest batch id, below `before` if given."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if before is not None and snapshot_number(name) >= before:
            continue
        if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        if best is None or name > best[0]:
            best = (name, status.getPath().toString())
    return best[1] if best else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest complete snapshot, or an empty table with `schema`."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
