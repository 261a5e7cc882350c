"""Tables in key buckets, of which a change rewrites only the ones it touches.

Rows go to buckets by the hash of their `url_key`. A version of the tables is
a list of the folder that each bucket lies in; it is written last, so readers
see a whole version or the one before. New versions name the folders of the
version before for all buckets that stay as they are. Files are never changed
once written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fightlake.streaming.snapshots import latest_snapshot, snapshot_number, subfolders, write_snapshot

KEY = "url_key"
BUCKET = "bucket_number"
VERSION = "table_name string, bucket int, buckets int, path string"


class KeyedTables:
    """The tables of one folder as of a version, and changes to them.

    `schemas` names the tables and their columns, `url_key` among them.
    `before` opens the version that a batch with that number starts from, even
    if the batch ran already. `buckets` holds for a new folder; an existing one
    keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], before: int | None = None, buckets: int = 64):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self.version = latest_snapshot(spark, f"{self.root}/versions", before)
        # One row per table and bucket.
        rows = spark.read.schema(VERSION).parquet(self.version).collect() if self.version else []
        self.buckets = rows[0].buckets if rows else buckets
        self.paths = {(r.table_name, r.bucket): r.path for r in rows if r.path}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(self.buckets)).cast("int")

    def _touched(self, keys: DataFrame) -> set[int]:
        """Buckets of these keys; there are no more of them than buckets."""
        return {r.b for r in keys.select(self._bucket().alias("b")).distinct().collect()}

    def _stored(self, name: str, buckets: set[int] | None) -> DataFrame:
        paths = [p for (table, b), p in sorted(self.paths.items()) if table == name and (buckets is None or b in buckets)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """All rows of a table."""
        return self._stored(name, None)

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of these keys, read from their buckets alone."""
        return self._stored(name, self._touched(keys)).join(keys.select(KEY).distinct(), KEY, "left_semi")

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put `rows` in place of all rows that have one of `keys`; every row has one of them.

        Other rows of the same buckets are written again, other buckets stay.
        """
        touched = self._touched(keys)
        if touched:
            others = self._stored(name, touched).join(keys.select(KEY).distinct(), KEY, "left_anti")
            columns = self.schemas[name].names
            self._write(name, touched, others.select(*columns).unionByName(rows.select(*columns)))

    def fill(self, name: str, rows: DataFrame) -> None:
        """Put `rows` in place of the whole table."""
        self._write(name, set(range(self.buckets)), rows.select(*self.schemas[name].names))

    def _write(self, name: str, buckets: set[int], rows: DataFrame) -> None:
        path = f"{self.root}/rows/{name}-{uuid.uuid4().hex}"
        # Small buckets get one file each, large ones several.
        rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        written = subfolders(self.spark, path)
        for b in buckets:
            self.paths.pop((name, b), None)
            if f"{BUCKET}={b}" in written:
                self.paths[name, b] = f"{path}/{BUCKET}={b}"

    def commit(self, number: int | None = None) -> str:
        """Make the changes visible as version `number`, or the next one; returns its folder."""
        if number is None:
            number = snapshot_number(self.version) + 1
        rows = [(name, b, self.buckets, path) for (name, b), path in sorted(self.paths.items())]
        # A version without rows still tells the number of buckets.
        listed = self.spark.createDataFrame(rows or [(None, None, self.buckets, None)], VERSION)
        self.version = write_snapshot(listed.coalesce(1), f"{self.root}/versions", number)
        return self.version
