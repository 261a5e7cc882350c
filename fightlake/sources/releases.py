"""Several tables published as one release.

Every table of a release is written to a new folder, as CSV with a header. A
small list of these folders is written last, so readers see all tables of a
release or all of the one before, and a run that fails changes nothing for
them. Folders of earlier releases are never changed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.session import scratch_path
from fightlake.sources.csv import read_csv_text, write_csv
from fightlake.streaming.snapshots import latest_snapshot, snapshot_number, write_snapshot

CONTENTS = "table_name string, path string, columns array<string>"


def output_folder(spark: SparkSession, name: str) -> str:
    """Where a job publishes: below `spark.fightlake.outputDir`, or a new folder if that is unset."""
    root = spark.conf.get("spark.fightlake.outputDir", None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write the tables and make them the current release of `root`; returns the release's folder.

    Dates are written as yyyy-MM-dd. One run at a time may publish to a root.
    """
    base = root.rstrip("/")
    contents = [(name, f"{base}/tables/{name}-{uuid.uuid4().hex}", df.columns) for name, df in tables.items()]
    # The tables are separate jobs, which Spark runs side by side.
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda row: write_csv(tables[row[0]], row[1], date_format="yyyy-MM-dd"), contents))
    number = snapshot_number(latest_snapshot(spark, f"{base}/releases")) + 1
    return write_snapshot(spark.createDataFrame(contents, CONTENTS).coalesce(1), f"{base}/releases", number)


def released_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current release as text; none before the first."""
    release = latest_snapshot(spark, f"{root.rstrip('/')}/releases")
    # One row per table.
    contents = spark.read.schema(CONTENTS).parquet(release).collect() if release else []
    return {r.table_name: read_csv_text(spark, r.path, r.columns) for r in contents}


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: its place, the table's rows, filled and distinct values.

    Columns are text, as `released_tables` reads them; NULL and empty text are
    not filled. Equal values are counted before columns are, so one very common
    value is no burden, and tables without rows still list their columns.
    """
    out = None
    for name, df in tables.items():
        cells = [F.struct(F.lit(i).alias("position"), F.when(F.col(c) != "", F.col(c)).alias("value")) for i, c in enumerate(df.columns, 1)]
        values = df.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = values.groupBy("position").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
            F.count("value").alias("distinct_values"),
        )
        columns = df.sparkSession.createDataFrame([(name, c, i) for i, c in enumerate(df.columns, 1)], "table_name string, column_name string, position int")
        listed = columns.join(counts, "position", "left").select(
            "table_name",
            "column_name",
            "position",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "non_null", "distinct_values")],
        )
        out = listed if out is None else out.unionByName(listed)
    return out
