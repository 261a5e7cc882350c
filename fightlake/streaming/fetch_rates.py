"""Hourly fetch counts per HTTP status, kept current while the page store grows.

The store is read as an append-only stream of files. Counts are grouped by
the UTC hour of `fetched_at` (event time) and status, with no watermark:
a row that arrives days late still updates its past hour. The state holds
one counter per (hour, status), so it grows with the time span covered,
not with the data volume, and every batch publishes the whole table as a
versioned snapshot. Resuming from the checkpoint never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fightlake.sources.tables import CRAWL_PAGES_SCHEMA
from fightlake.streaming.snapshots import read_latest, write_snapshot

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetches", T.LongType()),
    ]
)


def hourly_counts(pages: DataFrame) -> DataFrame:
    """Fetches per (UTC hour of fetched_at, status); batch or streaming input."""
    return (
        pages.groupBy(F.window("fetched_at", "1 hour").alias("w"), "http_status")
        .agg(F.count(F.lit(1)).alias("fetches"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "http_status",
            "fetches",
        )
    )


def start(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the job over the parquet files under `source_dir`."""
    stream = spark.readStream.schema(CRAWL_PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_dir, batch_id)

    writer = (
        hourly_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as of the last completed batch."""
    return read_latest(spark, out_dir, RESULT_SCHEMA)
