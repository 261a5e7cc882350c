"""The cleaning job over export lines as they arrive.

Each line gets cleaning steps (1) to (5); a cleaned row is appended only if
no equal row was appended before, in this or any earlier batch. Equality
is over all 33 columns with NULL equal to NULL, decided through a SHA-256
digest of the row, so the deduplication state holds one 32-byte key per
distinct row and has no watermark or expiry. The file sink and the
checkpoint make appends exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fightlake.plans.wrangle import clean_lines
from fightlake.sources.tables import FIGHT_EXPORT_SCHEMA


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values, NULL distinct from every text."""
    parts = [F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(c).cast("string"))) for c in df.columns]
    encoded = [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.sha2(F.concat(*encoded), 256)


def new_rows(lines: DataFrame) -> DataFrame:
    """Cleaned lines without repeats; batch or streaming input."""
    cleaned = clean_lines(lines)
    cols = cleaned.columns
    return cleaned.withColumn("_row", row_digest(cleaned)).dropDuplicates(["_row"]).select(*cols)


def start(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append cleaned, deduplicated rows from the files under `source_dir`."""
    stream = spark.readStream.schema(FIGHT_EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        new_rows(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows appended so far (only committed files are read)."""
    return spark.read.parquet(out_dir)
