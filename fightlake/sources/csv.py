"""CSV folders as the cleaning job exchanges them.

Written with a header, ',' delimiter and UTF-8; a field holding ',', a
double quote or a line break is quoted with inner quotes doubled; white
space is written as is; NULL and empty text are both an empty field.
Read back with every column as text, matched by header name; types are
never inferred (inference would read '4:35' as a timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, date_format: str | None = None, mode: str = "errorifexists") -> None:
    """Write `df` as a CSV folder with header (a header is written even for no rows)."""
    w = df.write.mode(mode).options(**WRITE_OPTIONS)
    if date_format:
        w = w.option("timestampNTZFormat", date_format).option("dateFormat", date_format)
    w.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder with every column as text, by header name."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        for c in missing:
            df = df.withColumn(c, F.lit(None).cast("string"))
        df = df.select(*columns)
    return df
