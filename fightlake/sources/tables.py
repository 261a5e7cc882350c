"""Readers for the stored tables, each with its declared schema.

`data_dir` is a folder holding one parquet table per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fightlake.session import spread

CRAWL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# The 21 fields the scraper writes per fight page, in file order.
SCRAPED_COLUMNS = [
    "fight_link",
    "date",
    "location",
    "method",
    "round",
    "time",
    "time_format",
    "referee",
    "details",
    "name_1",
    "name_2",
    "stage_name_1",
    "stage_name_2",
    "win_loss_1",
    "win_loss_2",
    "kd_1",
    "kd_2",
    "sig_str_1",
    "sig_str_2",
    "total_str_1",
    "total_str_2",
]

# The eight columns the cleaning job needs beyond the scraped ones.
BREAKDOWN_COLUMNS = [
    "sig_head_1",
    "sig_body_1",
    "sig_leg_1",
    "sig_head_2",
    "sig_body_2",
    "sig_leg_2",
    "ctrl_1",
    "ctrl_2",
]

EXPORT_COLUMNS = SCRAPED_COLUMNS + BREAKDOWN_COLUMNS

FIGHT_EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
EVENT_LINK_SCHEMA = T.StructType([T.StructField("event_link", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page store: one row per stored fetch.

    Not redistributed here: page bodies should cross no shuffle, and the
    parse spreads its own (small) input when it must.
    """
    return spark.read.schema(CRAWL_PAGES_SCHEMA).parquet(table_path(data_dir, "crawl_pages"))


def fighter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store of fighter pages, with the columns of `crawl_pages`."""
    return spark.read.schema(CRAWL_PAGES_SCHEMA).parquet(table_path(data_dir, "fighter_pages"))


def fight_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported fight lines, 29 text columns."""
    return spread(spark.read.schema(FIGHT_EXPORT_SCHEMA).parquet(table_path(data_dir, "fight_stats_raw")))


def event_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported event links, one text column."""
    return spread(spark.read.schema(EVENT_LINK_SCHEMA).parquet(table_path(data_dir, "event_link_rows")))
