"""Crawl-health reports over the raw page store.

These read only small columns; page bodies enter as a SHA-256 digest
computed where they are read, so no report shuffles html.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions import sqlrules as Q
from fightlake.functions.urls import url_key
from fightlake.functions.values import utc_day


def refetch_changes(crawl_pages: DataFrame) -> DataFrame:
    """URL keys fetched successfully at least twice, and whether bodies changed.

    Bodies are compared through their SHA-256 digest and length, computed on
    the map side.
    """
    ok = crawl_pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        url_key(F.col("url")).alias("url_key"),
        "fetched_at",
        F.concat(F.sha2(F.col("html"), 256), F.lit(":"), F.length("html").cast("string")).alias("body"),
    )
    per_body = ok.groupBy("url_key", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("f0"), F.max("fetched_at").alias("f1")
    )
    return (
        per_body.groupBy("url_key")
        .agg(
            F.sum("n").cast("bigint").alias("fetches"),
            F.count(F.lit(1)).alias("versions"),
            F.min("f0").alias("first_fetched"),
            F.max("f1").alias("last_fetched"),
        )
        .filter(F.col("fetches") >= 2)
        .withColumn("changed", F.col("versions") > 1)
    )


def fetch_status_summary(crawl_pages: DataFrame) -> DataFrame:
    """Fetches per UTC day and HTTP status: rows, distinct URL keys, empty bodies."""
    r = crawl_pages.select(
        utc_day(F.col("fetched_at")).alias("fetch_day"),
        "http_status",
        url_key(F.col("url")).alias("url_key"),
        F.col("html").isNull().alias("empty"),
    )
    per_url = r.groupBy("fetch_day", "http_status", "url_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("empty")).alias("e")
    )
    return per_url.groupBy("fetch_day", "http_status").agg(
        F.sum("n").cast("bigint").alias("fetches"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("e").cast("bigint").alias("empty_bodies"),
    )


def late_arrivals(crawl_pages: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Fetches stored more than `delay_seconds` after they were fetched."""
    lag_us = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
    return crawl_pages.filter(lag_us > F.lit(delay_seconds * 1_000_000)).select(
        "page_id",
        url_key(F.col("url")).alias("url_key"),
        "fetched_at",
        "stored_at",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


# -- reference SQL (DuckDB, over a view named crawl_pages) ---------------------

REFETCH_CHANGES_SQL = (
    f"SELECT {Q.url_key('url')} AS url_key, count(*) AS fetches, count(DISTINCT html) AS versions, "
    "min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(DISTINCT html) > 1 AS changed "
    "FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)

FETCH_STATUS_SUMMARY_SQL = (
    f"SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, http_status, count(*) AS fetches, "
    f"count(DISTINCT {Q.url_key('url')}) AS urls, count_if(html IS NULL) AS empty_bodies FROM crawl_pages GROUP BY 1, 2"
)

LATE_ARRIVALS_SQL = (
    f"SELECT page_id, {Q.url_key('url')} AS url_key, fetched_at, stored_at, "
    "(epoch_us(stored_at) - epoch_us(fetched_at)) // 1000000 AS lag_seconds FROM crawl_pages "
    "WHERE epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000"
)
