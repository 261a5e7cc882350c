"""The page store as crawl jobs see it.

A fetch counts when it succeeded (`http_status = 200` and a body). The
stored page of a URL key is its latest successful fetch: greatest
`fetched_at`, ties broken by greatest `page_id`. Repeated fetches, double
ingests, error responses and late arrivals never add rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.functions import sqlrules as Q
from fightlake.functions.urls import url_key
from fightlake.session import materialize

# Listing pages of the site, one per page number.
LISTING_URL_TEMPLATE = "http://fightstats.example/statistics/events/completed?page=%d"
LISTING_PATH = "/statistics/events/completed"


def successful_fetches(crawl_pages: DataFrame) -> DataFrame:
    """Successful fetches with their URL key."""
    return crawl_pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).withColumn(
        "url_key", url_key(F.col("url"))
    )


def fetch_order() -> Column:
    """Which fetch of a URL key wins: latest fetched_at, then greatest page_id."""
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def latest_per_key(df: DataFrame, keep: list[str], key: str = "url_key") -> DataFrame:
    """One row per key, the winner by `fetch_order`.

    An aggregate, not a window: map-side partial aggregation collapses the
    copies of a hot key before the shuffle, so a URL fetched a huge number
    of times never lands whole on one task.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), fetch_order()).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in keep])


# Page numbers that one row expands to.
SEED_BLOCK = 100_000


def superseded_fetches(crawl_pages: DataFrame) -> DataFrame:
    """(page_id) of successful fetches that a later one of the same URL key replaces."""
    fetches = materialize(successful_fetches(crawl_pages).select("url_key", "fetched_at", "page_id"), "fetches")
    repeated = (
        fetches.groupBy("url_key")
        .agg(F.count(F.lit(1)).alias("fetches"), F.max_by(F.col("page_id"), fetch_order()).alias("stored"))
        .filter("fetches > 1")
    )
    return fetches.join(repeated, "url_key").filter("page_id <> stored").select("page_id")


def read_pages(crawl_pages: DataFrame, max_broadcast_ids: int = 1_000_000) -> DataFrame:
    """Stored pages: per URL key, the latest successful fetch, html included.

    Which fetches are out of date is decided on the small columns alone. Up to
    `max_broadcast_ids` of their ids go to every task, and page bodies are then
    read where they lie and cross no shuffle. More of them are joined by
    shuffling, which moves each body once.
    """
    ok = successful_fetches(crawl_pages).select("url_key", "url", "page_id", "fetched_at", "html")
    old = materialize(superseded_fetches(crawl_pages), "superseded-fetches")
    if old.count() <= max_broadcast_ids:
        old = F.broadcast(old)
    return ok.join(old, "page_id", "left_anti").select("url_key", "url", "page_id", "fetched_at", "html")


def seed_urls(spark: SparkSession, n_pages: int, template: str = LISTING_URL_TEMPLATE) -> DataFrame:
    """Listing URLs for page numbers 1 to n_pages inclusive."""
    return (
        spark.range(1, n_pages + 1)
        .select(F.col("id").cast("int").alias("page"))
        .select("page", F.format_string(template, F.col("page")).alias("url"))
        .withColumn("url_key", url_key(F.col("url")))
    )


def listing_page_number(url: Column) -> Column:
    """Page number of a listing URL, NULL for other URLs."""
    from fightlake.functions.urls import url_path

    n = F.regexp_extract(url, r"[?&]page=([0-9]+)(?:[&#]|$)", 1).try_cast("int")
    return F.when(url_path(url) == LISTING_PATH, n)


def seeds_from_store(pages: DataFrame, template: str = LISTING_URL_TEMPLATE) -> DataFrame:
    """Seeds for every listing page number up to the greatest one stored.

    Lazy: the bound is an aggregate, so no value travels through the Spark
    driver. It is expanded to blocks of pages first, which are dealt to tasks,
    so that one stray URL with a huge page number doesn't fill a task.
    """
    top = pages.select(listing_page_number(F.col("url")).alias("n")).agg(F.max("n").alias("n"))
    return (
        top.filter(F.col("n") >= 1)
        .select("n", F.explode(F.sequence(F.lit(0), F.expr(f"cast((n - 1) div {SEED_BLOCK} as int)"))).alias("block"))
        .repartition("block")
        .withColumn("first", F.col("block") * SEED_BLOCK + 1)
        .select(F.explode(F.expr(f"sequence(first, first + least(n - first, {SEED_BLOCK - 1}))")).alias("page"))
        .select("page", F.format_string(template, F.col("page")).alias("url"))
        .withColumn("url_key", url_key(F.col("url")))
    )


# -- reference SQL (DuckDB, over a view named crawl_pages) ---------------------

READ_PAGES_SQL = (
    "SELECT url_key, url, page_id, fetched_at, html FROM ("
    f"SELECT *, {Q.url_key('url')} AS url_key, row_number() OVER (PARTITION BY {Q.url_key('url')} "
    "ORDER BY fetched_at DESC, page_id DESC) AS rn FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL"
    ") WHERE rn = 1"
)
