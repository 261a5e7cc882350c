"""Shrinking the page store to the fetches that still say something."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions import sqlrules as Q
from fightlake.functions.urls import url_key
from fightlake.operators.ordered import store_in_order, with_context
from fightlake.session import materialize


def fetches_to_keep(crawl_pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """(page_id) of the fetches that later jobs need, one row each.

    Of a URL key's successful fetches these are the first, the last and each
    whose body differs from the one before, so a return to an earlier body
    stays. Of several at one time only the greatest page_id counts. A URL key
    that was never fetched successfully keeps its latest fetch.
    """
    ok = F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))
    # Bodies are compared by length and digest, which is all that leaves the scan.
    body = F.struct(F.length("html").alias("length"), F.sha2("html", 256).alias("digest"))
    fetches = crawl_pages.select(url_key(F.col("url")).alias("url_key"), "fetched_at", "page_id", ok.alias("ok"), body.alias("body"))
    at_once = fetches.groupBy("url_key", "fetched_at").agg(
        F.max_by(F.struct("page_id", "ok", "body"), F.struct("ok", "page_id")).alias("fetch")
    )
    key, order = "url_key", ["fetched_at"]
    stored = store_in_order(at_once.select(key, *order, "fetch.*"), key, order, "fetches-in-order", ranges)
    compared = with_context(stored.filter("ok"), key, order, before=["body"], after=["page_id"])
    telling = F.col("before").isNull() | F.col("after").isNull() | (F.col("before.body") != F.col("body"))
    never = stored.groupBy(key).agg(F.bool_or("ok").alias("ok"), F.max_by("page_id", "fetched_at").alias("page_id"))
    return compared.filter(telling).select("page_id").unionByName(never.filter("not ok").select("page_id"))


def compact_page_store(crawl_pages: DataFrame, max_broadcast_ids: int = 1_000_000, ranges: int | None = None) -> DataFrame:
    """The page store without fetches that no crawl and no history needs, rows unchanged.

    Crawls, their rejects and the history of fight records are the same over
    the result, every URL key stays, and compacting again changes nothing. Up to
    `max_broadcast_ids` of the ids to drop go to every task, so that bodies cross no
    shuffle; more of them are joined by shuffling.
    """
    keep = materialize(fetches_to_keep(crawl_pages, ranges), "kept-fetches")
    drop = materialize(crawl_pages.select("page_id").join(keep, "page_id", "left_anti"), "dropped-fetches")
    if drop.count() <= max_broadcast_ids:
        drop = F.broadcast(drop)
    return crawl_pages.join(drop, "page_id", "left_anti").select(*crawl_pages.columns)


# -- reference SQL (DuckDB, over a view named crawl_pages) ---------------------

COMPACT_PAGE_STORE_SQL = f"""
WITH fetches AS (
    SELECT *, {Q.url_key('url')} AS url_key, http_status = 200 AND html IS NOT NULL AS ok FROM crawl_pages
), good AS (
    SELECT * FROM fetches WHERE ok
    QUALIFY row_number() OVER (PARTITION BY url_key, fetched_at ORDER BY page_id DESC) = 1
), telling AS (
    SELECT page_id FROM good
    WINDOW w AS (PARTITION BY url_key ORDER BY fetched_at)
    QUALIFY lag(html) OVER w IS DISTINCT FROM html OR lead(page_id) OVER w IS NULL
), failed AS (
    SELECT page_id FROM fetches WHERE url_key NOT IN (SELECT url_key FROM good)
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT * FROM crawl_pages WHERE page_id IN (SELECT page_id FROM telling UNION ALL SELECT page_id FROM failed)
"""
