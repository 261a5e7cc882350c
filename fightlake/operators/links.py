"""Link operators: visit each URL once, and follow links to stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions.urls import resolve_url, strip_link, url_key


def resolve_links(links: DataFrame, base: str = "url", href: str = "href", out: str = "resolved") -> DataFrame:
    """Resolve each link against its page URL and add its URL key."""
    resolved = resolve_url(strip_link(F.col(href)), F.col(base))
    return links.withColumn(out, resolved).withColumn("url_key", url_key(F.col(out)))


def dedupe_links(links: DataFrame, order: list[str], keep: list[str], visited: DataFrame | None = None) -> DataFrame:
    """One row per url_key: the occurrence smallest by `order`, with `keep` columns.

    Keys in `visited` (a frame with a url_key column) are dropped, as a
    crawl skips URLs it has already seen. An aggregate with map-side
    combine, so a URL linked from a huge number of pages is reduced early.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order])).alias("first")
    out = links.groupBy("url_key").agg(first).select("url_key", *[F.col(f"first.{c}").alias(c) for c in keep])
    if visited is not None:
        out = out.join(visited.select("url_key").distinct(), "url_key", "left_anti")
    return out


def follow_links(links: DataFrame, pages: DataFrame, carry: list[str], page_columns: list[str]) -> DataFrame:
    """Join links to their stored pages by url_key, carrying link context.

    Links without a stored page drop out; `unfollowed` lists them.
    """
    return links.select("url_key", *carry).join(pages.select("url_key", *page_columns), "url_key")


def unfollowed(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links whose url_key has no stored page."""
    return links.join(pages.select("url_key"), "url_key", "left_anti")
