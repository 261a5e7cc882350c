"""Scrape versus archive: new fights, changed values, and the merge.

The archive is the exported fight lines (29 text columns); the fresh scrape
is the 21-column output of the crawl. Both are keyed by the URL key of
fight_link. The scrape has one row per key; the archive may hold many lines
per key, so it is reduced to one row per key before a join where its lines
are not needed, and otherwise joined with the plain keys, where adaptive
execution can split a hot one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import nullify
from fightlake.functions.urls import resolve_url, strip_link, url_key
from fightlake.operators.clean import nullify_tokens, strip_strings
from fightlake.sources.tables import BREAKDOWN_COLUMNS, EXPORT_COLUMNS, SCRAPED_COLUMNS

# Base the exported event links are resolved against.
LISTING_BASE = "http://fightstats.example/statistics/events/completed"


def _archive_keyed(archive: DataFrame) -> DataFrame:
    return archive.filter(nullify(F.col("fight_link")).isNotNull()).withColumn("url_key", url_key(F.col("fight_link")))


def new_fights(scraped: DataFrame, archive: DataFrame) -> DataFrame:
    """Keys only the scrape has ('new') or only the archive has ('archive_only')."""
    s = scraped.filter(nullify(F.col("fight_link")).isNotNull()).select(
        url_key(F.col("fight_link")).alias("url_key"), F.col("fight_link").alias("s_link")
    )
    a = _archive_keyed(archive).groupBy("url_key").agg(
        F.min("fight_link").alias("a_link"), F.count(F.lit(1)).alias("lines")
    )
    j = s.join(a, "url_key", "full_outer").filter(F.col("s_link").isNull() | F.col("a_link").isNull())
    return j.select(
        "url_key",
        F.when(F.col("a_link").isNull(), "new").otherwise("archive_only").alias("side"),
        F.coalesce(F.col("s_link"), F.col("a_link")).alias("fight_link"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def scrape_vs_archive_diff(scraped: DataFrame, archive: DataFrame) -> DataFrame:
    """For keys in both, the columns where some archive line differs from the scrape."""
    compared = [c for c in SCRAPED_COLUMNS if c != "fight_link"]
    a = strip_strings(nullify_tokens(_archive_keyed(archive).select("url_key", *compared)))
    s = scraped.select(
        url_key(F.col("fight_link")).alias("url_key"),
        *[F.when(F.col(c) != "", F.col(c)).alias(f"s_{c}") for c in compared],
    )
    # All lines agree with a value if none is missing and the least and the
    # greatest equal it; so a summary per key is all that the join needs.
    lines = a.groupBy("url_key").agg(
        F.count(F.lit(1)).alias("archive_lines"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in compared for f in (F.min, F.max, F.count)],
    )

    def agrees(c: str) -> Column:
        filled = (F.col(f"count_{c}") == F.col("archive_lines")) & (F.col(f"min_{c}") == F.col(f"s_{c}")) & (F.col(f"max_{c}") == F.col(f"s_{c}"))
        return F.when(F.col(f"s_{c}").isNull(), F.col(f"count_{c}") == 0).otherwise(filled)

    per_key = lines.join(s, "url_key").select("url_key", "archive_lines", *[(~agrees(c)).alias(f"d_{c}") for c in compared])
    names = F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in compared])
    return per_key.select(
        "url_key", "archive_lines", F.array_sort(F.array_compact(names)).alias("columns_differing")
    )


def with_breakdown(scraped: DataFrame) -> DataFrame:
    """Scraped fights in the archive's columns; those that a scrape lacks are NULL."""
    return scraped.select(*SCRAPED_COLUMNS, *[F.lit(None).cast("string").alias(c) for c in BREAKDOWN_COLUMNS])


def upsert_fights(archive: DataFrame, scraped: DataFrame) -> DataFrame:
    """Archive lines of keys the scrape lacks, plus every scraped row once.

    The scrape holds one row per URL key. Scraped rows get the eight breakdown
    columns as NULL. Applying it again with the same scrape gives the same table.
    """
    keys = scraped.select(url_key(F.col("fight_link")).alias("url_key"))
    kept = (
        archive.withColumn("url_key", url_key(F.col("fight_link")))
        .join(keys, "url_key", "left_anti")
        .select(*EXPORT_COLUMNS)
    )
    return kept.unionByName(with_breakdown(scraped))


def event_link_coverage(exported: DataFrame, resolved_links: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Exported event links checked against the crawl's listing pages and store."""
    links = exported.select(nullify(F.col("event_link")).alias("event_link")).filter(F.col("event_link").isNotNull())
    keyed = links.select(url_key(resolve_url(strip_link(F.col("event_link")), F.lit(LISTING_BASE))).alias("url_key"))
    counts = keyed.groupBy("url_key").agg(F.count(F.lit(1)).alias("exported"))
    listed = resolved_links.select("url_key").distinct().withColumn("listed", F.lit(True))
    stored = stored_keys.select("url_key").distinct().withColumn("stored", F.lit(True))
    return (
        counts.join(listed, "url_key", "left")
        .join(stored, "url_key", "left")
        .select(
            "url_key",
            "exported",
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
            F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
        )
    )
