"""The whole periodic job: crawl, merge into the archive, clean, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fightlake.plans.compare import upsert_fights
from fightlake.plans.crawl import Crawl
from fightlake.plans.wrangle import wrangle_event_links, wrangle_fights
from fightlake.session import materialize
from fightlake.sources.releases import inventory, publish, released_tables


def publish_release(crawl_pages: DataFrame, archive: DataFrame, root: str) -> DataFrame:
    """Publish the raw and the cleaned tables as the current release of `root`.

    Returns the inventory of the published files, read back. Publishing again
    from the same inputs gives the same one.
    """
    spark = crawl_pages.sparkSession
    crawl = Crawl.from_pages(crawl_pages)
    links = materialize(crawl.event_links.select("event_link"), "event-links")
    details = materialize(upsert_fights(archive, materialize(crawl.fights, "scraped-fights")), "merged-fights")
    publish(
        spark,
        root,
        {
            "event_links": links,
            "fight_details": details,
            "rejects": crawl.rejects,
            "wrangled_event_links": wrangle_event_links(links),
            "wrangled_fight_details": wrangle_fights(details),
        },
    )
    return inventory(released_tables(spark, root))
