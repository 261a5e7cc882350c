"""The crawl of the stored site as Spark joins.

Listing pages link to event pages, event pages to fight pages. Following a
link is a join on the URL key against the stored pages; visiting each URL
once is an aggregate on the URL key. Every page body is parsed once, before
any shuffle, into a compact table of page facts (link lists and text-node
lists) that is written under the checkpoint folder; all later stages read
that table.

    seeds -> listing pages -> event links -> resolve -> event pages
          -> event header + fight links -> dedupe -> fight pages -> fights
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import strip_unicode
from fightlake.functions.urls import resolve_url, strip_link, url_key
from fightlake.operators import extract as X
from fightlake.operators import links as L
from fightlake.session import materialize
from fightlake.sources.pages import LISTING_URL_TEMPLATE, fetch_order, seeds_from_store, successful_fetches
from fightlake.sources.tables import SCRAPED_COLUMNS


def page_facts(crawl_pages: DataFrame, specs=X.PAGE_SPECS) -> DataFrame:
    """Parsed stored pages: one row per URL key, the latest successful fetch.

    Every successful fetch is parsed where it is read (a narrow stage), and
    only then are fetches of one key reduced to the winner, so html never
    crosses the network. The reduction is an aggregate with map-side
    combine, safe for a URL fetched a huge number of times.
    """
    ok = successful_fetches(crawl_pages).select("url_key", "url", "page_id", "fetched_at", "html")
    parsed = X.parse_pages(ok, specs)
    keep = ["url", "page_id", "fetched_at"] + [s[0] for s in specs]
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), fetch_order()).alias("best")
    return parsed.groupBy("url_key").agg(best).select("url_key", *[F.col(f"best.{c}").alias(c) for c in keep])


class Crawl:
    """All stages of one crawl over a page store, built lazily.

    `facts` is the materialized page-facts table; every stage is a plain
    DataFrame over it.
    """

    def __init__(self, facts: DataFrame, listing_template: str = LISTING_URL_TEMPLATE):
        self.facts = facts
        self.listing_template = listing_template

    @classmethod
    def from_pages(cls, crawl_pages: DataFrame, listing_template: str = LISTING_URL_TEMPLATE) -> "Crawl":
        return cls(materialize(page_facts(crawl_pages), "page-facts"), listing_template)

    # -- stage 1: listing pages -------------------------------------------------

    @cached_property
    def seeds(self) -> DataFrame:
        """Listing URLs for page numbers 1 up to the greatest stored one."""
        return seeds_from_store(self.facts, self.listing_template)

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.facts.join(self.seeds.select("url_key"), "url_key", "left_semi")

    @cached_property
    def event_links(self) -> DataFrame:
        """Every event anchor of the seeded listing pages, as written."""
        return self.listing_pages.select(
            F.col("url").alias("listing_url"),
            F.posexplode("event_hrefs").alias("pos", "event_link"),
        ).withColumn("pos", F.col("pos").cast("int"))

    @cached_property
    def resolved_links(self) -> DataFrame:
        """Event links resolved against their listing page, with URL keys."""
        return L.resolve_links(self.event_links, base="listing_url", href="event_link", out="url")

    # -- stage 2: event pages ---------------------------------------------------

    @cached_property
    def event_keys(self) -> DataFrame:
        """Distinct URL keys of resolved event links."""
        return self.resolved_links.select("url_key").distinct()

    @cached_property
    def event_pages(self) -> DataFrame:
        return self.facts.join(self.event_keys, "url_key", "left_semi")

    @cached_property
    def event_header(self) -> DataFrame:
        """Date and location (second text nodes) of every event page reached."""
        return self.event_pages.select(
            "url_key",
            F.col("url").alias("event_url"),
            X.item("date_nodes", 2).alias("date"),
            X.item("location_nodes", 2).alias("location"),
            "fight_hrefs",
        )

    @cached_property
    def fight_links(self) -> DataFrame:
        """Green-flag links of event pages with a date and location."""
        return (
            self.event_header.filter(F.col("date").isNotNull() & F.col("location").isNotNull())
            .select("event_url", F.posexplode("fight_hrefs").alias("pos", "href"), "date", "location")
            .select("event_url", F.col("pos").cast("int").alias("pos"), "href", "date", "location")
        )

    # -- stage 3: fight pages ---------------------------------------------------

    @cached_property
    def deduped_links(self) -> DataFrame:
        """One fight link per URL key: the smallest (event_url, pos)."""
        links = L.resolve_links(self.fight_links, base="event_url", href="href", out="url")
        return L.dedupe_links(links, ["event_url", "pos"], ["event_url", "pos", "url", "date", "location"])

    @cached_property
    def followed(self) -> DataFrame:
        """Deduplicated fight links joined to their stored pages, stored for the fights and the rejects."""
        pages = self.facts.withColumnRenamed("url", "page_url")
        columns = ["page_id", "page_url", "fighter_hrefs", *X.FIELD_NAMES]
        return materialize(L.follow_links(self.deduped_links, pages, ["event_url", "date", "location"], columns), "followed-pages")

    def follow_links(self) -> DataFrame:
        return self.followed.select("url_key", "event_url", "date", "location", "page_id", "page_url")

    @cached_property
    def kept_pages(self) -> DataFrame:
        """Followed fight pages that have every required field."""
        return self.followed.filter(X.has_fields(X.REQUIRED_FIELDS))

    @cached_property
    def fights_with_fighters(self) -> DataFrame:
        """The rows of `fights` with the page's fighter links, as written."""
        rows = self.kept_pages.select(
            F.col("page_url").alias("fight_link"), "date", "location", *X.record_columns(), "fighter_hrefs"
        )
        return rows.select(*[strip_unicode(F.col(c)).alias(c) for c in SCRAPED_COLUMNS], "fighter_hrefs")

    @cached_property
    def fights(self) -> DataFrame:
        """One stripped 21-field text row per valid followed fight page."""
        return self.fights_with_fighters.select(*SCRAPED_COLUMNS)

    @cached_property
    def rejects(self) -> DataFrame:
        """(url, stage, field) for each followed page lacking a required field."""
        events = self.event_header.select(
            F.col("event_url").alias("url"),
            F.lit("event").alias("stage"),
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("date").isNull(), F.lit("date")),
                        F.when(F.col("location").isNull(), F.lit("location")),
                    )
                )
            ).alias("field"),
        )
        fights = self.followed.select(
            F.col("page_url").alias("url"),
            F.lit("fight").alias("stage"),
            F.explode(X.missing_fields()).alias("field"),
        )
        return events.unionByName(fights)

    # -- reports ----------------------------------------------------------------

    def frontier(self, crawl_pages: DataFrame) -> DataFrame:
        """Linked URL keys with no stored page, at their earliest stage."""
        stored = self.facts.select("url_key")
        listing = self.seeds.select("url_key", F.lit(0).alias("rank"), "url")
        event = self.resolved_links.groupBy("url_key").agg(
            F.min_by(F.col("url"), F.struct("listing_url", "pos")).alias("url")
        ).select("url_key", F.lit(1).alias("rank"), "url")
        fight = self.deduped_links.select("url_key", F.lit(2).alias("rank"), "url")
        linked = listing.unionByName(event).unionByName(fight).join(stored, "url_key", "left_anti")
        earliest = linked.groupBy("url_key").agg(F.min_by(F.struct("rank", "url"), F.col("rank")).alias("e"))
        stages = F.array(F.lit("listing"), F.lit("event"), F.lit("fight"))
        frontier = earliest.select("url_key", F.get(stages, F.col("e.rank")).alias("stage"), F.col("e.url").alias("url"))
        # One row per URL before the join, however often a URL was fetched.
        history = (
            crawl_pages.select(url_key(F.col("url")).alias("url_key"), "http_status", "fetched_at", "page_id")
            .groupBy("url_key")
            .agg(
                F.max_by(F.col("http_status"), fetch_order()).alias("last_status"),
                F.count(F.lit(1)).alias("fetches"),
            )
        )
        return frontier.join(history, "url_key", "left").select(
            "url_key",
            "stage",
            "url",
            F.col("last_status").cast("int").alias("last_status"),
            F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        )

    def coverage(self) -> DataFrame:
        """One row of counts from listing pages to kept fight rows.

        Each stage joins its links with the stored pages once and is counted
        in one aggregate.
        """
        no_header = X.item("date_nodes", 2).isNull() | X.item("location_nodes", 2).isNull()
        events = self.facts.select("url_key", no_header.alias("rejected"))
        fights = self.facts.select("url_key", (~X.has_fields(X.REQUIRED_FIELDS)).alias("rejected"))
        listing = self.listing_pages.agg(
            F.count(F.lit(1)).alias("listing_pages"), F.sum(F.greatest(F.size("event_hrefs"), F.lit(0))).alias("event_links")
        )
        event = self.event_keys.join(events, "url_key", "left").agg(
            F.count(F.lit(1)).alias("events_followed"),
            F.count_if(F.col("rejected").isNull()).alias("events_without_page"),
            F.count_if("rejected").alias("events_rejected"),
        )
        fight = self.deduped_links.select("url_key").join(fights, "url_key", "left").agg(
            F.count(F.lit(1)).alias("fight_urls_followed"),
            F.count_if(F.col("rejected").isNull()).alias("fights_without_page"),
            F.count_if("rejected").alias("fights_rejected"),
            F.count_if(~F.col("rejected")).alias("fight_rows"),
        )
        counts = listing.unionByName(event, allowMissingColumns=True).unionByName(fight, allowMissingColumns=True)
        return counts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts.columns])

    def event_fight_counts(self) -> DataFrame:
        """Per event page with a date and location: links, distinct keys, kept fights."""
        events = self.event_header.filter(F.col("date").isNotNull() & F.col("location").isNotNull()).select(
            "event_url", strip_unicode(F.col("date")).alias("date"), strip_unicode(F.col("location")).alias("location")
        )
        url = resolve_url(strip_link(F.col("href")), F.col("event_url"))
        links = (
            self.fight_links.select("event_url", url_key(url).alias("url_key"))
            .groupBy("event_url")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("url_key").alias("fight_keys"))
        )
        kept_keys = self.fights.select(url_key(F.col("fight_link")).alias("url_key")).distinct()
        kept = (
            self.deduped_links.join(kept_keys, "url_key", "left_semi")
            .groupBy("event_url")
            .agg(F.count(F.lit(1)).alias("kept"))
        )
        return (
            events.join(links, "event_url", "left")
            .join(kept, "event_url", "left")
            .select(
                "event_url",
                "date",
                "location",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("links", "fight_keys", "kept")],
            )
        )


def run_scrape_job(crawl_pages: DataFrame, out_dir: str, listing_template: str = LISTING_URL_TEMPLATE) -> Crawl:
    """Crawl the store and write its outputs as CSV folders under `out_dir`.

    `event_links` (one column, event_link, repeats kept), `fight_details`
    (the 21 fields in file order) and `rejects` (url, stage, field). An
    empty crawl still writes all three with full headers.
    """
    from fightlake.sources.csv import write_csv

    crawl = Crawl.from_pages(crawl_pages, listing_template)
    base = out_dir.rstrip("/")
    write_csv(crawl.event_links.select("event_link"), f"{base}/event_links")
    write_csv(crawl.fights.select(*SCRAPED_COLUMNS), f"{base}/fight_details")
    write_csv(crawl.rejects, f"{base}/rejects")
    return crawl
