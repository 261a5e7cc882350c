"""Runnable jobs: each takes a session and a folder of parquet tables
(`crawl_pages`, `fighter_pages`, `fight_stats_raw`, `event_link_rows`) and
returns a DataFrame. Jobs whose results are files for others publish them as a
release (see `sources.releases`) and return the stored rows. They are the library's entry points for scheduled runs and
reports; the functions they call take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.operators import clean as C
from fightlake.operators import extract as X
from fightlake.plans import archive as A
from fightlake.plans import compaction as D
from fightlake.plans import compare as P
from fightlake.plans import fights as G
from fightlake.plans import health as H
from fightlake.plans import history as V
from fightlake.plans import identity as I
from fightlake.plans import judges as J
from fightlake.plans import master as B
from fightlake.plans import matchups as M
from fightlake.plans import profiles as K
from fightlake.plans import release as R
from fightlake.plans import wrangle as W
from fightlake.plans.archive_store import current_archive, merge_scrape
from fightlake.plans.crawl import Crawl, page_facts
from fightlake.session import materialize, scratch_path
from fightlake.sources import csv as io
from fightlake.sources import pages as pages_source
from fightlake.sources import tables as T
from fightlake.sources.releases import output_folder, publish
from fightlake.streaming.snapshots import latest_snapshot, snapshot_number, write_snapshot

# Default selector of the link-extraction job: the fight links of event pages.
DEFAULT_LINK_SELECTOR = "a.b-flag.b-flag_style_green"


def _crawl(spark: SparkSession, data_dir: str) -> Crawl:
    return Crawl.from_pages(T.crawl_pages(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(page_facts(T.crawl_pages(spark, data_dir)), "page-facts")


def _wrangled(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wrangle_fights(T.fight_stats_raw(spark, data_dir))


# -- page store ---------------------------------------------------------------


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages: the latest successful fetch per URL key."""
    return pages_source.read_pages(T.crawl_pages(spark, data_dir)).select(
        "url_key", "url", "page_id", "fetched_at", "html"
    )


def extract_links(spark: SparkSession, data_dir: str, selector: str = DEFAULT_LINK_SELECTOR) -> DataFrame:
    """href of every element matching `selector` in every stored page.

    Every successful fetch is parsed where it is read, and only the small
    link lists are reduced to the stored page of each URL key, so page
    bodies never cross a shuffle.
    """
    ok = pages_source.successful_fetches(T.crawl_pages(spark, data_dir))
    parsed = X.parse_pages(ok.select("url_key", "fetched_at", "page_id", "html"), [("hrefs", None, selector, "@href")])
    stored = pages_source.latest_per_key(parsed, ["hrefs"])
    return stored.select("url_key", F.posexplode("hrefs").alias("pos", "href")).withColumn("pos", F.col("pos").cast("int"))


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_fields(_facts(spark, data_dir))


def fighters(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fighters(_facts(spark, data_dir))


def fight_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fight_result(_facts(spark, data_dir))


def fight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fight_stats(_facts(spark, data_dir))


def fight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fight_records(_facts(spark, data_dir))


def fight_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fight_page_rejects(_facts(spark, data_dir))


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.refetch_changes(T.crawl_pages(spark, data_dir))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.fetch_status_summary(T.crawl_pages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_arrivals(T.crawl_pages(spark, data_dir))


def compact_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page store anew without fetches that nothing needs any more."""
    root = output_folder(spark, "page-store")
    number = snapshot_number(latest_snapshot(spark, root)) + 1
    path = write_snapshot(D.compact_page_store(T.crawl_pages(spark, data_dir)), root, number)
    return spark.read.schema(T.CRAWL_PAGES_SCHEMA).parquet(path)


# -- crawl --------------------------------------------------------------------


def scrape_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event links of the listing pages and publish them."""
    links = materialize(_crawl(spark, data_dir).event_links, "event-links")
    publish(spark, output_folder(spark, "event-links"), {"event_links": links.select("event_link")})
    return links


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).resolved_links.select("listing_url", "pos", "event_link", "url", "url_key")


def event_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).event_header.select("event_url", "date", "location")


def fight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).fight_links


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).deduped_links


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).follow_links()


def _scrape(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Crawl the store and publish links, fights and rejects together."""
    crawl = _crawl(spark, data_dir)
    tables = {
        "event_links": crawl.event_links.select("event_link"),
        "fight_details": materialize(crawl.fights, "scraped-fights"),
        "rejects": materialize(crawl.rejects, "rejects"),
    }
    publish(spark, output_folder(spark, "scrape"), tables)
    return tables


def scrape_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scrape(spark, data_dir)["fight_details"]


def scrape_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scrape(spark, data_dir)["rejects"]


def scrape_fighter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the kept fights to their fighters' pages and publish one profile per fighter.

    Followed pages without a name are published beside them as rejects.
    """
    followed = materialize(K.followed_fighters(_crawl(spark, data_dir), T.fighter_pages(spark, data_dir)), "fighter-pages")
    profiles = materialize(K.profiles(followed), "fighter-profiles")
    tables = {"fighter_profiles": profiles, "rejects": K.profile_rejects(followed)}
    publish(spark, output_folder(spark, "fighter-profiles"), tables)
    return profiles


def fight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.fight_history(T.crawl_pages(spark, data_dir))


def fight_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = _crawl(spark, data_dir)
    followed = K.followed_fighters(crawl, T.fighter_pages(spark, data_dir))
    return M.fight_matchups(crawl, materialize(K.profiles(followed), "fighter-profiles"))


def physical_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.physical_advantage(fight_matchups(spark, data_dir))


def recrawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).frontier(T.crawl_pages(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).coverage()


def event_fight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir).event_fight_counts()


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the stored site, clean the scraped rows, and publish both.

    Features whose input columns a scrape cannot produce are skipped.
    """
    cleaned = materialize(W.wrangle_fights(_scrape(spark, data_dir)["fight_details"], missing="skip"), "wrangled-fights")
    publish(spark, output_folder(spark, "wrangled"), {"wrangled_fight_details": cleaned})
    return cleaned


def fight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.fight_duration(_crawl(spark, data_dir).fights)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.win_streaks(_crawl(spark, data_dir).fights)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.event_gaps(_crawl(spark, data_dir).event_header)


# -- scrape versus archive ----------------------------------------------------


def event_streaks_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.event_streaks_by_location(_crawl(spark, data_dir).event_header)


def new_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.new_fights(_crawl(spark, data_dir).fights, T.fight_stats_raw(spark, data_dir))


def scrape_vs_archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.scrape_vs_archive_diff(_crawl(spark, data_dir).fights, T.fight_stats_raw(spark, data_dir))


def upsert_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh scrape into the stored archive, which the exported lines seed."""
    root = output_folder(spark, "archive")
    merge_scrape(spark, root, _crawl(spark, data_dir).fights, initial=T.fight_stats_raw(spark, data_dir))
    return current_archive(spark, root)


def fight_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per fight, scraped values first and archived ones in their gaps."""
    return B.fight_master(_crawl(spark, data_dir).fights, T.fight_stats_raw(spark, data_dir))


def identify_fighters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's fighter behind each name of the combined fights."""
    crawl = _crawl(spark, data_dir)
    master = B.fight_master(crawl.fights, T.fight_stats_raw(spark, data_dir))
    return I.identify_fighters(master, crawl, T.fighter_pages(spark, data_dir))


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl, merge, clean, publish all five tables as one release, and list what it holds."""
    return R.publish_release(
        T.crawl_pages(spark, data_dir), T.fight_stats_raw(spark, data_dir), output_folder(spark, "release")
    )


def event_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = _crawl(spark, data_dir)
    return P.event_link_coverage(T.event_link_rows(spark, data_dir), crawl.resolved_links, crawl.facts)


# -- exported lines -----------------------------------------------------------


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.nullify_tokens(T.fight_stats_raw(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.strip_strings(T.fight_stats_raw(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.infer_types(C.nullify_tokens(T.fight_stats_raw(spark, data_dir))).select(
        "column_name", "inferred_type", "non_null", "numeric"
    )


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exported lines with their inferred types and summarize the numbers."""
    lines = C.nullify_tokens(C.strip_strings(T.fight_stats_raw(spark, data_dir)))
    inferred = materialize(C.infer_types(lines), "inferred-types")
    # One row for each column of the export.
    types = C.widen_types(lines, {r.column_name: r.inferred_type for r in inferred.collect()})
    return C.numeric_summary(materialize(C.apply_inferred_types(lines, types), "typed-lines"), inferred)


def apply_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.apply_types(C.nullify_tokens(T.fight_stats_raw(spark, data_dir)))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    fights = C.profile(T.fight_stats_raw(spark, data_dir), "fight_stats_raw")
    links = C.profile(T.event_link_rows(spark, data_dir), "event_link_rows")
    return fights.unionByName(links)


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.parse_event_dates(T.fight_stats_raw(spark, data_dir))


def control_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.control_seconds(T.fight_stats_raw(spark, data_dir))


def strike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.strike_pairs(T.fight_stats_raw(spark, data_dir))


def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.export_quality(T.fight_stats_raw(spark, data_dir))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.approx_profile(T.fight_stats_raw(spark, data_dir))


def fighter_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.fighter_name_variants(T.fight_stats_raw(spark, data_dir))


def csv_raw_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported lines as a CSV folder and read them back as text."""
    path = scratch_path(spark, "fight-lines-csv")
    io.write_csv(T.fight_stats_raw(spark, data_dir), path)
    return io.read_csv_text(spark, path, T.EXPORT_COLUMNS)


def csv_wrangled_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned fights as CSV (dates yyyy-MM-dd) and read them back typed."""
    cleaned = _wrangled(spark, data_dir)
    path = scratch_path(spark, "wrangled-csv")
    io.write_csv(cleaned, path, date_format="yyyy-MM-dd")
    return W.read_wrangled_csv(spark, path, cleaned.columns)


def wrangle_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exported fight lines and publish them with a profile of the input."""
    cleaned = materialize(_wrangled(spark, data_dir), "wrangled-fights")
    tables = {"profile": profile_raw(spark, data_dir), "wrangled_fight_details": cleaned}
    publish(spark, output_folder(spark, "wrangled"), tables)
    return cleaned


def wrangle_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    links = materialize(W.wrangle_event_links(T.event_link_rows(spark, data_dir)), "wrangled-event-links")
    publish(spark, output_folder(spark, "wrangled-links"), {"wrangled_event_links": links})
    return links


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.fight_stats_raw(spark, data_dir)
    return A.duplicate_report(raw, W.wrangle_fights(raw))


def fight_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fight_link_conflicts(_wrangled(spark, data_dir))


def fighter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fighter_records(_wrangled(spark, data_dir))


def referee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.referee_workload(_wrangled(spark, data_dir))


def method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.method_breakdown(_wrangled(spark, data_dir))


def location_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.location_fights(_wrangled(spark, data_dir))


def strike_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.strike_accuracy(_wrangled(spark, data_dir))


def judge_dissent(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.judge_dissent(_wrangled(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.head_to_head(_wrangled(spark, data_dir))


def approx_distinct_fighters(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_fighters(_wrangled(spark, data_dir))


def approx_strike_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_strike_quantiles(_wrangled(spark, data_dir))


def fighter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.fighter_components(_wrangled(spark, data_dir))


def yearly_fighter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings replayed by calendar year over the archive merged with the scrape."""
    from fightlake.plans.ratings import fighter_ratings as ratings

    merged = P.upsert_fights(T.fight_stats_raw(spark, data_dir), _crawl(spark, data_dir).fights)
    return ratings(W.wrangle_fights(merged))


def referee_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.referee_method_mix(_wrangled(spark, data_dir))


def finish_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.finish_rounds(_wrangled(spark, data_dir))


# Selector of the site's navigation menu links.
NAVIGATION_SELECTOR = "nav > ul > li > a"


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each stored page's navigation menu, in document order."""
    return extract_links(spark, data_dir, NAVIGATION_SELECTOR)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "F"}]
