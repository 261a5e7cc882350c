"""The crawl over a small made-up site, and crawl laws over the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.plans.crawl import Crawl, page_facts
from fightlake.sources.tables import CRAWL_PAGES_SCHEMA

from . import pages as P

S = P.SITE
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def event_page(date, location, links):
    anchors = "\n".join(f'<a class="b-flag b-flag_style_green" href="{h}">v</a>' for h in links)
    loc = (
        f"""  <li class="b-list__box-list-item">
    <i>Location:</i>
    {location}
  </li>
"""
        if location
        else ""
    )
    return f"""<html><body>
<ul>
  <li class="b-list__box-list-item">
    <i>Date:</i>
    {date}
  </li>
{loc}</ul>
{anchors}
</body></html>"""


LISTING_2 = '<html><body><a class="b-link b-link_style_black" href="/event/5">Five</a></body></html>'


def fetch(page_id, url, html, minutes, status=200):
    at = T0 + dt.timedelta(minutes=minutes)
    return (page_id, url, at, at + dt.timedelta(seconds=3), status, "text/html", html)


@pytest.fixture(scope="module")
def crawl(spark):
    rows = [
        fetch(1, S + "/statistics/events/completed?page=1", P.LISTING, 1),
        fetch(2, S + "/statistics/events/completed?page=2", LISTING_2, 2),
        fetch(3, S + "/event/1", P.EVENT, 3),
        fetch(4, S + "/event/2", event_page("March 09, 2024", "Paris, France", ["/fight/1#top", "/fight/4", "/fight/9", "/fight/6"]), 4),
        fetch(5, S + "/event/5", event_page("March 16, 2024", None, ["/fight/5"]), 5),
        # An older, broken fetch of fight 1 loses to the later good one.
        fetch(6, S + "/fight/1", P.mutate("no_tbody"), 6),
        fetch(7, S + "/fight/1", P.FIGHT, 60),
        # A later error response never replaces a stored page.
        fetch(8, S + "/fight/1", None, 90, status=503),
        fetch(9, S + "/fight/4", P.mutate("no_referee_span"), 7),
        fetch(10, S + "/fight/5", P.FIGHT, 8),
        fetch(11, S + "/fight/6", P.mutate("no_tbody"), 9),
        fetch(12, S + "/fight/9", "not found", 10, status=404),
    ]
    df = spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
    return Crawl.from_pages(df, listing_template=P.LISTING_TEMPLATE), df


def test_event_links_keep_repeats_and_text_as_written(crawl):
    c, _ = crawl
    got = sorted((r.listing_url[-6:], r.pos, r.event_link) for r in c.event_links.collect())
    assert got == [
        ("page=1", 0, S + "/event/1"),
        ("page=1", 1, "/event/2"),
        ("page=1", 2, S + "/event/1"),
        ("page=2", 0, "/event/5"),
    ]


def test_fight_rows(crawl):
    c, _ = crawl
    rows = {r.fight_link: r.asDict() for r in c.fights.collect()}
    assert set(rows) == {S + "/fight/1", S + "/fight/4"}
    assert rows[S + "/fight/1"] == P.EXPECTED_ROW
    assert rows[S + "/fight/4"]["referee"] is None
    # fight/1 is linked from events 1 and 2; the smallest event URL gives its context.
    assert rows[S + "/fight/1"]["date"] == "March 02, 2024"
    assert rows[S + "/fight/4"]["date"] == "March 09, 2024"


def test_rejects(crawl):
    c, _ = crawl
    got = sorted((r.url.replace(S, ""), r.stage, r.field) for r in c.rejects.collect())
    assert got == [
        ("/event/5", "event", "location"),
        ("/fight/6", "fight", "kd"),
        ("/fight/6", "fight", "sig_str"),
        ("/fight/6", "fight", "total_str"),
    ]


def test_coverage_counts(crawl):
    c, _ = crawl
    row = c.coverage().collect()[0].asDict()
    assert row == {
        "listing_pages": 2,
        "event_links": 4,
        "events_followed": 3,
        "events_without_page": 0,
        "events_rejected": 1,
        "fight_urls_followed": 4,
        "fights_without_page": 1,
        "fights_rejected": 1,
        "fight_rows": 2,
    }


def test_frontier_names_the_unfetched_fight(crawl):
    c, raw = crawl
    got = [r.asDict() for r in c.frontier(raw).collect()]
    assert got == [{"url_key": S + "/fight/9", "stage": "fight", "url": S + "/fight/9", "last_status": 404, "fetches": 1}]


def test_event_fight_counts(crawl):
    c, _ = crawl
    got = {r.event_url.replace(S, ""): (r.links, r.fight_keys, r.kept) for r in c.event_fight_counts().collect()}
    assert got == {"/event/1": (1, 1, 1), "/event/2": (4, 4, 1)}


def formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_page_is_parsed_once_and_html_never_shuffled(spark, crawl):
    _, raw = crawl
    plan = formatted_plan(page_facts(raw))
    sections = plan.split("\n\n")
    parse_nodes = [s for s in sections if s.startswith("(") and "MapInArrow" in s.splitlines()[0]]
    exchanges = [s for s in sections if s.startswith("(") and "Exchange" in s.splitlines()[0]]
    assert len(parse_nodes) == 1
    assert exchanges and all("html" not in s for s in exchanges)


def test_crawl_laws_on_stored_tables(spark, sf_small):
    cov = jobs.crawl_coverage(spark, sf_small).collect()[0]
    assert cov.fight_urls_followed == cov.fights_without_page + cov.fights_rejected + cov.fight_rows
    assert cov.events_followed >= cov.events_without_page + cov.events_rejected
    fights = jobs.scrape_fights(spark, sf_small).select("fight_link")
    rejects = jobs.scrape_rejects(spark, sf_small).select(F.col("url").alias("fight_link"))
    assert fights.join(rejects, "fight_link").count() == 0
    assert fights.count() == fights.distinct().count() == cov.fight_rows


def test_fight_records_and_page_rejects_partition_fight_pages(spark, sf_small):
    records = jobs.fight_records(spark, sf_small).select(F.col("fight_link").alias("url"))
    rejected = jobs.fight_page_rejects(spark, sf_small).select("url").distinct()
    fight_pages = (
        jobs.read_pages(spark, sf_small).filter(F.col("url").contains("/fight-details/")).select("url")
    )
    assert records.join(rejected, "url").count() == 0
    assert records.unionByName(rejected).distinct().count() == fight_pages.count()


def test_navigation_links_match_the_menu_markup(spark, sf_small):
    import re

    from fightlake.sources.tables import crawl_pages

    pages = jobs.read_pages(spark, sf_small).collect()
    want = sum(len(re.findall(r'<li><a href="', re.search(r"<nav><ul>(.*?)</ul></nav>", p.html, re.S).group(1)))
               for p in pages if re.search(r"<nav><ul>(.*?)</ul></nav>", p.html, re.S))
    got = jobs.page_links(spark, sf_small)
    assert got.count() == want
    assert crawl_pages(spark, sf_small).count() >= len(pages)


def test_frontier_keeps_the_earliest_stage(spark):
    listing = '<html><body><a class="b-link b-link_style_black" href="/event/7">e</a></body></html>'
    event = event_page("March 02, 2024", "Lyon", ["/event/7", "/fight/8"])
    rows = [
        fetch(1, S + "/statistics/events/completed?page=1", listing, 1),
        fetch(2, S + "/statistics/events/completed?page=3", '<html><body></body></html>', 2),
        fetch(3, S + "/event/7", None, 3, status=503),
        fetch(4, S + "/event/7", None, 4, status=404),
        fetch(5, S + "/event/6", event, 5),
    ]
    raw = spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
    c = Crawl.from_pages(raw, listing_template=P.LISTING_TEMPLATE)
    got = sorted((r.url_key.replace(S, ""), r.stage, r.last_status, r.fetches) for r in c.frontier(raw).collect())
    # Page 2 is a seed with no stored page; /event/7 is linked but only failed.
    assert got == [
        ("/event/7", "event", 404, 2),
        ("/statistics/events/completed?page=2", "listing", None, 0),
    ]
