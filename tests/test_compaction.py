"""What a compacted page store must keep."""

import datetime as dt
from collections import Counter

from fightlake.plans.compaction import compact_page_store
from fightlake.plans.crawl import Crawl
from fightlake.plans.history import fight_history
from fightlake.session import materialize
from fightlake.sources.tables import CRAWL_PAGES_SCHEMA, crawl_pages

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return Counter(map(repr, df.collect()))


def test_jobs_read_the_same_from_a_compacted_store(spark, odd_dir):
    whole = crawl_pages(spark, odd_dir)
    small = materialize(compact_page_store(whole), "compacted")
    assert small.schema == whole.schema and 0 < small.count() < whole.count()
    assert rows(compact_page_store(small, max_broadcast_ids=0)) == rows(small)
    assert rows(fight_history(small)) == rows(fight_history(whole))
    before, after = Crawl.from_pages(whole), Crawl.from_pages(small)
    assert rows(after.fights) == rows(before.fights) and rows(after.rejects) == rows(before.rejects)


def test_a_url_with_most_fetches_is_split(spark):
    def fetch(i, minute, html, url="a", status=200):
        at = T0 + dt.timedelta(minutes=minute)
        return (i, url, at, at, status, None, html)

    # The body changes after every 50 fetches, to one of two.
    hot = [fetch(i, i, f"body {i // 50 % 2}") for i in range(400)]
    failures = [fetch(1000 + i, 10 * i, None, status=503) for i in range(3)]
    others = [
        fetch(2000, 5, "x", "b"),
        # At one time, the greater id counts unless it failed.
        fetch(2001, 6, "y", "b"),
        fetch(2002, 6, "x", "b"),
        fetch(2003, 6, None, "b", 503),
        fetch(2004, 7, "x", "b#top"),
        fetch(3000, 1, "error", "c", 404),
        fetch(3001, 2, None, "c", 200),
        fetch(3002, 2, None, "c", 503),
    ]
    store = spark.createDataFrame(hot + failures + others, CRAWL_PAGES_SCHEMA)
    kept = {r.page_id for r in compact_page_store(store, ranges=6).collect()}
    assert kept == {*range(0, 400, 50), 399, 2000, 2004, 3002}
    assert compact_page_store(store.limit(0)).count() == 0
