"""Versions of fight records against a replay of all fetches in order."""

import datetime as dt

from pyspark.sql import functions as F

from fightlake.operators.ordered import store_in_order, with_context
from fightlake.plans.history import RECORD_FIELDS, fetched_records, fight_history
from fightlake.sources.tables import CRAWL_PAGES_SCHEMA, crawl_pages

from . import pages as P

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def replay(records):
    """Go through each URL's fetches in order and note every change."""
    versions, last = {}, {}
    for r in sorted(records, key=lambda r: (r.url_key, r.fetched_at)):
        values = tuple(r[c] for c in RECORD_FIELDS)
        number, before = last.get(r.url_key, (0, None))
        if values == before:
            continue
        changed = sorted(c for c, a, b in zip(RECORD_FIELDS, values, before) if a != b) if before else []
        if before:
            versions[r.url_key, number][1] = r.fetched_at
        versions[r.url_key, number + 1] = [r.fetched_at, None, changed, values]
        last[r.url_key] = number + 1, values
    return versions


def versions(df):
    return {(r.url_key, r.version): [r.valid_from, r.valid_to, r.changed_columns, tuple(r[c] for c in RECORD_FIELDS)] for r in df.collect()}


def test_history_equals_a_replay(spark, odd_dir):
    store = crawl_pages(spark, odd_dir)
    got = versions(fight_history(store))
    assert got == replay(fetched_records(store).collect()) and any(number > 1 for _, number in got)


def test_a_url_with_most_fetches_is_split_and_returns_to_earlier_values(spark):
    def fetch(i, minute, html, url="/fight/1", status=200):
        at = T0 + dt.timedelta(minutes=minute)
        return (i, P.SITE + url, at, at, status, "text/html", html)

    def page(strikes):
        return P.FIGHT.replace("30 of 55", f"{strikes} of 55")

    rows = [fetch(i, i, page(30 + i // 7 % 2)) for i in range(300)]
    rows += [
        fetch(1000, 400, page(50), "/fight/2"),
        # Of two fetches at one time the greater id counts, though it lacks a field.
        fetch(1001, 401, page(51), "/fight/2"),
        fetch(1002, 401, P.mutate("no_tbody"), "/fight/2"),
        fetch(1003, 402, None, "/fight/2", status=503),
        fetch(1004, 403, page(52), "/fight/2"),
    ]
    store = spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
    got = versions(fight_history(store, ranges=7))
    assert got == replay(fetched_records(store).collect())
    assert len(got) == 43 + 2
    assert got[P.SITE + "/fight/2", 2][2] == ["sig_str_1"]


def test_context_reaches_over_ranges_without_rows_of_a_key(spark):
    rows = [(k, i, i % 5) for k, n in (("a", 3), ("b", 500), ("c", 1), ("d", 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, at long, n long").repartition(5)
    stored = store_in_order(df, "k", ["at"], "context-test", ranges=9)
    assert stored.filter("k = 'b'").select("range_number").distinct().count() > 3
    # Rows that are left out leave gaps, and some ranges of b without any row.
    left = stored.filter((F.col("k") != "b") | (F.col("at") % 190 == 0))
    got = {(r.k, r.at): (r.before and r.before.at, r.after and r.after.at, r.earlier_n) for r in with_context(left, "k", ["at"], ["at"], ["at"], ["n"]).collect()}
    want = {}
    for key in "abcd":
        mine = [r for r in rows if r[0] == key and (key != "b" or r[1] % 190 == 0)]
        for i, r in enumerate(mine):
            want[key, r[1]] = (mine[i - 1][1] if i else None, mine[i + 1][1] if i + 1 < len(mine) else None, sum(x[2] for x in mine[:i]))
    assert got == want
