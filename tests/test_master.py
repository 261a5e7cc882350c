"""One row per fight from two sources, and the fighters behind its names, against plain Python."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.functions.urls import url_key
from fightlake.plans import master
from fightlake.plans.crawl import Crawl, page_facts
from fightlake.plans.identity import scraped_names
from fightlake.plans.master import VALUES, fight_master, present_values
from fightlake.plans.profiles import FIGHTER_SPECS, profiles
from fightlake.plans.wrangle import clean_lines
from fightlake.sources import tables
from fightlake.sources.tables import EXPORT_COLUMNS, FIGHT_EXPORT_SCHEMA, SCRAPED_COLUMNS


def frame(spark, rows, columns=EXPORT_COLUMNS):
    text = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text)


def other(column):
    return column[:-2] + {"_1": "_2", "_2": "_1"}.get(column[-2:], column[-2:])


def smallest_frequent(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], str(v).encode() if isinstance(v, str) else tuple(x.encode() for x in v)), default=None)


def plain_master(fresh, lines):
    """Go through the fights one by one; takes and returns rows of present values."""
    by_key = defaultdict(list)
    for r in lines:
        by_key[r["url_key"]].append(r)
    scraped = {r["url_key"]: r for r in fresh}
    out = []
    for key in by_key.keys() | scraped.keys():
        def pair(r):
            return (r["name_1"], r["name_2"]) if r.get("name_1") is not None and r.get("name_2") is not None else None

        own, archived = scraped.get(key, {}), by_key[key]
        names = pair(own) or smallest_frequent(map(pair, archived)) or (None, None)
        turned = []
        for r in archived:
            if pair(r) == names[::-1] and names[0] != names[1] and pair(r):
                r = {other(c): r[c] for c in r} | {"details": None}
            turned.append(r)
        values = {c: own.get(c) if own.get(c) is not None else smallest_frequent(r[c] for r in turned) for c in VALUES}
        out.append({"fight_link": key, "name_1": names[0], "name_2": names[1]} | values)
    return out


def same_as_plain(spark, scraped, archive):
    fresh, lines = ([r.asDict() for r in present_values(df).collect()] for df in (scraped, archive))
    want = Counter(map(tuple, clean_lines(frame(spark, plain_master(fresh, lines))).collect()))
    got = fight_master(scraped, archive).collect()
    assert Counter(map(tuple, got)) == want
    return {r.fight_link: r for r in got}


def test_sources_fill_each_others_gaps(spark):
    scraped = [
        {"fight_link": "s/1", "name_1": "Ana", "name_2": "Bo", "kd_1": "1", "kd_2": "--", "referee": "Unknown", "date": "TBD"},
        {"fight_link": "s/2", "name_1": "Ana", "name_2": "", "round": "2"},
        {"fight_link": "s/new", "name_1": "Cy", "name_2": "Di"},
    ]
    archive = [
        {"fight_link": "s/1#top", "name_1": "Bo", "name_2": "Ana\xa0", "kd_1": "3", "kd_2": "7", "details": "Bo first", "sig_head_1": "9", "date": "Mar 2, 2020"},
        {"fight_link": " s/1 ", "name_1": "Ana", "name_2": "Bo", "details": "N/A", "referee": "Ed", "date": "2020-03-02"},
        # Each value twice: the smaller one counts.
        *[{"fight_link": "s/2", "name_1": a, "name_2": b, "method": m} for a, b, m in [("Xi", "Yu", "KO"), ("Yu", "Xi", "Draw")] * 2],
        {"fight_link": "s/3", "name_1": "Ana"},
        {"fight_link": None, "name_1": "Ana", "name_2": "Bo"},
        {"fight_link": "s/4", "name_1": "Ana", "name_2": "Ana", "kd_1": "1", "kd_2": "2"},
    ]
    got = same_as_plain(spark, frame(spark, scraped, SCRAPED_COLUMNS), frame(spark, archive))
    assert set(got) == {"s/1", "s/2", "s/3", "s/4", "s/new"}
    first = got["s/1"]
    assert (first.kd_1, first.kd_2, first.sig_head_2, first.details, first.referee, first.date) == (1, 3, 9, None, "Ed", dt.datetime(2020, 3, 2))
    assert (got["s/2"].name_1, got["s/2"].name_2, got["s/2"].round, got["s/2"].method) == ("Xi", "Yu", 2, "Draw")
    assert (got["s/4"].kd_1, got["s/4"].kd_2, got["s/3"].name_1, got["s/new"].referee) == (1, 2, None, "Unknown")


def test_empty_sources(spark):
    none = spark.createDataFrame([], FIGHT_EXPORT_SCHEMA)
    assert fight_master(none.select(*SCRAPED_COLUMNS), none).count() == 0


def test_master_of_stored_fights(spark, odd_dir):
    same_as_plain(spark, Crawl.from_pages(tables.crawl_pages(spark, odd_dir)).fights, tables.fight_stats_raw(spark, odd_dir))


def normal(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def test_fighters_are_identified_only_when_certain(spark, sf_small):
    crawl = Crawl.from_pages(tables.crawl_pages(spark, sf_small))
    linked = scraped_names(crawl).withColumn("fight_link", url_key(F.col("fight_link"))).collect()
    known = defaultdict(set)
    for r in linked + profiles(page_facts(tables.fighter_pages(spark, sf_small), FIGHTER_SPECS)).collect():
        known[normal(r.name)].add(r.fighter_key)
    on_page = {(r.fight_link, r.position): r for r in linked}
    want = []
    for r in jobs.fight_master(spark, sf_small).collect():
        for i, name in ((1, r.name_1), (2, r.name_2)):
            if name is None:
                continue
            keys, page = known.get(normal(name), set()), on_page.get((r.fight_link, i))
            if page and normal(page.name) == normal(name):
                found = page.fighter_key, "page"
            else:
                found = (*keys, "name") if len(keys) == 1 else (None, None)
            want.append((r.fight_link, i, name, len(keys), *found))
    got = Counter(map(tuple, jobs.identify_fighters(spark, sf_small).collect()))
    assert got == Counter(want) and {k[-1] for k in got} >= {"page", "name"}


def test_only_fights_whose_lines_differ_are_counted_by_value(spark, monkeypatch):
    # Made-up lines: all of the first fight agree, those of the second don't.
    stored = {}
    keep = master.materialize
    monkeypatch.setattr(master, "materialize", lambda df, name: stored.setdefault(name, keep(df, name)))
    names = {"name_1": "Ana", "name_2": "Bo"}
    lines = [{"fight_link": "/f/1", "round": "1"} | names] * 3 + [{"fight_link": "/f/2", "round": r} | names for r in "121"]
    got = fight_master(frame(spark, [], SCRAPED_COLUMNS), frame(spark, lines)).collect()
    assert {(r.fight_link, r.round) for r in got} == {("/f/1", 1), ("/f/2", 1)}
    assert {r.url_key for r in stored["archived-values"].collect()} == {"/f/2"}


def test_lines_stay_in_place_until_their_values_are_read(spark, monkeypatch):
    # Made-up lines: the second fight's differ.
    stored = {}
    keep = master.materialize
    monkeypatch.setattr(master, "materialize", lambda df, name: stored.setdefault(name, keep(df, name)))
    lines = [{"fight_link": f"/f/{i % 7}", "name_1": "Ana", "name_2": "Bo", "details": f"d{i if i % 7 == 2 else 0}"} for i in range(20)]
    scraped, archive = frame(spark, [], SCRAPED_COLUMNS), frame(spark, lines)
    got = fight_master(scraped, archive)
    assert stored["archived-fights"].columns == ["url_key", "agreed", "pair"]
    stored.clear()
    assert Counter(map(tuple, fight_master(scraped, archive, max_broadcast_fights=0).collect())) == Counter(map(tuple, got.collect()))
