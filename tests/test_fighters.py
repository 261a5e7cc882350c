"""Fighter profiles, matchups and advantages over made-up pages and stored ones."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.plans import matchups, profiles
from fightlake.plans.crawl import Crawl
from fightlake.sources import tables

from . import pages as P

ITEMS = {
    "Height:": "5' 11\"",
    "Weight:": "155 lbs.",
    "Reach:": '70"',
    "Stance:": "Orthodox",
    "DOB:": "Mar 2, 1970",
}


def fighter_page(name="Ana Alder", items=ITEMS, order=tuple(ITEMS)):
    listed = "".join(f'<li class="b-list__box-list-item x"> <i>\n {label} </i>\xa0{items[label]}\r\n</li>' for label in order)
    return f'<html><h2><span class="b-content__title-highlight"> {name} </span></h2><p class="b-content__Nickname">\n</p><ul>{listed}</ul></html>'


@pytest.fixture(scope="module")
def crawl(spark):
    site = [(P.SITE + "/statistics/events/completed?page=1", P.LISTING), (P.SITE + "/event/1", P.EVENT), (P.SITE + "/fight/1", P.FIGHT)]
    return Crawl.from_pages(P.store(spark, site), listing_template=P.LISTING_TEMPLATE)


def profile_of(spark, crawl, html):
    followed = profiles.followed_fighters(crawl, P.store(spark, [(P.SITE + "/f/1", html), (P.SITE + "/f/9", fighter_page())]))
    return [r.asDict() for r in profiles.profiles(followed).collect()], [tuple(r) for r in profiles.profile_rejects(followed).collect()]


WHOLE = {
    "fighter_key": P.SITE + "/f/1",
    "fighter_url": P.SITE + "/f/1",
    "name": "Ana Alder",
    "nickname": None,
    "height_in": 71,
    "weight_lb": 155,
    "reach_in": 70,
    "stance": "Orthodox",
    "born": dt.datetime(1970, 3, 2),
}


@pytest.mark.parametrize("order", [tuple(ITEMS), tuple(reversed(ITEMS)), ("Stance:", "Height:", "DOB:", "Reach:", "Weight:")])
def test_values_are_found_by_their_label(spark, crawl, order):
    assert profile_of(spark, crawl, fighter_page(order=order)) == ([WHOLE], [])


def test_missing_items_and_other_forms_are_null(spark, crawl):
    odd = ITEMS | {"Height:": "180 cm", "Reach:": "--", "DOB:": "soon"}
    rows, _ = profile_of(spark, crawl, fighter_page(items=odd, order=("Height:", "Reach:", "DOB:")))
    assert rows == [WHOLE | dict.fromkeys(["height_in", "weight_lb", "reach_in", "stance", "born"])]


@pytest.mark.parametrize("name", ["", " \xa0", "--"])
def test_pages_without_a_name_are_rejected(spark, crawl, name):
    assert profile_of(spark, crawl, fighter_page(name=name)) == ([], [(P.SITE + "/f/1", "fighter", "name")])


def side(link, day, results, keys):
    return (link, day and dt.datetime.fromisoformat(day), *results, *keys)


SIDES = "fight_link string, event_date timestamp_ntz, win_loss_1 string, win_loss_2 string, fighter_key_1 string, fighter_key_2 string"


def plain_records(rows):
    """For each fighter and fight date, count all fights before it one by one."""
    met = [(r[1], k, any(r[2 + i] == "W" for i in (0, 1) if r[4 + i] == k)) for r in rows if r[1] for k in {r[4], r[5]} - {None}]
    return {(k, day): (sum(d < day and j == k for d, j, _ in met), sum(d < day and j == k and w for d, j, w in met)) for day, k, _ in met}


def test_records_before_equal_a_plain_count(spark):
    rows = [
        side("a", "2020-01-01", "WL", ["x", "y"]),
        side("b", "2020-01-01", "LW", ["x", "z"]),
        side("c", "2020-02-01", ["D", "D"], ["x", "y"]),
        side("d", None, "WL", ["x", "y"]),
        side("e", "2020-03-01", ["W", None], ["x", None]),
        # A page that names one fighter twice counts once.
        side("f", "2020-04-01", "WL", ["x", "x"]),
    ]
    # One fighter has most of all fights, which go to several ranges.
    rows += [side(f"m{i}", f"20{i % 40 + 10}-05-01", "WL" if i % 3 else "LW", ["x", f"o{i % 7}"]) for i in range(200)]
    got = matchups.records_before(spark.createDataFrame(rows, SIDES), ranges=6).collect()
    assert {(r.fighter_key, r.event_date): (r.prior_fights, r.prior_wins) for r in got} == plain_records(rows)


def test_matchups_of_stored_fights(spark, odd_dir):
    crawl = Crawl.from_pages(tables.crawl_pages(spark, odd_dir))
    known = jobs.scrape_fighter_profiles(spark, odd_dir)
    got = {r.fight_link: r for r in matchups.fight_matchups(crawl, known, ranges=5).collect()}
    sides = [tuple(r) for r in matchups.fight_sides(crawl).collect()]
    assert set(got) == {r[0] for r in sides} and len(sides) == len(got)
    records, people = plain_records(sides), {r.fighter_key: r for r in known.collect()}
    for link, day, _, _, *keys in sides:
        for i, key in enumerate(keys, 1):
            row, person = got[link], people.get(key)
            assert (row[f"prior_fights_{i}"], row[f"prior_wins_{i}"]) == records.get((key, day), (None, None))
            assert row[f"stance_{i}"] == (person and person.stance)
            born = person and person.born
            age = day.year - born.year - ((day.month, day.day) < (born.month, born.day)) if day and born else None
            assert row[f"age_{i}"] == age


def test_advantages_equal_a_plain_count_and_ignore_positions(spark, sf_small):
    matched = jobs.fight_matchups(spark, sf_small).cache()
    rows = matched.collect()
    counts = defaultdict(Counter)
    for r in rows:
        if sorted([r.win_loss_1 or "", r.win_loss_2 or ""]) != ["L", "W"]:
            continue
        for name, column in matchups.ATTRIBUTES.items():
            a, b = r[f"{column}_1"], r[f"{column}_2"]
            if a is not None and b is not None and a != b:
                counts[name, abs(a - b)].update(fights=1, wins=(a > b) == (r.win_loss_1 == "W"))
    want = {k: (c["fights"], c["wins"], c["wins"] / c["fights"]) for k, c in counts.items()}
    swapped = matched.select(*[F.col(c).alias(c[:-1] + {"1": "2", "2": "1"}[c[-1]] if c[-2:] in ("_1", "_2") else c) for c in matched.columns])
    for df in (matched, swapped):
        got = {(r.attribute, r.difference): (r.fights, r.wins, r.win_share) for r in matchups.physical_advantage(df).collect()}
        assert want and got == want
