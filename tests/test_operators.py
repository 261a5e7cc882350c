"""Small operators of the cleaning job and the crawl."""

from pyspark.sql import functions as F

from fightlake.operators.clean import coerce_numeric, fill_numeric, numeric_columns, total_sig_strikes
from fightlake.operators.links import dedupe_links, unfollowed


def test_numeric_fill_covers_nan_and_null(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), (2, 1.5, None)], "a bigint, b double, c string")
    assert numeric_columns(df) == ["a", "b"]
    got = [tuple(r) for r in fill_numeric(df).orderBy("a").collect()]
    assert got == [(0, 0.0, "x"), (2, 1.5, None)]


def test_coerce_numeric_guards_odd_text(spark):
    df = spark.createDataFrame([(" 3.5 ",), ("1e3",), ("1d",), ("0x1p3",), ("--",), (None,)], "v string")
    assert [r.v for r in coerce_numeric(df, ["v"]).collect()] == [3.5, 1000.0, None, None, None, None]


def test_strike_totals_are_null_when_a_part_is(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, None, 6)], "sig_head_1 bigint, sig_body_1 bigint, sig_leg_1 bigint, sig_head_2 bigint, sig_body_2 bigint, sig_leg_2 bigint")
    r = total_sig_strikes(df).collect()[0]
    assert (r.total_sig_strikes_1, r.total_sig_strikes_2) == (6, None)


def test_dedupe_keeps_smallest_and_skips_visited(spark):
    links = spark.createDataFrame(
        [("k1", "e2", 0), ("k1", "e1", 5), ("k1", "e1", 3), ("k2", "e9", 1), ("k3", "e1", 0)], "url_key string, event_url string, pos int"
    )
    visited = spark.createDataFrame([("k3",)], "url_key string")
    got = {r.url_key: (r.event_url, r.pos) for r in dedupe_links(links, ["event_url", "pos"], ["event_url", "pos"], visited).collect()}
    assert got == {"k1": ("e1", 3), "k2": ("e9", 1)}
    pages = spark.createDataFrame([("k1",)], "url_key string")
    assert sorted(r.url_key for r in unfollowed(links.select("url_key").distinct(), pages).collect()) == ["k2", "k3"]
    assert links.select(F.col("url_key")).count() == 5


def test_seed_urls_cover_every_page_number(spark):
    from fightlake.sources.pages import seed_urls

    got = [(r.page, r.url, r.url_key) for r in seed_urls(spark, 3).orderBy("page").collect()]
    assert [g[0] for g in got] == [1, 2, 3]
    assert got[1][1] == "http://fightstats.example/statistics/events/completed?page=2" == got[1][2]


def test_stored_seeds_reach_a_page_number_beyond_one_block(spark):
    from pyspark.sql import functions as F

    from fightlake.sources.pages import SEED_BLOCK, seeds_from_store

    top = 2 * SEED_BLOCK + 7
    url = "http://fightstats.example/statistics/events/completed?page="
    seeds = seeds_from_store(spark.createDataFrame([(f"{url}{top}",), (f"{url}3",), (None,)], "url string"))
    assert seeds.agg(F.count("page"), F.countDistinct("page"), F.min("page"), F.max("page")).first() == (top, top, 1, top)
