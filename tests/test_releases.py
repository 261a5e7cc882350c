"""Published releases and tables in key buckets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.plans.archive_store import current_archive, merge_scrape
from fightlake.plans.compare import upsert_fights
from fightlake.plans.release import publish_release
from fightlake.session import scratch_path
from fightlake.sources import releases
from fightlake.sources.tables import EXPORT_COLUMNS, SCRAPED_COLUMNS, crawl_pages, fight_stats_raw
from fightlake.streaming.snapshots import subfolders


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_readers_see_a_whole_release_or_the_one_before(spark):
    root = scratch_path(spark, "release-test")
    assert releases.released_tables(spark, root) == {}
    numbers = spark.range(3).select(F.col("id").cast("string").alias("n"))
    releases.publish(spark, root, {"a": numbers, "b": numbers.limit(0)})
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("string").alias("n"))
    with pytest.raises(Exception, match="made up for the test"):
        releases.publish(spark, root, {"a": numbers.limit(1), "b": broken})
    seen = releases.released_tables(spark, root)
    assert rows(seen["a"]) == rows(numbers) and seen["b"].columns == ["n"] and seen["b"].isEmpty()
    releases.publish(spark, root, {"c": numbers})
    assert list(releases.released_tables(spark, root)) == ["c"]


def test_inventory_counts_filled_and_distinct_values(spark):
    table = spark.createDataFrame([("x", None), ("x", ""), ("y", ""), (" x", "1")], "a string, b string")
    got = releases.inventory({"t": table, "none": table.limit(0)})
    assert rows(got) == Counter([("t", "a", 1, 4, 4, 3), ("t", "b", 2, 4, 1, 1), ("none", "a", 1, 0, 0, 0), ("none", "b", 2, 0, 0, 0)])


def test_publishing_again_gives_the_same_inventory(spark, sf_small):
    root = scratch_path(spark, "release-test")
    first = publish_release(crawl_pages(spark, sf_small), fight_stats_raw(spark, sf_small), root)
    assert rows(first) == rows(publish_release(crawl_pages(spark, sf_small), fight_stats_raw(spark, sf_small), root))
    assert first.count() == 67
    tables = releases.released_tables(spark, root)
    assert {n: df.count() for n, df in tables.items()} == {r.table_name: r.rows for r in first.collect()}


def test_registered_jobs_publish_what_they_return(spark, sf_small):
    root = scratch_path(spark, "published")
    spark.conf.set("spark.fightlake.outputDir", root)
    try:
        fights = jobs.scrape_fights(spark, sf_small)
        found = releases.released_tables(spark, f"{root}/scrape")
        assert set(found) == {"event_links", "fight_details", "rejects"}
        blank = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in SCRAPED_COLUMNS]
        assert rows(found["fight_details"]) == rows(fights.select(*blank))
        cleaned = jobs.wrangle_fights(spark, sf_small)
        found = releases.released_tables(spark, f"{root}/wrangled")
        assert set(found) == {"profile", "wrangled_fight_details"}
        assert rows(found["wrangled_fight_details"].select("fight_link", "date")) == rows(
            cleaned.select("fight_link", F.date_format("date", "yyyy-MM-dd"))
        )
        for job, name, table in (
            (jobs.scrape_event_links, "event-links", "event_links"),
            (jobs.wrangle_event_links, "wrangled-links", "wrangled_event_links"),
            (jobs.scrape_fighter_profiles, "fighter-profiles", "fighter_profiles"),
        ):
            assert job(spark, sf_small).count() == releases.released_tables(spark, f"{root}/{name}")[table].count()
        merged = jobs.upsert_fights(spark, sf_small)
        assert rows(merged) == rows(current_archive(spark, f"{root}/archive"))
    finally:
        spark.conf.unset("spark.fightlake.outputDir")


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, sf_small):
    root, lines = scratch_path(spark, "archive"), fight_stats_raw(spark, sf_small)
    merge_scrape(spark, root, lines.select(*SCRAPED_COLUMNS).limit(0), initial=lines)
    assert rows(current_archive(spark, root)) == rows(lines)

    def folders():
        return {(f, b) for f in subfolders(spark, f"{root}/rows") for b in subfolders(spark, f"{root}/rows/{f}")}

    before, one = folders(), lines.select(*SCRAPED_COLUMNS).orderBy("fight_link").limit(1).withColumn("round", F.lit("9"))
    merge_scrape(spark, root, one)
    assert len(before) > 30 and len(folders() - before) == 1
    assert rows(current_archive(spark, root)) == rows(upsert_fights(lines, one))
    after = folders()
    merge_scrape(spark, root, one)
    assert folders() == after
    assert rows(current_archive(spark, root).select(*EXPORT_COLUMNS)) == rows(upsert_fights(lines, one))
