"""Scrape against archive on small made-up rows."""

from fightlake.plans.compare import event_link_coverage, new_fights, scrape_vs_archive_diff
from fightlake.sources.tables import EXPORT_COLUMNS, SCRAPED_COLUMNS


def scraped_row(spark, rows):
    full = [tuple(r.get(c) for c in SCRAPED_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in SCRAPED_COLUMNS))


def archive_rows(spark, rows):
    full = [tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


def test_new_fights_sides(spark):
    scraped = scraped_row(spark, [{"fight_link": "http://s/f/1"}, {"fight_link": "http://s/f/2"}])
    archive = archive_rows(
        spark,
        [{"fight_link": "http://s/f/2#top"}, {"fight_link": "http://s/f/3#b"}, {"fight_link": "http://s/f/3#a"}, {"fight_link": "N/A"}],
    )
    got = {r.url_key: (r.side, r.fight_link, r.lines) for r in new_fights(scraped, archive).collect()}
    assert got == {"http://s/f/1": ("new", "http://s/f/1", 0), "http://s/f/3": ("archive_only", "http://s/f/3#a", 2)}


def test_diff_names_columns_after_cleaning_the_archive(spark):
    scraped = scraped_row(spark, [{"fight_link": "http://s/f/1", "method": "KO", "referee": "Cy", "stage_name_2": ""}])
    archive = archive_rows(
        spark,
        [
            {"fight_link": "http://s/f/1", "method": " KO\u00a0", "referee": "Cy", "stage_name_2": "N/A"},
            {"fight_link": "http://s/f/1#top", "method": "KO", "referee": "Dee", "stage_name_2": None},
        ],
    )
    got = [(r.url_key, r.archive_lines, r.columns_differing) for r in scrape_vs_archive_diff(scraped, archive).collect()]
    # Every other column is NULL on both sides, so only referee differs.
    assert got == [("http://s/f/1", 2, ["referee"])]


def test_event_link_coverage_flags(spark):
    exported = spark.createDataFrame(
        [(" /event-details/a ",), ("http://fightstats.example/event-details/a",), ("/event-details/b?x=1",), (None,), ("NULL",)],
        "event_link string",
    )
    resolved = spark.createDataFrame([("http://fightstats.example/event-details/a",)], "url_key string")
    stored = spark.createDataFrame([("http://fightstats.example/event-details/b",)], "url_key string")
    got = {r.url_key: (r.exported, r.listed, r.stored) for r in event_link_coverage(exported, resolved, stored).collect()}
    assert got == {
        "http://fightstats.example/event-details/a": (2, True, False),
        "http://fightstats.example/event-details/b?x=1": (1, False, False),
    }
