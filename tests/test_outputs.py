"""Jobs that write their results: CSV folders and archive versions."""

import os
from collections import Counter

from fightlake.plans.archive_store import current_archive, merge_scrape
from fightlake.plans.crawl import run_scrape_job
from fightlake.plans.wrangle import run_end_to_end_job
from fightlake.session import scratch_path
from fightlake.sources.csv import read_csv_text
from fightlake.sources.tables import SCRAPED_COLUMNS, CRAWL_PAGES_SCHEMA, crawl_pages, fight_stats_raw



def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def header_of(folder):
    folder = local(folder)
    part = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))[0]
    with open(os.path.join(folder, part), encoding="utf-8") as fh:
        return fh.readline().rstrip("\n")


def test_empty_crawl_writes_full_headers(spark):
    out = scratch_path(spark, "empty-crawl")
    run_scrape_job(spark.createDataFrame([], CRAWL_PAGES_SCHEMA), out)
    assert header_of(f"{out}/event_links") == "event_link"
    assert header_of(f"{out}/fight_details") == ",".join(SCRAPED_COLUMNS)
    assert header_of(f"{out}/rejects") == "url,stage,field"


def test_scrape_job_writes_readable_csv(spark, sf_small):
    out = scratch_path(spark, "crawl-csv")
    crawl = run_scrape_job(crawl_pages(spark, sf_small), out)
    back = read_csv_text(spark, f"{out}/fight_details", SCRAPED_COLUMNS)
    want = crawl.fights.select([crawl.fights[c] for c in SCRAPED_COLUMNS])
    def blank(r):
        return tuple(None if v == "" else v for v in r)

    assert Counter(map(blank, back.collect())) == Counter(map(blank, want.collect()))
    assert read_csv_text(spark, f"{out}/event_links").count() == crawl.event_links.count()


def test_end_to_end_job_cleans_what_it_wrote(spark, sf_small):
    out = scratch_path(spark, "end-to-end")
    cleaned = run_end_to_end_job(crawl_pages(spark, sf_small), out)
    assert cleaned.columns == SCRAPED_COLUMNS
    assert cleaned.filter(cleaned.stage_name_2 == "").count() == 0
    assert os.path.isdir(local(f"{out}/wrangled_fight_details"))


def test_archive_merge_is_versioned_and_idempotent(spark, sf_small):
    root = scratch_path(spark, "archive")
    from fightlake import jobs

    scraped = jobs.scrape_fights(spark, sf_small)
    first = merge_scrape(spark, root, scraped, initial=fight_stats_raw(spark, sf_small))
    v1 = Counter(map(tuple, current_archive(spark, root).collect()))
    second = merge_scrape(spark, root, scraped)
    v2 = Counter(map(tuple, current_archive(spark, root).collect()))
    assert first != second and os.path.isdir(local(first))
    assert v1 == v2


def test_wrangle_job_reads_text_and_writes_dates_as_days(spark, sf_small):
    from fightlake.plans.wrangle import read_wrangled_csv, run_wrangle_job, wrangle_fights
    from fightlake.sources.csv import write_csv
    from fightlake.sources.tables import event_link_rows

    root = scratch_path(spark, "wrangle-job")
    write_csv(fight_stats_raw(spark, sf_small), f"{root}/fight_details")
    write_csv(event_link_rows(spark, sf_small), f"{root}/event_links")
    result = run_wrangle_job(spark, f"{root}/fight_details", f"{root}/event_links", f"{root}/out")
    assert result["profile"].count() == 30
    cleaned = result["fights"]
    back = read_wrangled_csv(spark, f"{root}/out/wrangled_fight_details", cleaned.columns)
    assert back.count() == wrangle_fights(fight_stats_raw(spark, sf_small)).count()
    part = sorted(f for f in os.listdir(local(f"{root}/out/wrangled_fight_details")) if f.endswith(".csv"))
    with open(os.path.join(local(f"{root}/out/wrangled_fight_details"), part[0]), encoding="utf-8") as fh:
        fh.readline()
        first = fh.readline()
    assert first == "" or "00:00" not in first
