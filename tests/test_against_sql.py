"""Each job whose result SQL can state, against that SQL run in DuckDB."""

import pytest

from fightlake import jobs
from fightlake.operators import clean
from fightlake.plans import archive, compaction, fights, health, wrangle
from fightlake.sources import pages

from .compare import assert_same_rows

CASES = {
    "read_pages": pages.READ_PAGES_SQL,
    "refetch_changes": health.REFETCH_CHANGES_SQL,
    "fetch_status_summary": health.FETCH_STATUS_SUMMARY_SQL,
    "late_arrivals": health.LATE_ARRIVALS_SQL,
    "compact_page_store": compaction.COMPACT_PAGE_STORE_SQL,
    "nullify_tokens": clean.NULLIFY_TOKENS_SQL,
    "strip_text": clean.STRIP_TEXT_SQL,
    "infer_types": clean.INFER_TYPES_SQL,
    "apply_types": clean.APPLY_TYPES_SQL,
    "profile_raw": clean.PROFILE_RAW_SQL,
    "parse_event_dates": fights.PARSE_EVENT_DATES_SQL,
    "control_seconds": fights.CONTROL_SECONDS_SQL,
    "strike_pairs": fights.STRIKE_PAIRS_SQL,
    "export_quality": fights.EXPORT_QUALITY_SQL,
    "wrangle_fights": wrangle.WRANGLE_FIGHTS_SQL,
    "wrangle_event_links": wrangle.WRANGLE_EVENT_LINKS_SQL,
    "csv_raw_roundtrip": clean.NULLIFY_EMPTY_SQL,
    "csv_wrangled_roundtrip": wrangle.WRANGLE_FIGHTS_CSV_SQL,
    "duplicate_report": archive.DUPLICATE_REPORT_SQL,
    "fight_link_conflicts": archive.FIGHT_LINK_CONFLICTS_SQL,
    "fighter_records": archive.FIGHTER_RECORDS_SQL,
    "referee_workload": archive.REFEREE_WORKLOAD_SQL,
    "method_breakdown": archive.METHOD_BREAKDOWN_SQL,
    "location_fights": archive.LOCATION_FIGHTS_SQL,
    "strike_accuracy": archive.STRIKE_ACCURACY_SQL,
    "head_to_head": archive.HEAD_TO_HEAD_SQL,
    "referee_method_mix": archive.REFEREE_METHOD_MIX_SQL,
    "finish_rounds": archive.FINISH_ROUNDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_mid(spark, sf_mid, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sf_mid, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_odd(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])
