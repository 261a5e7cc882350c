"""Reports without SQL, against plain Python over the same rows, and laws."""

import re
from collections import Counter

from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.functions.text import UNICODE_WS
from fightlake.functions.values import parse_event_date
from fightlake.plans.compare import upsert_fights
from fightlake.plans.fights import event_gaps, fight_duration
from fightlake.plans.wrangle import wrangle_fights
from fightlake.sources.tables import EXPORT_COLUMNS, fight_stats_raw


def py_clock(t):
    if t is None or ":" not in t:
        return None
    parts = t.split(":")
    if len(parts) != 2:
        return None
    a, b = (p.strip(UNICODE_WS) for p in parts)
    if not (re.fullmatch(r"[+-]?[0-9]+", a) and re.fullmatch(r"[+-]?[0-9]+", b)):
        return None
    return 60 * int(a) + int(b)


def py_elapsed(rnd, time, fmt):
    r = rnd.strip(UNICODE_WS) if rnd is not None else None
    r = int(r) if r is not None and re.fullmatch(r"[+-]?[0-9]+", r) else None
    clock = py_clock(time)
    m = re.match(r"^[^(]*\(([^)]*)\)", fmt or "")
    lengths = [int(x) for x in m.group(1).split("-")] if m and re.fullmatch(r"[0-9]+(-[0-9]+)*", m.group(1)) else []
    if r is None or clock is None or r < 1 or r - 1 > len(lengths):
        return r, clock, None
    return r, clock, clock + 60 * sum(lengths[: r - 1])


def test_fight_duration_matches_python(spark, odd_dir):
    fights = jobs.scrape_fights(spark, odd_dir).cache()
    want = {r.fight_link: py_elapsed(r.round, r.time, r.time_format) for r in fights.collect()}
    got = {r.fight_link: (r.round, r.clock_seconds, r.elapsed_seconds) for r in fight_duration(fights).collect()}
    assert got == want


def test_duration_edge_cases(spark):
    rows = [
        ("a", "3", "5:00", "3 Rnd (5-5-5)"),
        ("b", "2", "1:10", "1 Rnd + OT (15-3)"),
        ("c", "1", "4:00", "No Time Limit"),
        ("d", "2", "4:00", "No Time Limit"),
        ("e", "0", "4:00", "3 Rnd (5-5-5)"),
        ("f", "x", "4:00", "3 Rnd (5-5-5)"),
        ("g", "2", "95", "3 Rnd (5-5-5)"),
        ("h", "4", "1:00", "3 Rnd (5-5-5)"),
    ]
    df = spark.createDataFrame(rows, "fight_link string, round string, time string, time_format string")
    got = {r.fight_link: r.elapsed_seconds for r in fight_duration(df).collect()}
    assert got == {"a": 900, "b": 970, "c": 240, "d": None, "e": None, "f": None, "g": None, "h": 960}


def test_event_gaps_match_python(spark, odd_dir):
    header = jobs.event_header(spark, odd_dir).cache()
    dates = {}
    for r in header.select("location", parse_event_date(F.col("date")).alias("d")).collect():
        if r.location is None or r.d is None:
            continue
        dates.setdefault(r.location.strip(UNICODE_WS), set()).add(r.d)
    want = {}
    for loc, ds in dates.items():
        s = sorted(ds)
        gaps = [(b - a).days for a, b in zip(s, s[1:])]
        want[loc] = (len(s), s[0], s[-1], max(gaps) if gaps else None)
    got = {r.location: (r.events, r.first_date, r.last_date, r.longest_gap_days) for r in event_gaps(header).collect()}
    assert got == want


def test_upsert_is_idempotent_and_replaces_whole_fights(spark, odd_dir):
    archive = fight_stats_raw(spark, odd_dir)
    scraped = jobs.scrape_fights(spark, odd_dir).cache()
    once = upsert_fights(archive, scraped).cache()
    twice = upsert_fights(once, scraped)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.select(*EXPORT_COLUMNS).collect()))
    assert once.count() == archive.join(
        scraped.select(F.col("fight_link").alias("s")), F.split(archive["fight_link"], "#")[0] == F.col("s"), "left_anti"
    ).count() + scraped.count()


def test_cleaning_plan_stays_in_the_jvm(spark, sf_small):
    df = wrangle_fights(fight_stats_raw(spark, sf_small))
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan
    assert "ReadSchema" in plan


def test_health_reports_never_read_bodies_into_a_shuffle(spark, sf_small):
    for job in (jobs.late_arrivals, jobs.fetch_status_summary, jobs.refetch_changes):
        df = job(spark, sf_small)
        plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        exchanges = [s for s in plan.split("\n\n") if s.startswith("(") and "Exchange" in s.splitlines()[0]]
        assert all("html" not in s for s in exchanges)
    late = jobs.late_arrivals(spark, sf_small)
    plan = late._sc._jvm.PythonSQLUtils.explainString(late._jdf.queryExecution(), "formatted")
    assert "html" not in re.search(r"ReadSchema: (.*)", plan).group(1)


def test_name_variants_match_python(spark, odd_dir):
    import unicodedata

    from fightlake.functions.text import NA_TOKENS

    raw = fight_stats_raw(spark, odd_dir).select("name_1", "name_2").collect()
    cells = Counter(v for r in raw for v in (r.name_1, r.name_2) if v is not None and v not in NA_TOKENS)
    forms = {}
    for v, n in cells.items():
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", v).strip()).casefold()
        if key:
            forms.setdefault(key, []).append((v, n))
    want = {
        k: (sorted((v for v, _ in vs), key=lambda x: x.encode("utf-8")), sum(n for _, n in vs))
        for k, vs in forms.items()
        if len(vs) >= 2
    }
    got = {r.normal_name: (list(r.variants), r.cells) for r in jobs.fighter_name_variants(spark, odd_dir).collect()}
    assert got == want
