"""The cleaning job on a small made-up export, and its laws on stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.operators.clean import normalize_names
from fightlake.plans.wrangle import clean_lines, wrangle_fights
from fightlake.session import materialize
from fightlake.sources.tables import EXPORT_COLUMNS


def export(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


# Export lines made up for the test, with messy names and filled-versus-blank repeats.
FIXTURE_COLUMNS = [
    "fight_link", " Date ", "Referee", "details", "KD 1", "sig_str_1",
    "sig_head_1", "sig_body_1", "sig_leg_1", "sig_head_2", "sig_body_2", "sig_leg_2", "ctrl_1", "ctrl_2",
]
FIXTURE_ROWS = [
    ("f1", "March 02, 2024", "Cy Cedar", "", "1", "30 of 55", "20", "6", "4", "8", "3", "1", "4:35", "0:07"),
    ("f2", "March 09, 2024", "", "", "", "5 of 9", "3", "", "2", "0", "0", "0", "--", ""),
    ("f2", "March 09, 2024", "Unknown", "", "0", "5 of 9", "3", "0", "2", "0", "0", "0", "--", ""),
    ("f3", "TBD", "N/A", "", "2", "--", "1", "1", "1", "2", "2", "2", "12:00", "1:75"),
]


def fixture(spark):
    df = normalize_names(export(spark, FIXTURE_ROWS, FIXTURE_COLUMNS))
    for c in EXPORT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*EXPORT_COLUMNS)


def test_fill_happens_before_dedupe(spark):
    out = {r.fight_link: r for r in wrangle_fights(fixture(spark)).collect()}
    assert sorted(out) == ["f1", "f2", "f3"]
    f1, f2, f3 = out["f1"], out["f2"], out["f3"]
    assert (f1.date, f1.referee, f1.kd_1, f1.total_sig_strikes_1, f1.total_sig_strikes_2) == (
        dt.datetime(2024, 3, 2), "Cy Cedar", 1, 30, 12)
    assert (f1.ctrl_1_seconds, f1.ctrl_2_seconds) == (275, 7)
    assert (f2.referee, f2.kd_1, f2.total_sig_strikes_1, f2.ctrl_1_seconds, f2.ctrl_2_seconds) == ("Unknown", 0, 5, 0, 0)
    assert (f3.date, f3.referee, f3.sig_str_1, f3.total_sig_strikes_1, f3.total_sig_strikes_2) == (None, "Unknown", "--", 3, 6)
    assert (f3.ctrl_1_seconds, f3.ctrl_2_seconds) == (720, 135)
    assert f1.details is None


@pytest.mark.parametrize(
    "text, seconds",
    [("4:35", 275), ("0:07", 7), ("1:75", 135), (" 1 : 05 ", 65), ("-1:30", -30), (None, 0), ("", 0), ("--", 0),
     ("95", 0), ("1:02:03", None), ("a:b", None), ("1:", None), ("1.5:00", None)],
)
def test_clock_cases(spark, text, seconds):
    from fightlake.functions.values import clock_seconds

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clock_seconds(F.col("t")).alias("s")).collect()[0].s == seconds


def test_count_rule(spark):
    from fightlake.functions.text import fill_count

    cases = [(None, 0), ("3", 3), (" 3 ", 3), ("3.0", 3), ("+4", 4), ("-2", -2), ("3.5", None), ("x", None),
             ("99999999999999999999", None), ("\u00a03", None)]
    df = spark.createDataFrame(cases, "t string, want bigint")
    got = df.select(fill_count(F.col("t")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_collisions_and_missing_columns_fail_loudly(spark):
    with pytest.raises(ValueError, match="collide"):
        normalize_names(export(spark, [("a", "b")], ["Fight Link", "fight_link"]))
    with pytest.raises(ValueError, match="sig_head_1, sig_body_1"):
        clean_lines(export(spark, [("a",)], ["fight_link"]))


def test_scraped_rows_skip_features_they_cannot_have(spark):
    from fightlake.sources.tables import SCRAPED_COLUMNS

    df = export(spark, [tuple(["x"] * len(SCRAPED_COLUMNS))], SCRAPED_COLUMNS)
    out = wrangle_fights(df, missing="skip")
    assert out.columns == SCRAPED_COLUMNS
    assert dict(out.dtypes)["round"] == "bigint"


def test_rerun_changes_nothing_and_law_holds(spark, odd_dir):
    once = jobs.wrangle_fights(spark, odd_dir).cache()
    # Stored as the first result is, since stored columns may all hold nulls.
    again = materialize(wrangle_fights(once), "wrangled-again")
    assert once.filter("date IS NOT NULL").count() > 0
    assert again.schema == once.schema
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    assert once.count() == once.distinct().count()
    report = jobs.duplicate_report(spark, odd_dir)
    assert report.filter(~((F.col("cleaned_rows") <= F.col("distinct_lines")) & (F.col("distinct_lines") <= F.col("lines")))).count() == 0


def test_event_links_pass_through(spark, odd_dir):
    from fightlake.sources.tables import event_link_rows

    raw = event_link_rows(spark, odd_dir)
    out = jobs.wrangle_event_links(spark, odd_dir)
    assert out.count() <= raw.count()
    assert out.subtract(raw).count() == 0


@pytest.mark.parametrize(
    "text, want",
    [
        ("March 02, 2024", dt.datetime(2024, 3, 2)),
        ("mar 2, 2024", dt.datetime(2024, 3, 2)),
        (" \tMAY 31, 1999\r", dt.datetime(1999, 5, 31)),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2023-02-29", None),
        ("February 30, 2024", None),
        ("Sept 1, 2024", None),
        ("March 2 2024", None),
        ("March  2, 2024", None),
        ("2024-3-02", None),
        ("TBD", None),
        # A no-break space is not ASCII white space, so it is not stripped.
        ("\u00a0March 02, 2024", None),
        (" March 02, 2024 ", dt.datetime(2024, 3, 2)),
    ],
)
def test_event_date_forms(spark, text, want):
    from fightlake.functions.values import parse_event_date

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_date(F.col("t")).alias("d")).collect()[0].d == want
