"""Judges' dissent, event streaks and numeric columns on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.operators.clean import apply_inferred_types, infer_types, numeric_summary
from fightlake.plans.fights import event_gaps, event_streaks_by_location
from fightlake.plans.judges import judge_dissent


def test_judges_differ_from_the_panel(spark):
    split = "Ann Lee 29 - 28. Bo Ray Jr. 27 - 30. Cy Dot 30 - 27."
    rows = [
        ("http://x/fight-details/1", "Decision - Split", split),
        ("http://x/fight-details/1#top", " Decision - Split", split + " "),
        ("http://x/fight-details/2", "Decision", "Ann Lee 28 - 28. Cy Dot 30 - 27."),
        ("http://x/fight-details/3", "Decision", "Ann Lee 28 - 29. and more"),
        ("http://x/fight-details/4", "KO/TKO", "Ann Lee 28 - 29."),
        ("http://x/fight-details/5", "Decision", None),
        ("http://x/fight-details/6", None, "Ann Lee 28 - 29."),
    ]
    cleaned = spark.createDataFrame(rows, "fight_link string, method string, details string")
    got = {tuple(r) for r in judge_dissent(cleaned).collect()}
    assert got == {("Ann Lee", 2, 2, 0, 0.0), ("Bo Ray Jr.", 1, 1, 1, 1.0), ("Cy Dot", 2, 2, 0, 0.0)}


def test_streaks_end_after_a_longer_gap(spark):
    rows = [("Rome ", "2024-01-01"), ("Rome", "2024-01-11"), ("Rome", "2024-01-11"), ("Rome", "2024-01-22"), ("Rome", "TBD"), (None, "2024-01-01")]
    header = spark.createDataFrame(rows, "location string, date string")
    got = sorted(tuple(r) for r in event_streaks_by_location(header, max_gap_days=10).collect())
    first, second, third = datetime(2024, 1, 1), datetime(2024, 1, 11), datetime(2024, 1, 22)
    assert got == [("Rome", first, second, 2, 3, 10), ("Rome", third, third, 1, 1, 0)]
    gaps = event_gaps(header).collect()
    assert [r.events for r in gaps] == [3]


def test_numeric_columns_are_filled_and_text_is_not(spark):
    rows = [("1", "3", "--", None), (" 2", None, "4", None), ("3", "1.5", None, None)]
    lines = spark.createDataFrame(rows, "whole string, gapped string, mixed string, empty string")
    inferred = infer_types(lines)
    typed = apply_inferred_types(lines, {r.column_name: r.inferred_type for r in inferred.collect()})
    assert [tuple(r) for r in typed.collect()] == [(1, 3.0, "--", 0.0), (2, 0.0, "4", 0.0), (3, 1.5, None, 0.0)]
    got = {r.column_name: tuple(r)[1:] for r in numeric_summary(typed, inferred).collect()}
    assert got == {
        "whole": ("bigint", 0, 0, 3, 1.0, 3.0, 2.0),
        "gapped": ("double", 1, 0, 3, 0.0, 3.0, 1.5),
        "mixed": ("string", 0, 1, 1, 4.0, 4.0, 4.0),
        "empty": ("double", 3, 0, 3, 0.0, 0.0, 0.0),
    }


def test_stored_lines_are_summarized(spark, odd_dir):
    rows = jobs.numeric_column_summary(spark, odd_dir).collect()
    total = jobs.nullify_tokens(spark, odd_dir).count()
    assert len(rows) == 29
    assert all(r.numbers == total for r in rows if r.inferred_type != "string")
    assert jobs.judge_dissent(spark, odd_dir).filter("dissents > scorecards").count() == 0


def test_numbers_beyond_64_bits_stay_in_the_summary(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/fight_stats_raw.parquet").limit(2)
    name = next(c for c, kind in lines.dtypes if kind == "string" and c != "fight_link")
    # Made-up values.
    lines.withColumn(name, F.lit("12345678901234567890")).write.parquet(f"{tmp_path}/fight_stats_raw.parquet")
    row = jobs.numeric_column_summary(spark, str(tmp_path)).filter(F.col("column_name") == name).first()
    assert (row.inferred_type, row.filled, row.minimum, row.maximum) == ("bigint", 0, 12345678901234567890.0, 12345678901234567890.0)
