"""Reports over scraped fights and events: durations, streaks, gaps, names,
the fighter graph, value vocabularies and export quality."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fightlake.functions import names as N
from fightlake.functions import sqlrules as Q
from fightlake.functions.text import nullify, parse_count, strip_unicode
from fightlake.functions.values import (
    clock_seconds,
    parse_event_date,
    strike_attempted,
    strike_landed,
)
from fightlake.operators.clean import nullify_tokens
from fightlake.operators.graph import connected_components
from fightlake.operators.runs import runs
from fightlake.plans.archive import fighter_name
from fightlake.session import materialize

cloudpickle.register_pickle_by_value(N)


def _round_lengths(time_format):
    inner = F.regexp_extract(time_format, r"^[^(]*\(([^)]*)\)", 1)
    valid = inner.rlike(r"^[0-9]+(-[0-9]+)*$")
    return F.when(valid, F.transform(F.split(inner, "-"), lambda x: x.try_cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def fight_duration(fights: DataFrame) -> DataFrame:
    """Elapsed seconds of each fight from final round, clock and round scheme."""
    rnd_text = strip_unicode(F.col("round"))
    rnd = F.when(rnd_text.rlike(r"^[+-]?[0-9]+$"), rnd_text.try_cast("bigint"))
    clock = F.when(F.col("time").contains(":"), clock_seconds(F.col("time")))
    df = fights.select(
        "fight_link",
        rnd.alias("round"),
        clock.alias("clock_seconds"),
        _round_lengths(F.col("time_format")).alias("lengths"),
    )
    done = F.slice(F.col("lengths"), 1, F.greatest(F.col("round") - 1, F.lit(0)).cast("int"))
    before = F.aggregate(done, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    ok = (
        F.col("round").isNotNull()
        & F.col("clock_seconds").isNotNull()
        & (F.col("round") >= 1)
        & (F.col("round") - 1 <= F.size("lengths"))
    )
    return df.select(
        "fight_link",
        "round",
        "clock_seconds",
        F.when(ok, F.try_add(F.col("clock_seconds"), F.try_multiply(before, F.lit(60).cast("bigint"))))
        .cast("bigint")
        .alias("elapsed_seconds"),
    )


def win_streaks(fights: DataFrame) -> DataFrame:
    """Per fighter: fights, longest run of wins, and the run open at the last fight."""
    dated = fights.withColumn("event_date", parse_event_date(F.col("date"))).filter(F.col("event_date").isNotNull())
    sides = [
        F.struct(fighter_name(F.col(f"name_{i}")).alias("name"), F.lit(i).alias("position"), F.col(f"win_loss_{i}").alias("result"))
        for i in (1, 2)
    ]
    a = dated.select("event_date", "fight_link", F.inline(F.array(*sides))).filter(F.col("name").isNotNull())
    a = a.withColumn("won", F.coalesce(F.col("result") == "W", F.lit(False)))
    r = runs(a, "name", ["event_date", "fight_link", "position"], "won")
    return r.select(
        "name",
        F.col("n").alias("fights"),
        F.col("best").alias("longest_win_streak"),
        F.col("suffix").alias("current_streak"),
    )


def event_gaps(header: DataFrame) -> DataFrame:
    """Per location: distinct event dates, their span and the longest gap in days.

    Dates are made distinct per location first, so the window sees at most
    one row per calendar day of a location.
    """
    d = (
        header.select(strip_unicode(F.col("location")).alias("location"), parse_event_date(F.col("date")).alias("d"))
        .filter(F.col("location").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("location").orderBy("d")
    gaps = d.withColumn("gap", F.datediff(F.col("d"), F.lag("d").over(w)))
    return gaps.groupBy("location").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.max("gap").cast("bigint").alias("longest_gap_days"),
    )


def event_streaks_by_location(header: DataFrame, max_gap_days: int = 365) -> DataFrame:
    """Runs of event dates of a location, none over `max_gap_days` after the one before.

    Events are counted per location and date first, so the window sees at most
    one row per calendar day of a location.
    """
    dates = (
        header.select(strip_unicode(F.col("location")).alias("location"), parse_event_date(F.col("date")).alias("d"))
        .filter(F.col("location").isNotNull() & F.col("d").isNotNull())
        .groupBy("location", "d")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("location").orderBy("d")
    starts = F.coalesce((F.datediff(F.col("d"), F.lag("d").over(w)) > max_gap_days).cast("int"), F.lit(0))
    return (
        dates.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(w))
        .groupBy("location", "run")
        .agg(
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            F.count(F.lit(1)).alias("event_dates"),
            F.sum("events").alias("events"),
        )
        .drop("run")
        .withColumn("days", F.datediff("last_date", "first_date").cast("bigint"))
    )


def fighter_name_variants(raw: DataFrame) -> DataFrame:
    """Normal forms that several distinct raw names map to."""
    cells = (
        raw.select(F.explode(F.array(nullify(F.col("name_1")), nullify(F.col("name_2")))).alias("raw"))
        .filter(F.col("raw").isNotNull())
        .groupBy("raw")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    normal = F.pandas_udf(N.normal_name_series, T.StringType())
    forms = cells.withColumn("normal_name", normal(F.col("raw"))).filter(F.col("normal_name") != "")
    return (
        forms.groupBy("normal_name")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("cells").cast("bigint").alias("cells"))
        .filter(F.size("variants") >= 2)
    )


def fighter_components(fights: DataFrame) -> DataFrame:
    """Connected components of the who-fought-whom graph."""
    n1, n2 = fighter_name(F.col("name_1")), fighter_name(F.col("name_2"))
    # Written once: both the edges and the vertex list read it.
    pairs = materialize(fights.select(n1.alias("a"), n2.alias("b")), "fight-pairs")
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("v")).filter(F.col("v").isNotNull())
    edges = pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    cc = connected_components(vertices, edges)
    return cc.select(F.col("v").alias("name"), "component", F.col("component_size").cast("bigint"))


def _distinct_cells(raw: DataFrame, columns: list[str], keep_null: bool) -> DataFrame:
    cells = raw.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("text"))
    if not keep_null:
        cells = cells.filter(F.col("text").isNotNull())
    return cells.groupBy("text").agg(F.count(F.lit(1)).alias("cells"))


def parse_event_dates(raw: DataFrame) -> DataFrame:
    """Each distinct date text with its row count and parsed midnight timestamp."""
    d = raw.filter(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return d.select(F.col("date").alias("date_text"), parse_event_date(F.col("date")).alias("event_date"), "rows")


def control_seconds(raw: DataFrame) -> DataFrame:
    """Each distinct control-time text (NULL included) with its seconds."""
    c = _distinct_cells(raw, ["ctrl_1", "ctrl_2"], keep_null=True)
    return c.select(F.col("text").alias("ctrl_text"), "cells", clock_seconds(F.col("text")).alias("seconds"))


def strike_pairs(raw: DataFrame) -> DataFrame:
    """Each distinct strike text split into landed and attempted."""
    c = _distinct_cells(raw, ["sig_str_1", "sig_str_2", "total_str_1", "total_str_2"], keep_null=False)
    return c.select(
        F.col("text").alias("value_text"),
        "cells",
        strike_landed(F.col("text")).alias("landed"),
        strike_attempted(F.col("text")).alias("attempted"),
    )


_COUNTS = ["round", "kd_1", "kd_2", "sig_head_1", "sig_body_1", "sig_leg_1", "sig_head_2", "sig_body_2", "sig_leg_2"]


def _rules():
    rules = [
        ("fight_link", lambda c: c.startswith("http://") | c.startswith("https://") | c.startswith("/")),
        ("date", lambda c: parse_event_date(c).isNotNull()),
    ]
    rules += [(name, lambda c: parse_count(c).isNotNull()) for name in _COUNTS]
    rules += [(name, lambda c: c.contains(":") & clock_seconds(c).isNotNull()) for name in ("time", "ctrl_1", "ctrl_2")]
    rules += [
        (name, lambda c: strike_landed(c).isNotNull())
        for name in ("sig_str_1", "sig_str_2", "total_str_1", "total_str_2")
    ]
    rules += [(name, lambda c: strip_unicode(c).isin("W", "L", "D", "NC")) for name in ("win_loss_1", "win_loss_2")]
    return rules


def export_quality(raw: DataFrame) -> DataFrame:
    """Per ruled column: present values, how many break the rule, the smallest such."""
    df = nullify_tokens(raw)
    aggs, rows = [], []
    for i, (name, rule) in enumerate(_rules()):
        c = F.col(name)
        bad = c.isNotNull() & ~F.coalesce(rule(c), F.lit(False))
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(bad).alias(f"b{i}"),
            F.min(F.when(bad, c)).alias(f"f{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
                F.col(f"b{i}").cast("bigint").alias("invalid"),
                F.col(f"f{i}").alias("first_invalid"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_profile(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact non-missing counts and sketch-estimated distinct counts per column."""
    df = nullify_tokens(raw)
    aggs, rows = [], []
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.hll_sketch_agg(F.col(c), lg_config_k).alias(f"h{i}")]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
                F.hll_sketch_estimate(F.col(f"h{i}")).cast("bigint").alias("distinct_values"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# -- reference SQL (DuckDB, over a view named fight_stats_raw) ----------------

PARSE_EVENT_DATES_SQL = (
    f"SELECT date AS date_text, {Q.event_date('date')} AS event_date, count(*) AS rows "
    "FROM fight_stats_raw WHERE date IS NOT NULL GROUP BY date"
)

CONTROL_SECONDS_SQL = (
    f"SELECT v AS ctrl_text, count(*) AS cells, {Q.clock_seconds('v')} AS seconds FROM "
    "(SELECT ctrl_1 AS v FROM fight_stats_raw UNION ALL SELECT ctrl_2 FROM fight_stats_raw) GROUP BY v"
)

STRIKE_PAIRS_SQL = (
    f"SELECT v AS value_text, count(*) AS cells, {Q.strike('v', 1)} AS landed, {Q.strike('v', 2)} AS attempted FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS v FROM fight_stats_raw" for c in ("sig_str_1", "sig_str_2", "total_str_1", "total_str_2"))
    + ") WHERE v IS NOT NULL GROUP BY v"
)


def _quality_rule(c: str) -> str:
    if c == "fight_link":
        return "(starts_with(v, 'http://') OR starts_with(v, 'https://') OR starts_with(v, '/'))"
    if c == "date":
        return f"{Q.event_date('v')} IS NOT NULL"
    if c in _COUNTS:
        return f"{Q.parse_count('v')} IS NOT NULL"
    if c in ("time", "ctrl_1", "ctrl_2"):
        return f"(strpos(v, ':') > 0 AND {Q.clock_seconds('v')} IS NOT NULL)"
    if c.startswith("win_loss"):
        return f"{Q.strip_u('v')} IN ('W', 'L', 'D', 'NC')"
    return f"{Q.strike('v', 1)} IS NOT NULL"


EXPORT_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS non_null, count_if(v IS NOT NULL AND NOT coalesce({_quality_rule(c)}, false)) AS invalid, "
    f"min(CASE WHEN v IS NOT NULL AND NOT coalesce({_quality_rule(c)}, false) THEN v END) AS first_invalid "
    f"FROM (SELECT {Q.nullify(c)} AS v FROM fight_stats_raw)"
    for c in ["fight_link", "date", *_COUNTS, "time", "ctrl_1", "ctrl_2", "sig_str_1", "sig_str_2", "total_str_1", "total_str_2", "win_loss_1", "win_loss_2"]
)
