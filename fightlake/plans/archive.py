"""Reports over the cleaned fight archive (the output of the cleaning job).

Names are name_1 / name_2 stripped of Unicode white space; NULL or empty
names are ignored. A fight is identified by the URL key of its link, so a
'#top' variant of a link is the same fight. Every report is a chain of
aggregates: per (entity, fight) first, then per entity, so map-side partial
aggregation keeps a hot name, referee or location from landing whole on one
task before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.functions import sqlrules as Q
from fightlake.functions.text import strip_unicode
from fightlake.functions.urls import url_key
from fightlake.functions.values import strike_attempted, strike_landed
from fightlake.plans.wrangle import WRANGLE_FIGHTS_SQL

RESULTS = {"W": "wins", "L": "losses", "D": "draws", "NC": "no_contests"}


def fighter_name(col: Column) -> Column:
    """A name stripped of Unicode white space, NULL when empty."""
    s = strip_unicode(col)
    return F.when(s != "", s)


def fight_key(col: str = "fight_link") -> Column:
    return url_key(F.col(col))


def appearances(fights: DataFrame, *extra: str) -> DataFrame:
    """One row per (fight row, position): name, key, result, date and `extra`.

    Rows whose name is NULL or empty are left out.
    """
    sides = [
        F.struct(
            fighter_name(F.col(f"name_{i}")).alias("name"),
            F.lit(i).alias("position"),
            F.col(f"win_loss_{i}").alias("win_loss"),
            *[F.col(f"{e}_{i}").alias(e) for e in extra],
        )
        for i in (1, 2)
    ]
    return (
        fights.select(fight_key().alias("url_key"), "date", "fight_link", F.inline(F.array(*sides)))
        .filter(F.col("name").isNotNull())
    )


def fighter_records(fights: DataFrame) -> DataFrame:
    """Per fighter: distinct fights, wins, losses, draws, no contests, date span."""
    a = appearances(fights).withColumn("result", strip_unicode(F.col("win_loss")))
    per_fight = a.groupBy("name", "url_key").agg(
        *[F.bool_or(F.col("result") == k).alias(v) for k, v in RESULTS.items()],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_fight.groupBy("name").agg(
        F.count(F.lit(1)).alias("fights"),
        *[F.count_if(F.col(v)).cast("bigint").alias(v) for v in RESULTS.values()],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def referee_workload(fights: DataFrame) -> DataFrame:
    """Per referee: distinct fights, distinct (date, location) events, date span."""
    r = fights.select(
        fighter_name(F.col("referee")).alias("referee"),
        fight_key().alias("url_key"),
        "date",
        strip_unicode(F.col("location")).alias("location"),
    ).filter(F.col("referee").isNotNull())
    by_fight = r.groupBy("referee", "url_key").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    fights_per = by_fight.groupBy("referee").agg(
        F.count(F.lit(1)).alias("fights"), F.min("d0").alias("first_date"), F.max("d1").alias("last_date")
    )
    events_per = (
        r.filter(F.col("date").isNotNull())
        .select("referee", "date", "location")
        .distinct()
        .groupBy("referee")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return fights_per.join(events_per, "referee", "left").select(
        "referee",
        "fights",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        "first_date",
        "last_date",
    )


def method_breakdown(fights: DataFrame) -> DataFrame:
    """Fights per (year, method), with each method's share of its year."""
    m = fights.select(
        F.year("date").alias("year"), strip_unicode(F.col("method")).alias("method"), fight_key().alias("url_key")
    )
    per = m.distinct().groupBy("year", "method").agg(F.count(F.lit(1)).alias("fights"))
    years = m.select("year", "url_key").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("year_fights"))
    return per.join(years, per["year"].eqNullSafe(years["year"])).select(
        per["year"].cast("int").alias("year"),
        "method",
        "fights",
        (F.col("fights") / F.col("year_fights")).cast("double").alias("share"),
    )


def location_fights(fights: DataFrame) -> DataFrame:
    """Per location: distinct fights, distinct event dates, date span."""
    l = fights.select(strip_unicode(F.col("location")).alias("location"), fight_key().alias("url_key"), "date")
    per_fight = l.groupBy("location", "url_key").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    counts = per_fight.groupBy("location").agg(
        F.count(F.lit(1)).alias("fights"), F.min("d0").alias("first_date"), F.max("d1").alias("last_date")
    )
    dates = (
        l.filter(F.col("date").isNotNull())
        .select("location", "date")
        .distinct()
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("event_dates"))
    )
    return counts.join(dates, counts["location"].eqNullSafe(dates["location"]), "left").select(
        counts["location"],
        "fights",
        F.coalesce(F.col("event_dates"), F.lit(0)).cast("bigint").alias("event_dates"),
        "first_date",
        "last_date",
    )


def strike_accuracy(fights: DataFrame) -> DataFrame:
    """Per fighter: significant strikes landed and attempted, and accuracy."""
    a = appearances(fights, "sig_str").select("name", "url_key", "position", "sig_str").distinct()
    parsed = a.select(
        "name",
        "url_key",
        strike_landed(F.col("sig_str")).alias("landed"),
        strike_attempted(F.col("sig_str")).alias("attempted"),
    ).filter(F.col("landed").isNotNull())
    per_fight = parsed.groupBy("name", "url_key").agg(
        F.sum("landed").alias("landed"), F.sum("attempted").alias("attempted")
    )
    out = per_fight.groupBy("name").agg(
        F.count(F.lit(1)).alias("fights"),
        F.sum("landed").cast("bigint").alias("sig_landed"),
        F.sum("attempted").cast("bigint").alias("sig_attempted"),
    )
    return out.withColumn(
        "accuracy",
        F.when(F.col("sig_attempted") != 0, F.col("sig_landed") / F.col("sig_attempted")).cast("double"),
    )


def head_to_head(fights: DataFrame) -> DataFrame:
    """Pairs of fighters who met in at least two distinct fights."""
    n1, n2 = fighter_name(F.col("name_1")), fighter_name(F.col("name_2"))
    p = fights.select(
        F.least(n1, n2).alias("name_a"), F.greatest(n1, n2).alias("name_b"), fight_key().alias("url_key"), "date"
    ).filter(F.col("name_a").isNotNull() & F.col("name_b").isNotNull() & (F.col("name_a") != F.col("name_b")))
    per_fight = p.groupBy("name_a", "name_b", "url_key").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    return (
        per_fight.groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).alias("meetings"), F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))
        .filter(F.col("meetings") >= 2)
    )


def approx_distinct_fighters(fights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct fighter names per year, from mergeable HLL sketches.

    With 2^14 buckets the relative standard error is about 0.8%, so 5% is
    over six standard errors; small sets are kept as exact coupon lists, so
    counts up to a few hundred come out exact.
    """
    names = fights.select(
        F.year("date").cast("int").alias("year"),
        F.explode(F.array(fighter_name(F.col("name_1")), fighter_name(F.col("name_2")))).alias("name"),
    )
    return names.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_config_k)).cast("bigint").alias("fighters")
    )


def approx_strike_quantiles(fights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of total significant strikes per method."""
    v = fights.filter(
        F.col("total_sig_strikes_1").isNotNull() & F.col("total_sig_strikes_2").isNotNull()
    ).select(
        strip_unicode(F.col("method")).alias("method"),
        F.try_add(F.col("total_sig_strikes_1"), F.col("total_sig_strikes_2")).alias("v"),
    )
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return v.groupBy("method").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "method", "rows", F.get("q", 0).cast("bigint").alias("p50"), F.get("q", 1).cast("bigint").alias("p90")
    )


def duplicate_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Fights exported more than once: lines, distinct lines, cleaned rows."""
    from fightlake.functions.text import nullify

    cols = raw.columns
    keyed = raw.filter(nullify(F.col("fight_link")).isNotNull()).withColumn("url_key", fight_key())
    per_line = keyed.groupBy("url_key", *cols).agg(F.count(F.lit(1)).alias("n"))
    lines = (
        per_line.groupBy("url_key")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .filter(F.col("lines") > 1)
    )
    kept = cleaned.select(fight_key().alias("url_key")).groupBy("url_key").agg(F.count(F.lit(1)).alias("cleaned_rows"))
    return lines.join(kept, "url_key", "left").select(
        "url_key", "lines", "distinct_lines", F.coalesce(F.col("cleaned_rows"), F.lit(0)).cast("bigint").alias("cleaned_rows")
    )


def differing_columns(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: rows, and the columns whose values are not all equal.

    Two rows agree on a column when both are NULL or both hold the same
    value; min and max per column decide it in one aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.min(F.col(c)).alias(f"lo{i}"),
            F.max(F.col(c)).alias(f"hi{i}"),
            F.count(F.col(c)).alias(f"n{i}"),
        ]
    g = df.groupBy(key).agg(*aggs)
    flags = [
        F.when(
            (F.col(f"lo{i}") != F.col(f"hi{i}")) | ((F.col(f"n{i}") > 0) & (F.col(f"n{i}") < F.col("rows"))),
            F.lit(c),
        )
        for i, c in enumerate(columns)
    ]
    return g.select(key, "rows", F.array_sort(F.array_compact(F.array(*flags))).alias("columns_differing"))


def fight_link_conflicts(cleaned: DataFrame) -> DataFrame:
    """Fights whose cleaned rows still disagree, naming the differing columns."""
    keyed = cleaned.withColumn("url_key", fight_key())
    return differing_columns(keyed, "url_key", cleaned.columns).filter(F.col("rows") >= 2)


# -- reference SQL (DuckDB, over a view named fight_stats_raw) ----------------

_WRANGLED = f"WITH wrangled AS ({WRANGLE_FIGHTS_SQL})"
_KEY = Q.url_key("fight_link")
_SIDES = " UNION ALL ".join(
    f"SELECT {Q.name(f'name_{i}')} AS name, {_KEY} AS k, {Q.strip_u(f'win_loss_{i}')} AS r, date, {i} AS pos, sig_str_{i} AS sig_str FROM wrangled"
    for i in (1, 2)
)

FIGHTER_RECORDS_SQL = (
    f"{_WRANGLED}, a AS ({_SIDES}) SELECT name, count(DISTINCT k) AS fights, "
    + ", ".join(f"count(DISTINCT CASE WHEN r = '{k}' THEN k END) AS {v}" for k, v in RESULTS.items())
    + ", min(date) AS first_date, max(date) AS last_date FROM a WHERE name IS NOT NULL GROUP BY name"
)

REFEREE_WORKLOAD_SQL = (
    f"{_WRANGLED}, r AS (SELECT {Q.name('referee')} AS referee, {_KEY} AS k, date, {Q.strip_u('location')} AS loc FROM wrangled) "
    "SELECT referee, count(DISTINCT k) AS fights, count(DISTINCT CASE WHEN date IS NOT NULL THEN {'d': date, 'l': loc} END) AS events, "
    "min(date) AS first_date, max(date) AS last_date FROM r WHERE referee IS NOT NULL GROUP BY referee"
)

METHOD_BREAKDOWN_SQL = (
    f"{_WRANGLED}, m AS (SELECT CAST(year(date) AS INTEGER) AS year, {Q.strip_u('method')} AS method, {_KEY} AS k FROM wrangled), "
    "per AS (SELECT year, method, count(DISTINCT k) AS fights FROM m GROUP BY year, method), "
    "yr AS (SELECT year, count(DISTINCT k) AS n FROM m GROUP BY year) "
    "SELECT per.year, per.method, per.fights, per.fights / yr.n AS share FROM per JOIN yr ON per.year IS NOT DISTINCT FROM yr.year"
)

LOCATION_FIGHTS_SQL = (
    f"{_WRANGLED}, l AS (SELECT {Q.strip_u('location')} AS location, {_KEY} AS k, date FROM wrangled) "
    "SELECT location, count(DISTINCT k) AS fights, count(DISTINCT date) AS event_dates, min(date) AS first_date, "
    "max(date) AS last_date FROM l GROUP BY location"
)

STRIKE_ACCURACY_SQL = (
    f"{_WRANGLED}, a AS (SELECT DISTINCT name, k, pos, sig_str FROM ({_SIDES}) WHERE name IS NOT NULL), "
    f"p AS (SELECT name, k, {Q.strike('sig_str', 1)} AS landed, {Q.strike('sig_str', 2)} AS attempted FROM a) "
    "SELECT name, count(DISTINCT k) AS fights, sum(landed) AS sig_landed, sum(attempted) AS sig_attempted, "
    "CASE WHEN sum(attempted) <> 0 THEN sum(landed) / sum(attempted) END AS accuracy "
    "FROM p WHERE landed IS NOT NULL GROUP BY name"
)

HEAD_TO_HEAD_SQL = (
    f"{_WRANGLED}, p AS (SELECT least({Q.name('name_1')}, {Q.name('name_2')}) AS name_a, "
    f"greatest({Q.name('name_1')}, {Q.name('name_2')}) AS name_b, {_KEY} AS k, date FROM wrangled) "
    "SELECT name_a, name_b, count(DISTINCT k) AS meetings, min(date) AS first_date, max(date) AS last_date FROM p "
    "WHERE name_a IS NOT NULL AND name_b IS NOT NULL AND name_a <> name_b GROUP BY name_a, name_b HAVING count(DISTINCT k) >= 2"
)

DUPLICATE_REPORT_SQL = (
    f"{_WRANGLED}, r AS (SELECT *, {_KEY} AS k FROM fight_stats_raw WHERE {Q.nullify('fight_link')} IS NOT NULL), "
    "lines AS (SELECT k, count(*) AS lines FROM r GROUP BY k HAVING count(*) > 1), "
    "dl AS (SELECT k, count(*) AS distinct_lines FROM (SELECT DISTINCT * FROM r) GROUP BY k), "
    f"cr AS (SELECT {_KEY} AS k, count(*) AS c FROM wrangled GROUP BY 1) "
    "SELECT lines.k AS url_key, lines.lines, dl.distinct_lines, coalesce(cr.c, 0) AS cleaned_rows "
    "FROM lines JOIN dl USING (k) LEFT JOIN cr USING (k)"
)


def _conflicts_sql() -> str:
    from fightlake.plans.wrangle import FEATURES
    from fightlake.sources.tables import EXPORT_COLUMNS

    cols = EXPORT_COLUMNS + list(FEATURES)
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END" for c in cols
    )
    return (
        f"{_WRANGLED} SELECT {_KEY} AS url_key, count(*) AS rows, "
        f"list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS columns_differing "
        "FROM wrangled GROUP BY 1 HAVING count(*) >= 2"
    )


FIGHT_LINK_CONFLICTS_SQL = _conflicts_sql()


def referee_method_mix(fights: DataFrame) -> DataFrame:
    """Per referee and result method: distinct fights and their share of the referee's fights.

    Referee and method are stripped of Unicode white space; a NULL method is
    its own group. A fight whose lines disagree on method counts under each.
    """
    r = fights.select(
        fighter_name(F.col("referee")).alias("referee"),
        strip_unicode(F.col("method")).alias("method"),
        fight_key().alias("url_key"),
    ).filter(F.col("referee").isNotNull())
    per = r.distinct().groupBy("referee", "method").agg(F.count(F.lit(1)).alias("fights"))
    total = r.select("referee", "url_key").distinct().groupBy("referee").agg(F.count(F.lit(1)).alias("referee_fights"))
    return per.join(total, "referee").select(
        "referee", "method", "fights", (F.col("fights") / F.col("referee_fights")).cast("double").alias("share")
    )


def finish_rounds(fights: DataFrame) -> DataFrame:
    """Per result method and final round: distinct fights ending there.

    Method stripped of Unicode white space (NULL its own group); round is the
    cleaned integer round.
    """
    m = fights.select(
        strip_unicode(F.col("method")).alias("method"), F.col("round"), fight_key().alias("url_key")
    ).distinct()
    return m.groupBy("method", "round").agg(F.count(F.lit(1)).alias("fights"))


REFEREE_METHOD_MIX_SQL = (
    f"{_WRANGLED}, r AS (SELECT DISTINCT {Q.name('referee')} AS referee, {Q.strip_u('method')} AS method, {_KEY} AS k "
    "FROM wrangled WHERE {nonempty}), per AS (SELECT referee, method, count(*) AS fights FROM r GROUP BY ALL), "
    "tot AS (SELECT referee, count(DISTINCT k) AS n FROM r GROUP BY referee) "
    "SELECT per.referee, per.method, per.fights, per.fights / tot.n AS share FROM per JOIN tot USING (referee)"
).replace("{nonempty}", f"{Q.name('referee')} IS NOT NULL")

FINISH_ROUNDS_SQL = (
    f"{_WRANGLED} SELECT method, round, count(*) AS fights FROM (SELECT DISTINCT {Q.strip_u('method')} AS method, "
    f"round, {_KEY} AS k FROM wrangled) GROUP BY method, round"
)
