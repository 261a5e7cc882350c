"""One cleaned row per fight from the fresh scrape and the archive together.

The scrape is trusted first and the archive fills its gaps. The archive may
hold many lines of a fight that disagree, also about which fighter comes
first; then the most frequent value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import NA_TOKENS
from fightlake.functions.urls import url_key
from fightlake.functions.values import parse_event_date
from fightlake.operators.clean import nullify_tokens, strip_strings
from fightlake.plans.wrangle import clean_lines
from fightlake.session import materialize
from fightlake.sources.tables import EXPORT_COLUMNS

NAMES = ["name_1", "name_2"]
VALUES = [c for c in EXPORT_COLUMNS if c not in ("fight_link", *NAMES)]


def present_values(lines: DataFrame) -> DataFrame:
    """Stripped lines by URL key, with NULL for whatever says nothing.

    That is every missing-value token, the placeholder '--', the referee
    'Unknown' and dates that cannot be read. Other dates become yyyy-MM-dd.
    """
    df = nullify_tokens(strip_strings(lines), (*NA_TOKENS, "--")).filter(F.col("fight_link").isNotNull())
    return df.withColumns(
        {
            "referee": F.when(F.col("referee") != "Unknown", F.col("referee")),
            "date": parse_event_date(F.col("date")).cast("date").cast("string"),
            "url_key": url_key(F.col("fight_link")),
        }
    ).drop("fight_link")


def _pair() -> Column:
    """Both names as one value, NULL unless both are present."""
    return F.when(F.col("name_1").isNotNull() & F.col("name_2").isNotNull(), F.struct(*NAMES))


def _swapped(column: str) -> str:
    """The same column of the other fighter."""
    return column[:-1] + {"1": "2", "2": "1"}[column[-1]] if column[-2:] in ("_1", "_2") else column


def _archived_fights(lines: DataFrame) -> DataFrame:
    """(url_key, agreed, pair): whether all lines of a fight say the same, and the pair of one of them."""
    line = F.struct("pair", *VALUES)
    digest = F.unhex(F.md5(F.to_json(line, {"ignoreNullFields": "false"})))
    return (
        lines.select("url_key", "pair", digest.alias("digest"))
        .groupBy("url_key")
        .agg(F.first("pair").alias("pair"), F.min("digest").alias("least"), F.max("digest").alias("greatest"))
        .select("url_key", (F.col("least") == F.col("greatest")).alias("agreed"), "pair")
    )


def _counted_values(lines: DataFrame) -> DataFrame:
    """How many lines of a fight and pair of names hold each value of each column.

    A row with the column 'line' counts the lines themselves.
    """
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in VALUES]
    whole = F.struct(F.lit("line").alias("column"), F.lit("").alias("value"))
    return (
        lines.select("url_key", "pair", F.inline(F.array(whole, *cells)))
        .filter(F.col("value").isNotNull())
        .groupBy("url_key", "pair", "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _most_frequent(value: Column) -> Column:
    """The value with most lines; of several, the smallest."""
    return F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), value.alias("value"))))["value"]


def fight_master(scraped: DataFrame, archive: DataFrame, max_broadcast_fights: int = 1_000_000) -> DataFrame:
    """One cleaned row per URL key of a fight link, scraped values before archived ones.

    The names are chosen first, as a pair. Archive lines that name the same two
    fighters the other way round count with their columns swapped and without
    details, whose text depends on the order. Gaps that neither source fills are
    treated as the cleaning job treats them.

    `scraped` has one row per URL key. Values are counted only for fights whose
    lines differ; the others keep their line whole. Up to `max_broadcast_fights`
    keys of such fights go to every task, so that no other line is moved to find
    theirs. A fight with a great many lines is counted in many tasks: each step
    before the last groups by value as well.

    Whole lines are moved once, and only for the columns that are read.
    """
    fresh = materialize(present_values(scraped).withColumn("pair", _pair()), "fresh-fights")
    lines = materialize(present_values(archive).withColumn("pair", _pair()), "archived-lines")
    fights = materialize(_archived_fights(lines), "archived-fights")
    agreed = fights.filter("agreed")
    keys = fights.filter("NOT agreed").select("url_key")
    disputed = F.broadcast(keys) if keys.count() <= max_broadcast_fights else keys
    counted = materialize(_counted_values(lines.join(disputed, "url_key", "left_semi")), "archived-values")
    archived_pairs = counted.filter("column = 'line'").groupBy("url_key").agg(_most_frequent(F.col("pair")).alias("archived"))
    pairs = materialize(
        fresh.select("url_key", "pair")
        .join(archived_pairs.unionByName(agreed.select("url_key", F.col("pair").alias("archived"))), "url_key", "full_outer")
        .select("url_key", F.coalesce("pair", "archived").alias("chosen")),
        "fighter-pairs",
    )

    one, two = F.col("chosen.name_1"), F.col("chosen.name_2")
    reversed_pair = F.coalesce((F.col("pair.name_1") == two) & (F.col("pair.name_2") == one) & (one != two), F.lit(False))
    other = F.create_map(*[F.lit(c) for v in VALUES for c in (v, _swapped(v))])
    # Stored, so that the values of a hot fight are dealt anew by value.
    turned = materialize(
        counted.filter("column <> 'line'")
        .join(pairs, "url_key")
        .filter(~(reversed_pair & (F.col("column") == "details")))
        .select("url_key", F.when(reversed_pair, other[F.col("column")]).otherwise(F.col("column")).alias("column"), "value", "n"),
        "turned-values",
    )
    totals = turned.groupBy("url_key", "column", "value").agg(F.sum("n").alias("n"))
    settled = totals.groupBy("url_key").agg(*[_most_frequent(F.when(F.col("column") == c, F.col("value"))).alias(f"settled_{c}") for c in VALUES])
    # Only whole lines still have their own pair, and are turned below.
    whole = lines.join(disputed, "url_key", "left_anti").groupBy("url_key").agg(F.first("pair").alias("pair"), *[F.first(c).alias(f"whole_{c}") for c in VALUES])
    merged = pairs.join(fresh.drop("pair", *NAMES), "url_key", "left").join(whole, "url_key", "left").join(settled, "url_key", "left")

    def from_archive(c: str) -> Column:
        swapped = F.lit(None) if c == "details" else F.col(f"whole_{_swapped(c)}")
        return F.coalesce(F.when(reversed_pair, swapped).otherwise(F.col(f"whole_{c}")), f"settled_{c}")

    chosen = {"fight_link": F.col("url_key"), "name_1": one, "name_2": two} | {
        c: F.coalesce(F.col(c), from_archive(c)) if c in fresh.columns else from_archive(c) for c in VALUES
    }
    return clean_lines(merged.select(*[chosen[c].alias(c) for c in EXPORT_COLUMNS]))
