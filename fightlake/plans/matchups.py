"""Both fighters of a fight side by side, as they were before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.functions.urls import resolve_url, strip_link, url_key
from fightlake.functions.values import parse_event_date
from fightlake.operators.ordered import store_in_order, with_context
from fightlake.plans.crawl import Crawl
from fightlake.session import materialize

PROFILE_COLUMNS = ["height_in", "reach_in", "stance", "born"]

# Attributes of a fighter that may decide a fight, and their matchup columns.
ATTRIBUTES = {"height": "height_in", "reach": "reach_in", "age": "age", "experience": "prior_fights"}


def fighter_key(position: int) -> Column:
    """URL key of the fighter linked at a position, 1 or 2, of a kept fight's page."""
    return url_key(resolve_url(strip_link(F.get("fighter_hrefs", position - 1)), F.col("fight_link")))


def fight_sides(crawl: Crawl) -> DataFrame:
    """Kept fights with their date, results and both fighters' URL keys."""
    keys = [fighter_key(i).alias(f"fighter_key_{i}") for i in (1, 2)]
    return crawl.fights_with_fighters.select(
        "fight_link", parse_event_date(F.col("date")).alias("event_date"), "win_loss_1", "win_loss_2", *keys
    )


def records_before(sides: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per fighter and date of a fight, the fights and wins on strictly earlier dates.

    Fights are summed per fighter and day first. The running totals are taken
    over ranges of these days, so a fighter with a great many is split.
    """

    def side(key: Column, won: Column) -> Column:
        return F.struct(key.alias("fighter_key"), F.coalesce(won, F.lit(False)).cast("bigint").alias("wins"))

    k1, k2 = F.col("fighter_key_1"), F.col("fighter_key_2")
    w1, w2 = F.col("win_loss_1").eqNullSafe("W"), F.col("win_loss_2").eqNullSafe("W")
    # A page can name a fighter at both positions; the fight counts once.
    both = F.when(k1 == k2, F.array(side(k1, w1 | w2))).otherwise(F.array(side(k1, w1), side(k2, w2)))
    days = (
        sides.filter(F.col("event_date").isNotNull())
        .select("event_date", F.inline(both))
        .filter(F.col("fighter_key").isNotNull())
        .groupBy("fighter_key", "event_date")
        .agg(F.count(F.lit(1)).alias("fights"), F.sum("wins").alias("wins"))
    )
    key, order = "fighter_key", ["event_date"]
    stored = store_in_order(days, key, order, "fighter-days", ranges)
    return with_context(stored, key, order, totals=["fights", "wins"]).select(
        key, *order, F.col("earlier_fights").alias("prior_fights"), F.col("earlier_wins").alias("prior_wins")
    )


def _years(born: Column, day: Column) -> Column:
    """Whole years completed from one date to another."""
    early = F.struct(F.month(day), F.day(day)) < F.struct(F.month(born), F.day(born))
    return (F.year(day) - F.year(born) - early.cast("int")).cast("bigint")


def fight_matchups(crawl: Crawl, profiles: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per kept fight with both fighters' size, stance, age and earlier record.

    `profiles` has one row per fighter_key. Unknown fighters, undated fights and
    missing values give NULL and never drop a fight.
    """
    sides = materialize(fight_sides(crawl), "fight-sides")
    before = materialize(records_before(sides, ranges), "fighter-records")
    out = sides
    for i in (1, 2):
        key = f"fighter_key_{i}"
        record = before.select(F.col("fighter_key").alias(key), "event_date", *[F.col(c).alias(f"{c}_{i}") for c in ("prior_fights", "prior_wins")])
        profile = profiles.select(F.col("fighter_key").alias(key), *[F.col(c).alias(f"{c}_{i}") for c in PROFILE_COLUMNS])
        out = out.join(record, [key, "event_date"], "left").join(profile, key, "left")
        out = out.withColumn(f"age_{i}", _years(F.col(f"born_{i}"), F.col("event_date")))
    names = ["fighter_key", "height_in", "reach_in", "stance", "age", "prior_fights", "prior_wins"]
    return out.select("fight_link", "event_date", "win_loss_1", "win_loss_2", *[f"{c}_{i}" for i in (1, 2) for c in names])


def physical_advantage(matchups: DataFrame) -> DataFrame:
    """How often the fighter with the greater value won, per attribute and difference.

    Only decided fights count, and of those the ones where both values are
    known and differ.
    """
    first_won = (F.col("win_loss_1") == "W") & (F.col("win_loss_2") == "L")
    second_won = (F.col("win_loss_1") == "L") & (F.col("win_loss_2") == "W")
    gaps = [
        F.struct(F.lit(name).alias("attribute"), (F.col(f"{c}_1") - F.col(f"{c}_2")).alias("gap"))
        for name, c in ATTRIBUTES.items()
    ]
    decided = matchups.filter(first_won | second_won).select(first_won.alias("first_won"), F.inline(F.array(*gaps)))
    greater_won = (F.col("gap") > 0) == F.col("first_won")
    return (
        decided.filter(F.col("gap") != 0)
        .groupBy("attribute", F.abs("gap").alias("difference"))
        .agg(F.count(F.lit(1)).alias("fights"), F.count_if(greater_won).alias("wins"))
        .withColumn("win_share", F.col("wins") / F.col("fights"))
    )
