"""Judges' scorecards, as decision details list them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import strip_unicode
from fightlake.plans.archive import fight_key

# A judge's name, the points of both fighters and a full stop: 'Ann Lee 29 - 28.'
SCORECARD = r"(?sU)(\S.*?)\s+([0-9]+) - ([0-9]+)\."


def judge_dissent(cleaned: DataFrame) -> DataFrame:
    """How often each judge scored a fight against most of its panel.

    Details count once for each fight that has them, and only if they hold
    nothing but scorecards. A panel without a majority has no choice that a
    judge could differ from.
    """
    details = (
        cleaned.filter(strip_unicode(F.col("method")).startswith("Decision"))
        .select(fight_key().alias("url_key"), strip_unicode(F.col("details")).alias("details"))
        .distinct()
        .filter((F.col("details") != "") & (strip_unicode(F.regexp_replace("details", SCORECARD, "")) == ""))
    )
    names, first, second = (F.regexp_extract_all("details", F.lit(SCORECARD), F.lit(i)) for i in (1, 2, 3))
    cards = F.transform(
        F.arrays_zip(names.alias("judge"), first.alias("first"), second.alias("second")),
        lambda c: F.struct(
            strip_unicode(c["judge"]).alias("judge"),
            F.signum(c["first"].cast("double") - c["second"].cast("double")).alias("choice"),
        ),
    )
    choices = F.col("cards.choice")
    majority = [
        F.when(2 * (F.size(choices) - F.size(F.array_remove(choices, v))) > F.size(choices), F.lit(v)) for v in (-1.0, 0.0, 1.0)
    ]
    scored = details.select("url_key", cards.alias("cards")).select("url_key", F.coalesce(*majority).alias("panel"), F.inline("cards"))
    return (
        scored.groupBy("judge", "url_key")
        .agg(F.count(F.lit(1)).alias("cards"), F.count_if(F.col("choice") != F.col("panel")).alias("against"))
        .groupBy("judge")
        .agg(F.count(F.lit(1)).alias("fights"), F.sum("cards").alias("scorecards"), F.sum("against").alias("dissents"))
        .withColumn("dissent_share", F.col("dissents") / F.col("scorecards"))
    )
