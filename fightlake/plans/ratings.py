"""Fighter ratings by replaying results in date order, in rating periods.

An exact fight-by-fight replay is sequential over the whole fighter graph,
so it would have to pass every result through one task. Ratings are
instead replayed in periods (calendar years by default), as rating systems
with rating periods do: within a period every fight updates both fighters
from their ratings at the start of the period (the Elo expectation
1 / (1 + 10^((r_b - r_a) / 400)), a win scoring 1, a draw 0.5, a loss 0,
no contests skipped), and the summed changes are applied at the period's
end. Each period is one distributed round of joins and aggregates; fights
are written partitioned by period so a round reads only its own partition,
and the rating table is written under the checkpoint folder after each
round.

The fight table is the archive merged with the fresh scrape (scraped rows
replace archived lines of the same fight), cleaned, with one result per
fight key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import strip_unicode
from fightlake.functions.urls import url_key
from fightlake.plans.archive import fighter_name
from fightlake.session import materialize, scratch_path

START = 1500.0
K_FACTOR = 32.0
SCORES = {"W": 1.0, "D": 0.5, "L": 0.0}


def results(cleaned: DataFrame) -> DataFrame:
    """One dated, scored result per fight key, names stripped."""
    r1 = strip_unicode(F.col("win_loss_1"))
    score = F.when(r1 == "W", F.lit(1.0)).when(r1 == "D", F.lit(0.5)).when(r1 == "L", F.lit(0.0))
    rows = cleaned.select(
        url_key(F.col("fight_link")).alias("url_key"),
        "date",
        fighter_name(F.col("name_1")).alias("a"),
        fighter_name(F.col("name_2")).alias("b"),
        score.alias("score_a"),
    ).filter(
        F.col("date").isNotNull()
        & F.col("a").isNotNull()
        & F.col("b").isNotNull()
        & (F.col("a") != F.col("b"))
        & F.col("score_a").isNotNull()
    )
    one = F.min_by(F.struct("date", "a", "b", "score_a"), F.struct("date", "a", "b", "score_a")).alias("r")
    return rows.groupBy("url_key").agg(one).select("url_key", "r.date", "r.a", "r.b", "r.score_a")


def fighter_ratings(cleaned: DataFrame, period: str = "year", k: float = K_FACTOR, start: float = START) -> DataFrame:
    """Ratings after replaying every result period by period.

    Returns (name, rating, fights, first_date, last_date).
    """
    spark = cleaned.sparkSession
    unit = {"year": "yyyy", "month": "yyyy-MM"}[period]
    res = results(cleaned).withColumn("period", F.date_format("date", unit))
    path = scratch_path(spark, "rating-results")
    res.write.partitionBy("period").parquet(path)
    res = spark.read.parquet(path)
    periods = [r.period for r in res.select("period").distinct().orderBy("period").collect()]

    ratings = spark.createDataFrame([], "name string, rating double, fights bigint, first_date timestamp_ntz, last_date timestamp_ntz")
    for p in periods:
        fights = res.filter(F.col("period") == p)
        ra = ratings.select(F.col("name").alias("a"), F.col("rating").alias("ra"))
        rb = ratings.select(F.col("name").alias("b"), F.col("rating").alias("rb"))
        # Merged where they lie: a broadcast would pass the ratings through the driver in every period.
        j = fights.join(ra.hint("merge"), "a", "left").join(rb.hint("merge"), "b", "left").select(
            "a", "b", "score_a", "date",
            F.coalesce("ra", F.lit(start)).alias("ra"),
            F.coalesce("rb", F.lit(start)).alias("rb"),
        )
        expect_a = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("rb") - F.col("ra")) / F.lit(400.0)))
        j = j.withColumn("da", F.lit(k) * (F.col("score_a") - expect_a))
        sides = F.array(
            F.struct(F.col("a").alias("name"), F.col("da").alias("d")),
            F.struct(F.col("b").alias("name"), (-F.col("da")).alias("d")),
        )
        deltas = (
            j.select("date", F.inline(sides))
            .groupBy("name")
            .agg(F.sum("d").alias("d"), F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1"))
        )
        ratings = materialize(
            ratings.join(deltas, "name", "full_outer").select(
                "name",
                (F.coalesce("rating", F.lit(start)) + F.coalesce("d", F.lit(0.0))).alias("rating"),
                (F.coalesce("fights", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("fights"),
                F.coalesce("first_date", "d0").alias("first_date"),
                F.coalesce("d1", "last_date").alias("last_date"),
            ),
            "ratings",
        )
    return ratings
