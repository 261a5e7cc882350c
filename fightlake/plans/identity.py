"""Which of the site's fighters a name in the fight records means."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions import names as N
from fightlake.functions.urls import url_key
from fightlake.plans.crawl import Crawl, page_facts
from fightlake.plans.matchups import fighter_key
from fightlake.plans.profiles import FIGHTER_SPECS, profiles
from fightlake.session import materialize

cloudpickle.register_pickle_by_value(N)


def _normal_names(rows: DataFrame) -> DataFrame:
    """(name, normal_name) of every distinct name; names alike but for case, spacing or Unicode form share the second."""
    normal = F.pandas_udf(N.normal_name_series, "string")
    names = rows.select("name").filter(F.col("name").isNotNull()).distinct()
    return names.withColumn("normal_name", normal("name")).filter("normal_name <> ''")


def scraped_names(crawl: Crawl) -> DataFrame:
    """(fight_link, position, name, fighter_key) as the kept fight pages link them."""
    sides = [
        F.struct(F.lit(i).alias("position"), F.col(f"name_{i}").alias("name"), fighter_key(i).alias("fighter_key")) for i in (1, 2)
    ]
    return crawl.fights_with_fighters.select("fight_link", F.inline(F.array(*sides))).filter("fighter_key is not null")


def identify_fighters(master: DataFrame, crawl: Crawl, fighter_pages: DataFrame) -> DataFrame:
    """One row per fight and named position with the fighter's URL key, if it is certain.

    The link beside the same name on the fight's own page decides first, then a
    name that only one known fighter bears. A name that several share is never
    guessed. `candidates` counts the fighters known by the name.
    """
    linked = materialize(scraped_names(crawl), "linked-names")
    profiled = profiles(page_facts(fighter_pages, FIGHTER_SPECS)).select("name", "fighter_key")
    known = materialize(profiled.unionByName(linked.select("name", "fighter_key")).distinct(), "known-names")
    sides = [F.struct(F.lit(i).alias("position"), F.col(f"name_{i}").alias("name")) for i in (1, 2)]
    rows = materialize(master.select("fight_link", F.inline(F.array(*sides))).filter("name is not null"), "named-positions")
    normal = materialize(_normal_names(rows.select("name").unionByName(known.select("name"))), "normal-names")

    keys = known.join(normal, "name").groupBy("normal_name", "fighter_key").agg(F.lit(1).alias("one"))
    bearers = keys.groupBy("normal_name").agg(F.count("one").alias("candidates"), F.min("fighter_key").alias("only"))
    by_name = normal.join(bearers, "normal_name", "left")
    on_page = linked.join(normal, "name").select(
        url_key(F.col("fight_link")).alias("fight_link"), "position", F.col("normal_name").alias("page_name"), F.col("fighter_key").alias("page_key")
    )
    same = F.col("page_name") == F.col("normal_name")
    single = F.col("candidates") == 1
    return (
        rows.join(by_name, "name", "left")
        .join(on_page, ["fight_link", "position"], "left")
        .select(
            "fight_link",
            "position",
            "name",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.when(same, F.col("page_key")).when(single, F.col("only")).alias("fighter_key"),
            F.when(same, "page").when(single, "name").alias("matched_by"),
        )
    )
