"""Fighter profiles: the crawl's next level, from fight pages to fighter pages.

A fighter page lists size, stance and birth date as items with a label each.
Pages leave items out or turn their order around, so a value is found by the
text of its label, never by its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import strip_unicode
from fightlake.functions.values import parse_event_date
from fightlake.operators import links as L
from fightlake.plans.crawl import Crawl, page_facts

ITEM = "li.b-list__box-list-item"

FIGHTER_SPECS = [
    ("names", None, "span.b-content__title-highlight", "content"),
    ("nicknames", None, "p.b-content__Nickname", "content"),
    ("labels", None, ITEM, "label i"),
    ("beside_labels", None, ITEM, "beside i"),
]

HEIGHT = r"^([0-9]+)'\s*([0-9]+)\"$"
WEIGHT = r"^([0-9]+) *lbs\.?$"
REACH = r"^([0-9]+)\"$"


def fighter_links(crawl: Crawl) -> DataFrame:
    """Every fighter link of the kept fight pages: (fight_link, pos, href, url, url_key)."""
    links = crawl.kept_pages.select("page_url", F.posexplode("fighter_hrefs").alias("pos", "href"))
    return L.resolve_links(links, base="page_url").select(
        F.col("page_url").alias("fight_link"), "pos", "href", F.col("resolved").alias("url"), "url_key"
    )


def followed_fighters(crawl: Crawl, fighter_pages: DataFrame) -> DataFrame:
    """Parsed stored pages of the linked fighters, one per URL key however often it is linked."""
    pages = page_facts(fighter_pages, FIGHTER_SPECS)
    return pages.join(fighter_links(crawl).select("url_key").distinct(), "url_key", "left_semi")


def _present(text: Column) -> Column:
    """Text without white space around it; NULL if nothing or a placeholder is left."""
    stripped = strip_unicode(text)
    return F.when((stripped != "") & (stripped != "--"), stripped)


def _labelled(label: str) -> Column:
    """The text beside the first item label that reads `label`."""
    items = F.arrays_zip("labels", "beside_labels")
    found = F.filter(items, lambda item: strip_unicode(item["labels"]) == label)
    return _present(F.get(found, 0)["beside_labels"])


def _number(text: Column, pattern: str, group: int = 1) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group).try_cast("bigint"))


def _name() -> Column:
    return _present(F.get("names", 0))


def profiles(followed: DataFrame) -> DataFrame:
    """One typed profile per followed fighter page that names its fighter.

    Missing items, placeholders and values in other forms give NULL.
    """
    texts = followed.select(
        F.col("url_key").alias("fighter_key"),
        F.col("url").alias("fighter_url"),
        _name().alias("name"),
        _present(F.get("nicknames", 0)).alias("nickname"),
        _labelled("Height:").alias("height"),
        _labelled("Weight:").alias("weight"),
        _labelled("Reach:").alias("reach"),
        _labelled("Stance:").alias("stance"),
        _labelled("DOB:").alias("dob"),
    ).filter(F.col("name").isNotNull())
    height, weight, reach = F.col("height"), F.col("weight"), F.col("reach")
    inches = F.try_add(F.try_multiply(_number(height, HEIGHT), F.lit(12).cast("bigint")), _number(height, HEIGHT, 2))
    return texts.select(
        "fighter_key",
        "fighter_url",
        "name",
        "nickname",
        inches.alias("height_in"),
        _number(weight, WEIGHT).alias("weight_lb"),
        _number(reach, REACH).alias("reach_in"),
        "stance",
        parse_event_date(F.col("dob")).alias("born"),
    )


def profile_rejects(followed: DataFrame) -> DataFrame:
    """(url, stage, field) for each followed fighter page without a name."""
    return followed.filter(_name().isNull()).select("url", F.lit("fighter").alias("stage"), F.lit("name").alias("field"))
