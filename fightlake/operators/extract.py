"""Extraction of links and text fields from stored pages.

Each page is parsed once, inside an Arrow task (`mapInArrow`), and every
selector list the crawl needs comes out of that one pass as an
`array<string>` column. Indexing, validation and trimming then run as native
Spark expressions. The html column is dropped by the parse, so page bodies
never reach a shuffle.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fightlake.functions import markup
from fightlake.llm.arrays import pass_small_batches
from fightlake.session import spread

# Ship the parser to the Python workers by value, so they need not import
# this package.
cloudpickle.register_pickle_by_value(markup)

# Selectors of the statistics site, as the scraper uses them.
EVENT_LINK = "a.b-link.b-link_style_black"
FIGHT_LINK = "a.b-flag.b-flag_style_green"
EVENT_DATE = "li.b-list__box-list-item:nth-child(1)"
EVENT_LOCATION = "li.b-list__box-list-item:nth-child(2)"
PERSON = "div.b-fight-details__person"
CONTENT = "div.b-fight-details__content"
FIGHTER_LINK = "div.b-fight-details__person h3 > a"
TOTALS = "body > section > div > div > section:nth-child(4) > table > tbody"

# Fight-page fields: (name, scope, selector); each yields its ::text nodes.
FIGHT_FIELDS = [
    ("win_loss", PERSON, "i.b-fight-details__person-status"),
    ("name", PERSON, "h3 > a"),
    ("stage_name", PERSON, "p.b-fight-details__person-title"),
    ("method", CONTENT, "p:nth-child(1) > i.b-fight-details__text-item_first > i:nth-child(2)"),
    ("round", CONTENT, "p:nth-child(1) > i:nth-child(2)"),
    ("time", CONTENT, "p:nth-child(1) > i:nth-child(3)"),
    ("time_format", CONTENT, "p:nth-child(1) > i:nth-child(4)"),
    ("referee", CONTENT, "p:nth-child(1) > i:nth-child(5) > span"),
    ("details", CONTENT, "p:nth-child(2)"),
    ("kd", TOTALS, "td:nth-child(2) p"),
    ("sig_str", TOTALS, "td:nth-child(3) p"),
    ("total_str", TOTALS, "td:nth-child(5) p"),
]
FIELD_NAMES = [f[0] for f in FIGHT_FIELDS]

# Fields with two items per page: one per fighter position.
PAIR_FIELDS = ["win_loss", "name", "stage_name", "kd", "sig_str", "total_str"]
# Fields taken as the second text node (the first is the blank before the label).
SECOND_NODE_FIELDS = ["round", "time", "time_format", "details"]
REQUIRED_FIELDS = ["win_loss", "name", "stage_name", "round", "time", "time_format", "details", "kd", "sig_str", "total_str"]

# Everything the crawl reads from a page, in one parse.
PAGE_SPECS = [
    ("event_hrefs", None, EVENT_LINK, "@href"),
    ("fight_hrefs", None, FIGHT_LINK, "@href"),
    ("date_nodes", None, EVENT_DATE, "text"),
    ("location_nodes", None, EVENT_LOCATION, "text"),
    ("fighter_hrefs", None, FIGHTER_LINK, "@href"),
] + [(name, scope, sel, "text") for name, scope, sel in FIGHT_FIELDS]


def parse_pages(pages: DataFrame, specs=PAGE_SPECS, html_col: str = "html") -> DataFrame:
    """Replace the html column by one array<string> column per spec.

    A spec is (name, scope selector or None, selector, what to list); see
    `markup.batch_extractor`.
    """
    pass_small_batches(pages.sparkSession)
    keep = [c for c in pages.columns if c != html_col]
    fields = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType(fields + [T.StructField(s[0], T.ArrayType(T.StringType())) for s in specs])
    fn = markup.batch_extractor(specs, keep, html_col)
    return spread(pages.select(*keep, html_col)).mapInArrow(fn, schema)


def extract_links(pages: DataFrame, selector: str, key: str = "url_key") -> DataFrame:
    """href of every element matching `selector`, in document order.

    One row per matching element with an href (empty values included):
    `key`, pos (0-based among those elements), href (entities decoded).
    """
    parsed = parse_pages(pages.select(key, "html"), [("hrefs", None, selector, "@href")])
    return parsed.select(key, F.posexplode("hrefs").alias("pos", "href"))


def item(col: str, i: int):
    """1-based item of an array column, NULL when absent."""
    return F.get(F.col(col), i - 1)


def missing_fields(fields=REQUIRED_FIELDS):
    """Names of required fields with fewer than two items, as an array."""
    return F.array_compact(F.array(*[F.when(F.size(F.col(f)) < 2, F.lit(f)) for f in fields]))


def has_fields(fields) -> "F.Column":
    cond = F.lit(True)
    for f in fields:
        cond = cond & (F.size(F.col(f)) >= 2)
    return cond


def page_fields(facts: DataFrame) -> DataFrame:
    """Full match list of each fight-page field, per stored page."""
    return facts.select("url_key", *FIELD_NAMES)


def fighters(facts: DataFrame) -> DataFrame:
    """Both fighters' result, name and nickname, from pages naming two fighters."""
    return facts.filter(has_fields(["win_loss", "name", "stage_name"])).select(
        "url_key",
        item("win_loss", 1).alias("win_loss_1"),
        item("win_loss", 2).alias("win_loss_2"),
        item("name", 1).alias("name_1"),
        item("name", 2).alias("name_2"),
        item("stage_name", 1).alias("stage_name_1"),
        item("stage_name", 2).alias("stage_name_2"),
    )


def _result_columns():
    from fightlake.functions.text import strip_unicode

    return [
        item("method", 1).alias("method"),
        item("round", 2).alias("round"),
        item("time", 2).alias("time"),
        item("time_format", 2).alias("time_format"),
        item("referee", 1).alias("referee"),
        strip_unicode(item("details", 2)).alias("details"),
    ]


def fight_result(facts: DataFrame) -> DataFrame:
    """Method, final round, clock, round scheme, referee and details."""
    return facts.filter(has_fields(SECOND_NODE_FIELDS)).select("url_key", *_result_columns())


def _stats_columns():
    return [
        item("kd", 1).alias("kd_1"),
        item("kd", 2).alias("kd_2"),
        item("sig_str", 1).alias("sig_str_1"),
        item("sig_str", 2).alias("sig_str_2"),
        item("total_str", 1).alias("total_str_1"),
        item("total_str", 2).alias("total_str_2"),
    ]


def fight_stats(facts: DataFrame) -> DataFrame:
    """Both fighters' knockdowns, significant and total strikes, as text."""
    return facts.filter(has_fields(["kd", "sig_str", "total_str"])).select("url_key", *_stats_columns())


def record_columns():
    """The 19 page fields of a fight record, in file order after date and location."""
    return _result_columns() + [
        item("name", 1).alias("name_1"),
        item("name", 2).alias("name_2"),
        item("stage_name", 1).alias("stage_name_1"),
        item("stage_name", 2).alias("stage_name_2"),
        item("win_loss", 1).alias("win_loss_1"),
        item("win_loss", 2).alias("win_loss_2"),
    ] + _stats_columns()


def fight_records(facts: DataFrame, link_col: str = "url") -> DataFrame:
    """The 19 page fields of every page that has them all; fight_link = page URL."""
    return facts.filter(has_fields(REQUIRED_FIELDS)).select(
        F.col(link_col).alias("fight_link"), *record_columns()
    )


def fight_page_rejects(facts: DataFrame) -> DataFrame:
    """Required fields each stored fight page lacks, with the list length."""
    from fightlake.functions.urls import url_path

    fight_pages = facts.filter(url_path(F.col("url")).startswith("/fight-details/"))
    sizes = F.array(*[F.struct(F.lit(f).alias("field"), F.size(F.col(f)).alias("items")) for f in REQUIRED_FIELDS])
    return (
        fight_pages.select("url_key", "url", F.explode(F.filter(sizes, lambda s: s["items"] < 2)).alias("m"))
        .select("url_key", "url", F.col("m.field").alias("field"), F.col("m.items").cast("int").alias("items"))
    )
