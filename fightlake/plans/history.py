"""Every version of each fight page's record, with the time it was valid.

The site corrects statistics later on. Each successful fetch is read once;
a new version begins where a field differs from the fetch before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.functions.text import strip_unicode
from fightlake.operators import extract as X
from fightlake.operators.ordered import store_in_order, with_context
from fightlake.session import materialize
from fightlake.sources.pages import successful_fetches
from fightlake.sources.tables import SCRAPED_COLUMNS

RECORD_FIELDS = [c for c in SCRAPED_COLUMNS if c not in ("fight_link", "date", "location")]
FIGHT_SPECS = [s for s in X.PAGE_SPECS if s[0] in X.FIELD_NAMES]


def fetched_records(crawl_pages: DataFrame) -> DataFrame:
    """(url_key, fetched_at, fields) of each successful fetch that holds a whole record.

    Of several fetches of a URL at the same time, the greatest page_id counts,
    even if that one lacks a field and so gives no row.
    """
    fetches = successful_fetches(crawl_pages).select("url_key", "page_id", "fetched_at", "html")
    read = X.parse_pages(fetches, FIGHT_SPECS).select(
        "url_key", "fetched_at", "page_id", X.has_fields(X.REQUIRED_FIELDS).alias("whole"), *X.record_columns()
    )
    values = F.struct("whole", *[strip_unicode(F.col(c)).alias(c) for c in RECORD_FIELDS])
    last = read.groupBy("url_key", "fetched_at").agg(F.max_by(values, F.col("page_id")).alias("r"))
    return last.filter("r.whole").select("url_key", "fetched_at", *[f"r.{c}" for c in RECORD_FIELDS])


def fight_history(crawl_pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per URL key and version: its number, time span, changed columns and fields.

    A return to earlier values is a version of its own. The last version of a
    URL has no end.
    """
    key, order = "url_key", ["fetched_at"]
    fetches = store_in_order(fetched_records(crawl_pages), key, order, "fight-fetches", ranges)
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in RECORD_FIELDS]
    first = F.col("before").isNull()
    compared = with_context(fetches, key, order, before=RECORD_FIELDS).withColumn(
        "changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*differing))))
    )
    starts = compared.filter(first | (F.size("changed_columns") > 0)).drop("before").withColumn("one", F.lit(1).cast("bigint"))
    versions = with_context(materialize(starts, "fight-versions"), key, order, after=order, totals=["one"])
    return versions.select(
        "url_key",
        (F.col("earlier_one") + 1).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.col("after.fetched_at").alias("valid_to"),
        "changed_columns",
        *RECORD_FIELDS,
    )
