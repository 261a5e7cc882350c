"""The fight archive as versions in key buckets, merged without overwriting.

A merge writes again only the buckets of fights that the scrape changes; the
next version names the other buckets' files as they are. Earlier versions
stay whole, so readers are never disturbed and a failed merge leaves the
archive as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fightlake.functions.urls import url_key
from fightlake.plans.compare import with_breakdown
from fightlake.session import materialize
from fightlake.sources.buckets import KEY, KeyedTables
from fightlake.sources.tables import EXPORT_COLUMNS, FIGHT_EXPORT_SCHEMA

ARCHIVE = "fights"
SCHEMAS = {ARCHIVE: T.StructType([T.StructField(KEY, T.StringType()), *FIGHT_EXPORT_SCHEMA.fields])}


def _keyed(lines: DataFrame) -> DataFrame:
    return lines.select(url_key(F.col("fight_link")).alias(KEY), *EXPORT_COLUMNS)


def current_archive(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete archive version, or None for an empty root."""
    store = KeyedTables(spark, root, SCHEMAS)
    return store.table(ARCHIVE).select(*EXPORT_COLUMNS) if store.version else None


def _line() -> Column:
    """A digest of a whole line; missing and empty values differ."""
    return F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS), {"ignoreNullFields": "false"}), 256)


def _changed(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Scraped rows whose fight the archive lacks or holds in other or more lines."""
    lines = stored.groupBy(KEY).agg(F.count(F.lit(1)).alias("lines"), F.min(_line()).alias("line"))
    same = (F.col("lines") == 1) & (F.col("line") == F.col("fresh_line"))
    compared = fresh.withColumn("fresh_line", _line()).join(lines, KEY, "left")
    return compared.filter(~F.coalesce(same, F.lit(False))).select(KEY, *EXPORT_COLUMNS)


def merge_scrape(
    spark: SparkSession, root: str, scraped: DataFrame, initial: DataFrame | None = None, buckets: int = 64
) -> str:
    """Write the next archive version: the current one with the scraped fights in place of their lines.

    `initial` seeds an empty root (for example the exported lines), which gets
    `buckets` buckets. Returns the new version's folder. Merging the same scrape
    again rewrites no fight.
    """
    store = KeyedTables(spark, root, SCHEMAS, buckets=buckets)
    fresh = materialize(_keyed(with_breakdown(scraped)), "scraped-fights")
    if store.version is None and initial is not None:
        store.fill(ARCHIVE, _keyed(initial).join(fresh.select(KEY), KEY, "left_anti").unionByName(fresh))
    else:
        changed = materialize(_changed(store.rows_of(ARCHIVE, fresh), fresh), "changed-fights")
        store.replace(ARCHIVE, changed, changed)
    return store.commit()
