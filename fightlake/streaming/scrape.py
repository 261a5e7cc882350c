"""The crawl kept current while the page store grows.

Every fetch is parsed once, as it arrives. Pages, the links between them and
the crawl's results lie in key buckets (see `sources.buckets`). A batch looks
at the URL keys whose stored page it changes, at what these link to, and at
what links there: over these pages alone the crawl runs again, and its rows
take the place of the old ones. No watermark is set, so a late fetch still
replaces an older one, and a page whose links arrive before or after it is
joined once both are present. A batch that is repeated after a restart starts
from the version before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fightlake.functions.urls import url_key
from fightlake.operators import extract as X
from fightlake.operators import links as L
from fightlake.plans.crawl import Crawl, page_facts
from fightlake.session import materialize
from fightlake.sources.buckets import KEY, KeyedTables
from fightlake.sources.pages import LISTING_URL_TEMPLATE, fetch_order
from fightlake.sources.tables import CRAWL_PAGES_SCHEMA, SCRAPED_COLUMNS


def _texts(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.StringType()) for name in names]


REJECT_COLUMNS = ["url", "stage", "field"]
SCHEMAS = {
    "pages": T.StructType(
        _texts(KEY, "url")
        + [T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
        + [T.StructField(spec[0], T.ArrayType(T.StringType())) for spec in X.PAGE_SPECS]
    ),
    # Keyed by the URL that is linked; `source` is the page with the link.
    "links": T.StructType(_texts(KEY, "source")),
    "fights": T.StructType(_texts(KEY, *SCRAPED_COLUMNS)),
    "rejects": T.StructType(_texts(KEY, *REJECT_COLUMNS)),
}


def _links(pages: DataFrame) -> DataFrame:
    """(url_key, source) of all links that a crawl may follow from these pages."""
    hrefs = pages.select(F.col(KEY).alias("source"), "url", F.explode(F.concat("event_hrefs", "fight_hrefs")).alias("href"))
    return L.resolve_links(hrefs).select(KEY, "source").distinct()


def _keys(*tables: DataFrame) -> DataFrame:
    keys = tables[0].select(KEY)
    for table in tables[1:]:
        keys = keys.unionByName(table.select(KEY))
    return keys.distinct()


def update(store: KeyedTables, fetched: DataFrame, listing_template: str = LISTING_URL_TEMPLATE) -> None:
    """Bring the tables up to date with newly fetched pages, parsed as by `page_facts`."""
    fetched = materialize(fetched, "fetched-pages")
    known = materialize(store.rows_of("pages", fetched), "known-pages")
    older = known.select(KEY, fetch_order().alias("known"))
    newer = F.col("known").isNull() | (fetch_order() > F.col("known"))
    changed = materialize(fetched.join(older, KEY, "left").filter(newer).drop("known"), "changed-pages")
    if changed.isEmpty():
        return
    store.replace("pages", changed, changed)

    # What the changed pages link to, or did before, may be reached from now on
    # or no longer, and so may what is linked from there.
    before = _links(known.join(changed, KEY, "left_semi"))
    now = materialize(_links(changed), "new-links")
    linked = materialize(_keys(before, now), "linked-keys")
    kept = store.rows_of("links", linked).join(changed.select(F.col(KEY).alias("source")), "source", "left_anti")
    store.replace("links", linked, kept.unionByName(now))
    affected = materialize(_keys(changed, linked, _links(store.rows_of("pages", linked))), "affected-keys")

    # Their rows depend on the pages that link to them, two levels up.
    parents = materialize(store.rows_of("links", affected).select(F.col("source").alias(KEY)).distinct(), "linking-keys")
    grandparents = store.rows_of("links", parents).select(F.col("source").alias(KEY))
    needed = materialize(_keys(affected, parents, grandparents), "needed-keys")
    crawl = Crawl(materialize(store.rows_of("pages", needed), "needed-pages"), listing_template)
    fights = crawl.fights.withColumn(KEY, url_key(F.col("fight_link")))
    rejects = crawl.rejects.withColumn(KEY, url_key(F.col("url")))
    for name, rows in (("fights", fights), ("rejects", rejects)):
        store.replace(name, affected, rows.join(affected, KEY, "left_semi"))


def start(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
    listing_template: str = LISTING_URL_TEMPLATE,
    buckets: int = 32,
) -> StreamingQuery:
    """Start the job over the parquet files under `source_dir`.

    `buckets` holds for a new `out_dir`: some 100 MB of parsed pages each are a
    good size.
    """
    stream = spark.readStream.schema(CRAWL_PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store = KeyedTables(batch.sparkSession, out_dir, SCHEMAS, before=batch_id, buckets=buckets)
        update(store, page_facts(batch), listing_template)
        store.commit(batch_id)

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_fights(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTables(spark, out_dir, SCHEMAS).table("fights").select(*SCRAPED_COLUMNS)


def current_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTables(spark, out_dir, SCHEMAS).table("rejects").select(*REJECT_COLUMNS)
