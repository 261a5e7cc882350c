"""Fixity audit of WARC archives by comparing Merkle trees of two replicas.

A replica is a table of records (archive, offset, content): the WARC file,
the record's byte offset in it and its bytes. Every record is hashed. Above
the records each tree level covers wider byte ranges of the file, and a
range's hash covers its children's offsets and hashes in order, up to one
root per archive. An audit compares the roots and goes down only below
branches that differ, so what it reads shrinks with every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fightlake.session import materialize

# Byte widths of the ranges, from the leaves up; the root covers the file.
WIDTHS = (1 << 18, 1 << 22, 1 << 26, 1 << 30)


def warc_records(pages: DataFrame, records_per_archive: int = 1000) -> DataFrame:
    """Pages as WARC response records laid out in archives.

    pages(page_id, url, html); returns (archive, offset, page_id, content).
    An archive takes the pages of one stretch of `records_per_archive` ids.
    Null addresses and bodies give an empty target and an empty block; pages
    without an id go to the archive "none", split by their address.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    digest = F.sha2(body, 256)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"),
        F.sha2(F.concat_ws("\n", page, "url", digest), 256),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha256:"),
        digest,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    archive = F.coalesce(
        F.floor(F.col("page_id") / records_per_archive).cast("string"),
        F.concat(F.lit("none-"), F.pmod(F.xxhash64("url", "html"), F.lit(4096)).cast("string")),
    )
    records = pages.select(
        archive.alias("archive"), "page_id", F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("content")
    ).withColumn("length", F.octet_length("content").cast("long"))
    order = Window.partitionBy("archive").orderBy("page_id", "content")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "page_id", "content")


def _hash_of(children: Column) -> Column:
    """The hash of child rows (start, hash), taken in order."""
    lines = F.transform(F.sort_array(children), lambda c: F.concat_ws(":", c["start"].cast("string"), c["hash"]))
    return F.sha2(F.array_join(lines, "\n"), 256)


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Tree levels from the records up, each (archive, start, hash, parent).

    Null contents are hashed as empty records. Each level is a stored table;
    a range holds as many records as fit in its bytes, so no group is large.
    """
    content = F.coalesce("content", F.lit(b""))
    level = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.col("offset").cast("long").alias("start"), F.sha2(content, 256).alias("hash")
    )
    levels = []
    for width in WIDTHS:
        levels.append(materialize(level.withColumn("parent", F.floor(F.col("start") / width) * width), "merkle"))
        level = (
            levels[-1].groupBy("archive", "parent").agg(_hash_of(F.collect_list(F.struct("start", "hash"))).alias("hash"))
        ).select("archive", F.col("parent").alias("start"), "hash")
    levels.append(materialize(level.withColumn("parent", F.lit(0).cast("long")), "merkle"))
    roots = levels[-1].groupBy("archive").agg(_hash_of(F.collect_list(F.struct("start", "hash"))).alias("hash"))
    levels.append(roots.select("archive", F.lit(0).cast("long").alias("start"), "hash", F.lit(0).cast("long").alias("parent")))
    return levels


def audit(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """(archive, offset, status, expected, found) of every record that differs.

    Takes two trees of `merkle_tree`. `status` is `corrupt` for other bytes
    at the same offset, `missing` or `extra` for a record that only one side
    has there; `expected` and `found` are the record hashes. Records that
    share an offset are compared as one set. Equal replicas give no rows.
    """
    below = None
    for ours, theirs in zip(reversed(original), reversed(replica)):
        sides = []
        for level, name in ((ours, "expected"), (theirs, "found")):
            if below is not None:
                level = level.join(below, ["archive", "parent"], "left_semi")
            grouped = level.groupBy("archive", "start").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias(name))
            sides.append(grouped)
        differing = materialize(sides[0].join(sides[1], ["archive", "start"], "full").filter("NOT expected <=> found"), "fixity-audit")
        below = differing.select("archive", F.col("start").alias("parent"))
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("corrupt")
    return differing.select("archive", F.col("start").alias("offset"), status.alias("status"), "expected", "found")
