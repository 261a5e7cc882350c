"""Vector links against all pairs, and fixity audits of changed replicas."""

import numpy as np
from pyspark.sql import functions as F

from fightlake.llm import fixity, vectors
from tests.llm.test_documents import components

SCHEMA = "vec_id long, embedding array<float>, label int"


def check(spark, rows, **settings):
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA), **settings).collect()}
    units = {}
    for i, v, label in rows:
        if label is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            continue
        v = np.array(v, np.float32).astype(float)
        units[i] = (label, v / np.linalg.norm(v))
    links = [
        (a, b) for a in units for b in units if a < b and units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.98
    ]
    group = components([r[0] for r in rows], links)
    for i, *_ in rows:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (sum(i in x for x in links), group[i], group[i] == i)
    return links


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 8))
    rows = [(int(i), (centers[i % 12] + rng.normal(size=8) * 0.12 * (i % 5)).tolist(), int(i % 3)) for i in range(500)]
    assert len(check(spark, rows, per_pivot=20, cell_rows=32)) > 500
    check(spark, rows, per_pivot=10_000)


def test_vectors_that_cannot_be_compared(spark):
    one = [1.0, 0.0]
    rows = [(0, one, 1), (1, [2.0, 0.0], 1), (2, one, None), (3, None, 1), (4, [], 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1)]
    rows += [(7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [1.0, 0.0, 0.0], 1), (10, one, 2)]
    assert check(spark, rows) == [(0, 1)]
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audit_names_exactly_the_changed_records(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "x" * (i * 37 % 9000)) for i in range(3000)], "page_id long, url string, html string")
    records = fixity.warc_records(pages.union(spark.createDataFrame([(None, None, None)], pages.schema)))
    # Replica with made-up damage: changed bytes, and a lost record.
    changed = F.when(F.col("page_id").isin(5, 1700), F.concat("content", F.lit(b"!"))).otherwise(F.col("content"))
    replica = records.withColumn("content", changed).filter("NOT page_id <=> 2500")
    extra = spark.createDataFrame([("new", 0, 1, b"made-up record")], records.schema)
    found = fixity.audit(fixity.merkle_tree(records), fixity.merkle_tree(replica.union(extra)))
    at = {(r.archive, r.offset): r.page_id for r in records.union(extra).collect()}
    assert {(at[r.archive, r.offset], r.status) for r in found.collect()} == {(5, "corrupt"), (1700, "corrupt"), (2500, "missing"), (1, "extra")}
    tree = fixity.merkle_tree(records)
    assert fixity.audit(tree, tree).count() == 0
    empty = fixity.merkle_tree(records.limit(0))
    assert fixity.audit(empty, empty).count() == 0
