"""Property tests: each example is a batch of generated values checked in one job."""

import tempfile
from collections import Counter
from urllib.parse import urljoin

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fightlake.functions.text import NA_TOKENS, UNICODE_WS, nullify, strip_unicode
from fightlake.functions.urls import resolve_url, url_key
from fightlake.sources.csv import read_csv_text, write_csv

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(
    st.text(alphabet=st.sampled_from(list(UNICODE_WS) + list("ab é,\"\r\nx")), max_size=12),
    st.sampled_from(["", "N/A", " NA", "--"]),
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=200))
def test_strip_matches_python_and_is_idempotent(spark, values):
    df = one_column(spark, values).select("v", strip_unicode(F.col("v")).alias("s"))
    df = df.select("v", "s", strip_unicode(F.col("s")).alias("s2"))
    for r in df.collect():
        assert r.s == r.v.strip()
        assert r.s2 == r.s


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts, st.sampled_from(NA_TOKENS)), min_size=1, max_size=200))
def test_nullify_is_exact_and_idempotent(spark, values):
    df = one_column(spark, values).select("v", nullify(F.col("v")).alias("n"))
    df = df.select("v", "n", nullify(F.col("n")).alias("n2"))
    for r in df.collect():
        assert r.n == (None if r.v in NA_TOKENS else r.v)
        assert r.n2 == r.n


def py_url_key(url):
    base = url.split("#", 1)[0]
    if "?" not in base:
        return base
    head, query = base.split("?", 1)
    return head + "?" + "&".join(sorted(query.split("&"), key=lambda s: s.encode("utf-8")))


segments = st.sampled_from(["a", "b", "c.html", ".", "..", "x y", "é"])
queries = st.lists(st.sampled_from(["p=1", "q=2", "z", "a=", "é=1"]), min_size=1, max_size=3).map("&".join)
refs = st.builds(
    lambda lead, segs, q, frag: lead + "/".join(segs) + (("?" + q) if q is not None else "") + (("#" + frag) if frag else ""),
    st.sampled_from(["", "/", "./", "../", "http://other.example/"]),
    st.lists(segments, min_size=1, max_size=4),
    st.one_of(st.none(), queries),
    st.sampled_from(["", "top", "a#b"]),
)


@SETTINGS
@given(st.lists(refs, min_size=1, max_size=200))
def test_url_key_and_resolution_match_python(spark, values):
    base = "http://fightstats.example/statistics/events/completed?page=2"
    df = one_column(spark, values).select("v", resolve_url(F.col("v"), F.lit(base)).alias("u"))
    df = df.select("v", "u", url_key(F.col("u")).alias("k"))
    for r in df.collect():
        if r.v.startswith("http:"):
            assert r.u == r.v
        else:
            assert r.u == urljoin(base, r.v), r.v
        assert r.k == py_url_key(r.u)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)), min_size=1, max_size=100))
def test_csv_round_trip_loses_only_empty_versus_null(spark, rows):
    path = tempfile.mkdtemp(prefix="csv-prop-") + "/out"
    write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = Counter(tuple(r) for r in read_csv_text(spark, path, ["a", "b"]).collect())
    want = Counter(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == want


def test_empty_query_is_kept_as_the_standard_says(spark):
    df = one_column(spark, ["a?", "?", "#f", ""])
    base = "http://h.example/p/q?x=1#old"
    got = [r.u for r in df.select(resolve_url(F.col("v"), F.lit(base)).alias("u")).collect()]
    assert got == ["http://h.example/p/a?", "http://h.example/p/q?", "http://h.example/p/q?x=1#f", "http://h.example/p/q?x=1"]
