"""The stages of the training corpus on stored and on odd documents."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def results(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        out.append(stage(spark, out[-1], sf_small).cache())
    return out


def test_filtering_stages_drop_what_they_should(spark, sf_small, results):
    raw, readable, unique, clean, mixed, ids = results
    assert all(r.columns == raw.columns for r in (readable, unique, clean, mixed))
    kept = {r.doc_id for r in readable.collect()}
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").collect()
    good = [r.doc_id in kept for r in labels if r.quality == 1]
    assert sum(good) >= 0.97 * len(good)
    texts = [r.text for r in unique.collect()]
    assert len(set(texts)) == len(texts)
    items = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in unique.collect() if not any(i in r.text for i in items)}
    assert ids.count() == mixed.count() > 0


def test_stages_take_odd_documents(spark, odd_dir):
    rows = [(None, None, None, None, None, 1), (1, None, "en", None, 5, 2), (2, "", None, "a", 0, 3), (3, "a b c", "xx", "a", 5, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
        stage(spark, docs, odd_dir).count()
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    assert corpus_pipeline.write_token_ids(spark, docs, odd_dir).count() == 4
    assert corpus_pipeline.write_token_ids(spark, docs.limit(0), odd_dir).count() == 0
