"""The pipeline's filtering stages on documents made up for the test, credential included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([("b1", _words(1, 40)), (None, _words(2, 40))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def _words(seed: int, n: int) -> str:
    numbers = random.Random(seed)
    return " ".join("".join(numbers.choices("abcdefgh", k=6)) for _ in range(n))


def test_stages_keep_clean_documents(spark, tables):
    clean, secret = _words(3, 60), _words(4, 60) + " password = hunter2hunter2"
    rows = [(1, clean), (2, clean), (2, clean), (3, _words(1, 40) + " " + _words(5, 20)), (4, _words(2, 40)), (5, secret), (None, _words(6, 50))]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in rows], "doc_id long, text string, n_chars long, score string")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert sorted((r.doc_id or 0) for r in unique.collect()) == [0, 1, 3, 4, 5]
    kept = corpus_pipeline.drop_contaminated(spark, unique, tables)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 5]
    masked = {r.doc_id: r for r in corpus_pipeline.mask_credentials(spark, kept, tables).collect()}
    assert masked[1].text == clean and masked[5].text == _words(4, 60) + " [removed]" and masked[5].n_chars == len(masked[5].text)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_credentials):
        result = stage(spark, docs.limit(0), tables)
        assert result.columns == docs.columns and result.count() == 0
