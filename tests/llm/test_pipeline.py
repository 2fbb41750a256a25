"""Stages of the corpus pipeline on rows with odd ids and unknown languages. Texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n, seed=1):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(n)]


@pytest.mark.parametrize("lang", [None, "en"])
def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, lang):
    texts = made_up(12)
    ids = [1, 2, 3, 4, 5, 5, 5, None, None, None, 0, -3]
    rows = [(i, t, lang, "a", len(t)) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, (5, texts[4], lang, "a", 1), (None, texts[7], lang, "a", 1)], SCHEMA)
    for _, stage in pipeline.STAGES[:4]:
        docs = pipeline.stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = docs.collect()
    # One source: the mix takes every document once, and each copy went.
    assert sorted(r.text for r in found) == sorted(texts)
    assert len({r.doc_id for r in found}) == 12 and {1, 2, 3, 4, 0, -3} <= {r.doc_id for r in found}


def test_ids_stay_where_each_row_has_its_own(spark):
    docs = spark.createDataFrame([(i, "x", None, None, 1) for i in range(5)], SCHEMA)
    assert pipeline.with_own_ids(docs) is docs
    assert pipeline.with_own_ids(docs.where("false")).count() == 0
