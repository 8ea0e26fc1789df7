"""Each stage of the corpus pipeline on small tables. The texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from gapatlas.llm.text import table

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Two texts under one id, one of them a near copy; a repeated row; NULL ids; NULL and empty texts."""
    texts = [(1, sentence(1)), (2, sentence(1) + " more"), (2, sentence(2)), (3, sentence(3)), (3, sentence(3)),
             (None, sentence(4)), (None, sentence(4)), (None, sentence(5)), (4, None), (5, "")]
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in texts], SCHEMA)


def test_near_copies_go_and_other_texts_stay(spark, odd):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd, DATA)
    assert kept.columns == odd.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(str(r) for r in [
        (1, sentence(1)), (2, sentence(2)), (3, sentence(3)), (None, sentence(4)), (None, sentence(5)), (4, None), (5, "")])


def test_near_copies_with_ids_of_their_own(spark):
    docs = spark.createDataFrame([(i, sentence(i % 7) + " end" * (i > 6), "en", "x", 1) for i in range(20)], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, DATA)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(7))


def test_quality_stage_rejects_texts_without_words(spark, odd):
    kept = corpus_pipeline.keep_good_text(spark, odd, DATA).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(map(str, [1, 2, 2, 3, 3, None, None, None]))


def test_toxicity_stage_drops_labelled_texts_and_keeps_columns(spark, odd):
    larger = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # with enough toxic texts to learn from
    documents = table(spark, larger, "documents")
    kept = corpus_pipeline.drop_toxic_text(spark, documents, larger)
    assert kept.schema.names == documents.schema.names
    labels = table(spark, larger, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    shares = {r.toxic: r.n for r in labels.join(kept, "doc_id").groupBy("toxic").agg({"*": "count"}).toDF("toxic", "n").collect()}
    totals = {r.toxic: r.n for r in labels.join(documents, "doc_id").groupBy("toxic").agg({"*": "count"}).toDF("toxic", "n").collect()}
    assert shares[0] > 0.98 * totals[0] and shares.get(1, 0) < 0.2 * totals[1]
    assert corpus_pipeline.drop_toxic_text(spark, odd, DATA).count() == odd.count()  # no labelled text to learn from


def test_packing_stage_holds_every_row(spark, odd):
    packed = corpus_pipeline.pack_for_training(spark, odd, DATA).collect()
    assert sum(r.start == 0 for r in packed) == odd.count()


def test_stages_without_documents(spark, odd):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), DATA).count() == 0
