"""Stages of the corpus pipeline on rows that repeat or lack a doc_id, with texts made up for the tests."""

import os
import random
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from storelytics.llm import toxicity


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_near_duplicates_are_dropped_row_by_row(spark):
    kept = [(None, text(1)), (None, text(2)), (None, text(3)), (7, text(4)), (7, text(5)), (8, text(6)), (None, ""), (None, "")]
    dropped = [(None, text(1)), (None, text(6) + " end"), (7, text(4)), (9, text(6)), (9, text(5) + " end")]
    docs = spark.createDataFrame(dropped + kept, "doc_id long, text string").selectExpr("*", "'x' as key", "'y' as row")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(kept)


def test_toxic_rows_go_whatever_their_id(spark, monkeypatch):
    """The rude word is made up for the test."""
    clean = [(None, "A calm line."), (1, "Another calm line."), (2, None), (None, "")]
    toxic = [(None, "You zorgface."), (1, "A calm line. You zorgface."), (3, "You zorgface.")]
    docs = spark.createDataFrame(clean + toxic, "doc_id long, text string").selectExpr("'x' as score", "*")
    monkeypatch.setattr(toxicity, "train", lambda labelled: (-8.0, {"zorgface": 12.0}))
    monkeypatch.setattr(toxicity, "labelled_texts", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "read_corpus", lambda *names: None)
    got = corpus_pipeline.drop_toxic(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(clean)
