"""Stages of the corpus pipeline on rows with odd ids."""

import random

import corpus_pipeline


def _text(seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(5000)], k=60))


def test_one_document_of_each_group_is_kept(spark):
    rows = [(1, _text(1)), (1, _text(1)),  # stored twice
            (None, _text(2)), (None, _text(2)), (None, _text(3)), (4, _text(3)),
            (5, _text(5)), (6, _text(5)), (6, _text(6)),  # one id with two texts, one of them a copy
            (7, _text(7))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    want = [(1, _text(1)), (None, _text(2)), (4, _text(3)), (5, _text(5)), (6, _text(6)), (7, _text(7))]
    assert sorted(got, key=str) == sorted(want, key=str)
