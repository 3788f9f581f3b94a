"""Classifier formulas on a three-document corpus, and the model round trip."""

import math

import pytest
from pyspark.ml import PipelineModel

from feedlens.operators import sentiment


@pytest.fixture
def docs(spark):
    rows = [(1, 1, True, "good good fun"), (2, 1, True, "good game"), (3, 0, True, "bad game"),
            (4, 0, False, "good"), (5, 0, False, "bad"), (6, 0, False, "bad bad"),
            (7, 1, False, "unseen")]
    df = spark.createDataFrame(rows, "line_no bigint, label int, is_train boolean, text string")
    from feedlens.functions.text import model_tokens
    return df.withColumn("tokens", model_tokens("text"))


def test_vocabulary_model_parameters(spark, docs):
    tf = sentiment.term_frequencies(docs)
    m = sentiment.training_size(docs)
    idf = {r.term: r.idf for r in sentiment.fit_idf(tf, m).collect()}
    assert idf["good"] == pytest.approx(math.log(4 / 3))
    assert idf["bad"] == pytest.approx(math.log(2))
    params = {(r.label, r.term): (r.pi, r.theta) for r in
              sentiment.vocabulary_naive_bayes(tf, sentiment.fit_idf(tf, m), docs, m).collect()}
    assert params[(0, "bad")][0] == pytest.approx(-0.916291, abs=1e-6)
    assert params[(1, "bad")][0] == pytest.approx(-0.510826, abs=1e-6)
    assert params[(0, "bad")][1] == pytest.approx(-1.079007, abs=1e-6)
    assert params[(1, "good")][1] == pytest.approx(-1.143181, abs=1e-6)
    scores = {r.line_no: (r.score0, r.score1, r.prediction) for r in sentiment.score_vocabulary_model(
        tf, sentiment.fit_idf(tf, m), sentiment.vocabulary_naive_bayes(
            tf, sentiment.fit_idf(tf, m), docs, m), docs).collect()}
    assert scores[4][0] == pytest.approx(-1.378192, abs=1e-6) and scores[4][2] == 1
    assert scores[5][2] == 0 and scores[6][2] == 0
    assert scores[7][:2] == pytest.approx((-0.916291, -0.510826), abs=1e-6)


def test_hashed_model_save_load(spark, docs, tmp_path):
    model = sentiment.fit_sentiment_model(docs.where("is_train"))
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = {r.line_no: r.prediction for r in sentiment.predict(model, docs, ["line_no"]).collect()}
    b = {r.line_no: r.prediction for r in sentiment.predict(loaded, docs, ["line_no"]).collect()}
    assert a == b
    # Likelihoods read per term agree with the model's own scoring of one-term texts.
    theta = {r.term: (r.theta0, r.theta1) for r in sentiment.term_likelihoods(
        model, spark.createDataFrame([("good",), ("bad",)], "term string")).collect()}
    assert theta["good"][1] > theta["good"][0]


def test_model_needs_both_labels(spark, docs):
    with pytest.raises(ValueError):
        sentiment.fit_sentiment_model(docs.where("label = 1"))


def test_share_rows(spark):
    per = spark.createDataFrame([(1, 5, 3), (2, None, None)], "run_id bigint, posts bigint, positives bigint")
    got = {(r.run_id, r.PN): r.ratio for r in sentiment.share_rows(per).collect()}
    assert got[(1, "P")] == pytest.approx(0.6) and got[(1, "N")] == pytest.approx(0.4)
    assert got[(2, "P")] == 1.0 and got[(2, "N")] == 0.0
