"""Tokenising rules on small hand-made texts."""

from pyspark.sql import functions as F

from feedlens.functions.text import hashtag_terms, keyword_terms, model_tokens


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("x")) \
        .first()["x"]


def test_keyword_terms(spark):
    assert _one(spark, keyword_terms, "Hello, WORLD! don't re-play") == \
        ["hello", "world", "don't", "replay"]
    assert _one(spark, keyword_terms, "#Go! #go: (#go) #a#b # .#Dot") == \
        ["go", "go", "go", "ab", "dot"]
    assert _one(spark, keyword_terms, "@Bo &amp; https://t.co/Ab") == ["bo", "amp", "httpstcoab"]
    assert _one(spark, keyword_terms, "a b\tc　d") == ["a", "b", "c", "d"]
    assert _one(spark, keyword_terms, "") == []


def test_hashtag_terms(spark):
    assert _one(spark, hashtag_terms, "#Go! #go: (#go) #a#b # .#Dot") == \
        ["#go", "#go:", "#a#b", "#", "#dot"]
    assert _one(spark, hashtag_terms, "no tags here") == []


def test_model_tokens_keep_case(spark):
    assert _one(spark, model_tokens, "  Good  good,\tfun ") == ["Good", "good,", "fun"]


def test_unicode_lowercase(spark):
    # Spark lower-cases with Unicode default rules: dotted capital I gains a
    # combining dot.
    assert _one(spark, keyword_terms, "İstanbul") == ["i̇stanbul"]
