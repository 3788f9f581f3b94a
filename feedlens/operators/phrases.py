"""Two-word phrases whose words belong together in a run's posts.

Pairs of successive words are scored by their log-likelihood ratio: how much better the texts are
explained if the second word depends on the first.  Copies of a text and links count once at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_terms
from .terms import RELATED_K, copied_text, stop_word_side, top_per_run


def _cell(x: str, row: str, column: str) -> str:
    """What one cell of the table of word pairs adds to the ratio; an empty one adds nothing."""
    return f"IF({x} > 0, {x} * ln({x} * CAST(n AS DOUBLE) / (CAST({row} AS DOUBLE) * {column})), 0D)"


# texts: with both words; r: pairs with the first word; c: pairs with the second; n: all pairs.
LOG_LIKELIHOOD_RATIO = "2 * ({} + {} + {} + {})".format(
    _cell("texts", "r", "c"), _cell("(r - texts)", "r", "(n - c)"), _cell("(c - texts)", "(n - r)", "c"),
    _cell("(n - r - c + texts)", "(n - r)", "(n - c)"))


def related_phrases(run_posts_df: DataFrame, stop_words: DataFrame, k: int = RELATED_K) -> DataFrame:
    """(run_id, rank, phrase, texts, llr): each run's k phrases with the highest ratio.

    Pairs with a stop word count towards the totals but are no phrases; nor are pairs in a single text
    or in no more texts than chance would give."""
    texts = run_posts_df.select("run_id", copied_text("text").alias("copied")).distinct()
    words = texts.select("run_id", keyword_terms("copied").alias("w")).where(F.size("w") > 1)
    pairs = words.select("run_id", F.explode(F.array_distinct(F.expr(
        "transform(sequence(1, size(w) - 1), i -> struct(w[i - 1] AS a, w[i] AS b))"))).alias("p"))
    counts = pairs.groupBy("run_id", "p.a", "p.b").agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    total = lambda name, *by: counts.groupBy("run_id", *by).agg(F.sum("texts").alias(name))

    # Stop words go before the joins: they would be the hottest keys.
    stop = stop_word_side(stop_words)
    left = counts.where("texts > 1")
    for word in ("a", "b"):
        left = left.join(stop.withColumnRenamed("term", word), word, "left_anti")
    scored = (left.join(total("r", "a"), ["run_id", "a"]).join(total("c", "b"), ["run_id", "b"]).join(total("n"), "run_id")
              .where("CAST(texts AS DECIMAL(19)) * CAST(n AS DECIMAL(19)) > CAST(r AS DECIMAL(19)) * CAST(c AS DECIMAL(19))")
              .select("run_id", F.concat_ws(" ", "a", "b").alias("term"), "texts",
                      F.round(F.expr(LOG_LIKELIHOOD_RATIO), 6).alias("llr")))
    return top_per_run(scored, "llr", k).select("run_id", "rank", F.col("term").alias("phrase"), "texts", "llr")
