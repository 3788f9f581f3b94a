"""Hashtags that surge in the whole feed, whatever is being tracked.

Authors are counted, not posts, so a busy account can't make a trend.  What a hashtag is expected to
have in an hour follows from its share of the authors over the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import hashtag_terms
from .terms import RELATED_K

HOURS_BEFORE = 24


def trending_hashtags(posts: DataFrame, k: int = RELATED_K) -> DataFrame:
    """(hour_start, rank, hashtag, authors, expected, score): each hour's k strongest surges.

    posts: one row per post.  Hours after a day without any post have no expectation and no rows."""
    timed = posts.where("ts IS NOT NULL AND text IS NOT NULL").select(
        F.floor(F.unix_seconds("ts") / 3600).alias("hour"), "user_id", hashtag_terms("text").alias("tags"))
    everyone = timed.groupBy("hour").agg(F.count_distinct("user_id").alias("all_authors"))
    by_tag = (timed.select("hour", "user_id", F.explode("tags").alias("hashtag"))
              .groupBy("hashtag", "hour").agg(F.count_distinct("user_id").alias("authors")))
    # Every hour hands its number on to the hours that look back on it.
    usual = (everyone.select(F.explode(F.expr(f"sequence(hour + 1, hour + {HOURS_BEFORE})")).alias("hour"), "all_authors")
             .groupBy("hour").agg(F.sum("all_authors").alias("all_before")).where("all_before > 0"))
    day_before = Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1)
    expected = F.col("before") * F.col("all_authors") / F.col("all_before")
    scored = (by_tag.withColumn("before", F.coalesce(F.sum("authors").over(day_before), F.lit(0)))
              .join(everyone.join(usual, "hour"), "hour").withColumn("expected", expected)
              .withColumn("score", F.expr("round((authors - expected) / sqrt(expected + 1), 6)")).where("score > 0"))
    best = Window.partitionBy("hour").orderBy(F.desc("score"), "hashtag")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "hashtag", "authors",
                    "expected", "score"))
