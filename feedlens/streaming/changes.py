"""Turns repeated deliveries and takedowns of posts into changes of the set of posts.

Deliveries come in any order, and the first one (by arrival) decides a post's values.  When an
earlier delivery is read later, or a takedown names the post, what was counted for it has to be
withdrawn.  So for each post the stream keeps its different deliveries and takedowns, each with the
micro-batch that read it, and hands on what changes: a row with ``n`` = -1 for the values that no
longer hold and one with 1 for those that do.  Adding up ``n`` gives the same counts for any order
of reading, any split into micro-batches and any stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.tracking import POST_COLUMNS
from ..sources import feed_json


def _delivery(seq: Column) -> Column:
    """A post's values in the order in which deliveries are compared; only messages have a seq."""
    return F.struct("received_at", seq.cast("bigint").alias("seq"), "ts", "user_id", "user_name", "lang", "text")


def post_events(posts: DataFrame) -> DataFrame:
    """Deliveries of the feed's posts: post_id and delivery."""
    return posts.select("post_id", _delivery(F.lit(None)).alias("delivery"))


def message_events(messages: DataFrame, takedowns: bool = False) -> DataFrame:
    """Deliveries of posts among raw messages, and takedowns too if wanted: these have no delivery."""
    parsed = feed_json.parse_messages(messages)
    post = F.col("reason") == "post"
    if takedowns:
        parsed = parsed.where(post | F.col("deleted_id").isNotNull())
    else:
        parsed = parsed.where(post)
    return parsed.select(F.when(post, F.col("post_id")).otherwise(F.col("deleted_id")).alias("post_id"),
                         F.when(post, _delivery(F.col("seq"))).alias("delivery"))


def post_changes(events: DataFrame) -> DataFrame:
    """A stream of changes: post columns, seq, ``n`` (1 or -1) and whether the post is ``removed``.

    To be written in update mode."""
    # Spark notes the time of a micro-batch before it runs, and takes the same one if it is repeated.
    now = F.current_timestamp()
    posts = events.withColumn("read_at", now).groupBy("post_id").agg(
        F.collect_set(F.struct("read_at", "delivery")).alias("seen"))

    def state(seen: Column) -> Column:
        """The first delivery, and whether there is a takedown, which has none."""
        deliveries = F.transform(seen, lambda event: event["delivery"])
        return F.struct(F.array_min(deliveries).alias("delivery"),
                        F.exists(deliveries, lambda delivery: delivery.isNull()).alias("removed"))

    states = posts.select("post_id", state(F.filter("seen", lambda event: event["read_at"] != now)).alias("before"),
                          state(F.col("seen")).alias("after"))
    change = lambda n, name: F.struct(F.lit(n).cast("bigint").alias("n"), f"{name}.removed", f"{name}.delivery")
    changes = states.where("before != after").select(
        "post_id", F.inline(F.array(change(-1, "before"), change(1, "after")))).where("delivery IS NOT NULL")
    return changes.select("*", "delivery.*").select(*POST_COLUMNS, "seq", "n", "removed")
