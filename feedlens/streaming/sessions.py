"""Sessions in which authors take part in the talk about a tracked word, kept current by a stream.

A late post can lengthen a session or join two, and an earlier delivery of a post can take it from one
author and give it to another.  So the stream keeps the times of each author's posts as counts that can
go down, and after every micro-batch writes anew the sessions of the authors whose posts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import store
from .changes import post_changes
from .ledger import Ledger
from .tracked import COMPACT_EVERY, run_changes

POST_TIMES = "run_id bigint, user_id bigint, ts timestamp"
AUTHOR = ["run_id", "user_id"]
#: A post that comes later than this after the one before it starts a new session.
PAUSE_US = 30 * 60 * 1_000_000


def author_sessions(times: DataFrame) -> DataFrame:
    """(run_id, user_id, session_start, session_end, posts) from the times of posts, ``n`` at each.

    Times are put into slots as long as the pause first.  Those in one slot are always in one session,
    so an author has one row for each slot to sort, however many posts there are."""
    slots = (times.groupBy(*AUTHOR, F.expr(f"floor(unix_micros(ts) / {PAUSE_US})").alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("n").alias("n")))
    in_order = Window.partitionBy(*AUTHOR).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause > PAUSE_US, F.lit(True)), F.col("first"))
    return (slots.withColumn("begins", begins)
            .withColumn("session_start", F.last("begins", ignorenulls=True).over(in_order))
            .groupBy(*AUTHOR, "session_start").agg(F.max("last").alias("session_end"), F.sum("n").alias("posts")))


def start(events: DataFrame, runs: DataFrame, times: Ledger, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps the sessions of the runs' authors in ``out`` while deliveries of posts arrive.

    Posts without an author id belong to no session."""
    def update(batch: DataFrame, batch_id: int) -> None:
        changes = run_changes(batch, runs).select(*AUTHOR, "ts", "n").checkpoint()
        times.add(changes, batch_id)
        authors = changes.select(*AUTHOR).distinct()
        sessions = author_sessions(times.counts().join(authors, AUTHOR, "left_semi"))
        # An author without posts left gets an empty row, which replaces the sessions stored before.
        store.write_batch(authors.join(sessions, AUTHOR, "left"), out, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            times.compact(batch_id)

    return (post_changes(events).writeStream.outputMode("update").foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def stored_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The current sessions."""
    schema = ("run_id bigint, user_id bigint, session_start timestamp, session_end timestamp, posts bigint, "
              f"{store.BATCH} bigint")
    log = store.read_log(spark, out, schema)
    if log is None:
        log = spark.createDataFrame([], schema)
    return store.current_groups(log, AUTHOR).where("posts IS NOT NULL")
