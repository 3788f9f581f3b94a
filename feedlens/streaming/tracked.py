"""Per-window results of tracking runs, kept as counts that changes of posts add to.

An entry counts something in a run's window: posts, posts predicted positive, posts removed, an
author's posts, or occurrences of a keyword or hashtag.  Posts, positives and removed posts are
counted in windows of the observation period where ``period`` is set, else in tumbling ones like
everything else.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import epoch_window_start, period_window_start
from ..operators import sentiment, terms, tracking, volume
from ..plans import report
from .changes import post_changes
from .ledger import Ledger

WINDOW_COUNTS = "run_id bigint, window_start timestamp, kind string, term string"
LANDED = ("post_id bigint, seq bigint, ts timestamp, received_at timestamp, user_id bigint, user_name string, "
          "lang string, text string")
#: Micro-batches between two compactions.
COMPACT_EVERY = 20


def run_changes(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Changes of each run's posts."""
    return tracking.with_period_index(tracking.run_post_rows(changes, runs, keep=("n", "removed")))


def _entries(rows: DataFrame, kind: str, term: str | None = None) -> DataFrame:
    return rows.select("run_id", "window_start", F.lit(kind).alias("kind"),
                       (F.col(term) if term else F.lit("")).alias("term"), "n")


def post_entries(rp: DataFrame, period: bool = False) -> DataFrame:
    """posts and removed of each window."""
    start = period_window_start("from_us", "window_index", "window_us") if period else epoch_window_start("t", "window_us")
    rp = rp.withColumn("window_start", start)
    return _entries(rp.where("NOT removed"), "posts").unionByName(_entries(rp.where("removed"), "removed"))


def term_entries(rp: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of keywords and hashtags, none of them left out."""
    return _entries(terms.run_keyword_tokens(rp, stop_words, "n"), "keyword", "term").unionByName(
        _entries(terms.run_hashtag_tokens(rp, "n"), "hashtag", "term"))


def report_entries(rp: DataFrame, stop_words: DataFrame, model: PipelineModel) -> DataFrame:
    """All that the report tables are built from."""
    start = period_window_start("from_us", "window_index", "window_us")
    scored = sentiment.predict(model, rp.withColumn("window_start", start), ["run_id", "window_start", "n"])
    authors = volume.with_tumbling_window(rp)
    return (post_entries(rp, period=True).unionByName(_entries(scored.where("prediction = 1"), "positives"))
            .unionByName(_entries(authors, "author", "user_name")).unionByName(term_entries(rp, stop_words)))


def start(events: DataFrame, runs: DataFrame, counts: Ledger, entries, checkpoint: str, landed: Ledger | None = None,
          compact_every: int = COMPACT_EVERY, after_batch=None, trigger: dict | None = None):
    """Adds every change of the runs' posts to ``counts``, and the posts themselves to ``landed``.

    entries: makes the entries from changes of the runs' posts.  ``after_batch`` is called once a
    micro-batch is stored."""
    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Stored, as a plan that names a batch several times reads only the first from the cache, and
        # would follow the posts anew for each kind of entry.
        counts.add(entries(run_changes(batch, runs).checkpoint()), batch_id)
        if landed is not None:
            landed.add(batch.where("NOT removed"), batch_id)
        batch.unpersist()
        if (batch_id + 1) % compact_every == 0:
            for ledger in filter(None, (counts, landed)):
                ledger.compact(batch_id)
        if after_batch:
            after_batch()

    return (post_changes(events).writeStream.outputMode("update").foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def rankings(counts: DataFrame) -> DataFrame:
    """Each window's top keywords and hashtags."""
    found = [terms.tag_kind(terms.window_top(counts.where(F.col("kind") == kind)), kind) for kind in ("keyword", "hashtag")]
    return found[0].unionByName(found[1])


def publish_rankings(counts: Ledger, view: str) -> None:
    """Makes the current rankings readable by SQL, as a temporary view."""
    rankings(counts.counts()).createOrReplaceTempView(view)


def report_parts(counts: DataFrame, runs: DataFrame) -> dict:
    """The pieces of the report from the windows' counts alone."""
    of_kind = lambda kind: counts.where(F.col("kind") == kind)
    windows = runs.select("run_id", "from_us", "window_us")
    timeline = of_kind("posts").join(windows, "run_id").select(
        "run_id", "n", F.expr("(unix_micros(window_start) - from_us) DIV window_us").alias("window_index"))
    authors = of_kind("author").groupBy("run_id").agg(F.count(F.lit(1)).alias("author_windows"))
    shares = counts.groupBy("run_id").agg(F.sum(F.when(F.col("kind") == "posts", F.col("n"))).alias("posts"),
                                          F.coalesce(F.sum(F.when(F.col("kind") == "positives", F.col("n"))), F.lit(0))
                                          .alias("positives"))
    return {"timeline": volume.timeline_of(timeline, runs),
            "authors": runs.select("run_id").join(authors, "run_id", "left").select(
                "run_id", F.coalesce("author_windows", F.lit(0)).cast("bigint").alias("author_windows")),
            **report.related_parts(rankings(counts), runs),
            "ratio": sentiment.share_rows(runs.select("run_id").join(shares, "run_id", "left"))}
