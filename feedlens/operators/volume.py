"""Post volume and author counts per window.

Inputs are the per-run posts of ``tracking.run_posts`` (one row per run and
post).  Counting is a two-phase aggregate keyed by (run, window); distinct author
counts let Catalyst plan the distinct as a map-side de-duplication of
(run, window, name) before the shuffle, so a prolific author costs one row per
map task, not one per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import epoch_window_start, sliding_window_starts


def with_tumbling_window(rp: DataFrame, time_col: str = "t") -> DataFrame:
    """Adds the epoch-aligned tumbling window (of the run's window length)."""
    start = epoch_window_start(time_col, "window_us")
    return rp.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + F.col("window_us")))


def posts_per_window(rp: DataFrame) -> DataFrame:
    return (with_tumbling_window(rp).groupBy("run_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def authors_per_window(rp: DataFrame) -> DataFrame:
    return (with_tumbling_window(rp).groupBy("run_id", "window_start")
            .agg(F.count_distinct("user_name").alias("authors")))


def window_volume(rp: DataFrame, time_col: str = "t") -> DataFrame:
    """Posts and distinct authors per run and non-empty tumbling window."""
    return (with_tumbling_window(rp, time_col).groupBy("run_id", "window_start")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("user_name").alias("authors")))


def sliding_window_volume(rp: DataFrame) -> DataFrame:
    """Posts and distinct authors per run and non-empty sliding window (length
    window_time, starting at every epoch-aligned multiple of the slide)."""
    exploded = rp.select("run_id", "user_name", "window_us",
                         F.explode(sliding_window_starts("t", "window_us", "slide_us"))
                         .alias("window_start"))
    return (exploded.groupBy("run_id", "window_start", "window_us")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("user_name").alias("authors"))
            .select("run_id", "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.col("window_us"))
                    .alias("window_end"), "posts", "authors"))


def total_authors(rp: DataFrame, runs: DataFrame) -> DataFrame:
    """author_windows (sum of per-window distinct names) and distinct_authors (over
    the whole run), with zeros for runs without posts."""
    per_window = (authors_per_window(rp).groupBy("run_id")
                  .agg(F.sum("authors").alias("author_windows")))
    overall = rp.groupBy("run_id").agg(F.count_distinct("user_name").alias("distinct_authors"))
    return (runs.select("run_id")
            .join(per_window, "run_id", "left").join(overall, "run_id", "left")
            .select("run_id",
                    F.coalesce("author_windows", F.lit(0)).cast("bigint").alias("author_windows"),
                    F.coalesce("distinct_authors", F.lit(0)).cast("bigint")
                    .alias("distinct_authors")))


def period_grid(runs: DataFrame) -> DataFrame:
    """One row per run and observation window i (0..windows-1).  Its size is set by
    the run settings, not by the data."""
    return runs.select(
        "run_id", "from_us", "window_us",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("windows") - 1)).alias("window_index"),
    ).withColumn("window_start",
                 F.timestamp_micros(F.col("from_us") + F.col("window_index") * F.col("window_us")))


def volume_timeline(rp: DataFrame, runs: DataFrame) -> DataFrame:
    """Posts per observation window, empty windows as zero, labelled HH:mm:ss (UTC)."""
    return timeline_of(rp.groupBy("run_id", "window_index").agg(F.count(F.lit(1)).alias("n")), runs)


def timeline_of(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """The timeline from the counts ``n`` of the windows that are not empty."""
    return (period_grid(runs).join(counts, ["run_id", "window_index"], "left")
            .select("run_id", "window_start",
                    F.date_format("window_start", "HH:mm:ss").alias("time_label"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "window_index"))


def total_posts(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy("run_id").agg(F.sum("n").cast("bigint").alias("posts"))


def sliding_volume_timeline(rp: DataFrame, runs: DataFrame) -> DataFrame:
    """Posts per overlapping window (start = observe_from + i*slide, before the end
    of the period), zeros included, for runs whose window exceeds the slide."""
    sliding = runs.where(F.col("window_s") > F.col("slide_s"))
    grid = sliding.select(
        "run_id", "from_us", "slide_us", "window_us",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             ((F.col("to_us") - F.col("from_us")) / F.col("slide_us"))
                             .cast("bigint") - 1)).alias("i"))
    # Each post lies in the windows i with start <= t < start + window: i from
    # ceil((t - from - window + 1) / slide) to floor((t - from) / slide).
    d = F.unix_micros("t") - F.col("from_us")
    hi = ((d - F.pmod(d, F.col("slide_us"))) / F.col("slide_us")).cast("bigint")
    per_post = (rp.join(sliding.select("run_id"), "run_id", "left_semi")
                .select("run_id", F.explode(F.sequence(
                    F.greatest(F.lit(0).cast("bigint"),
                               hi - (F.col("window_us") / F.col("slide_us")).cast("bigint") + 1),
                    hi)).alias("i")))
    counts = per_post.groupBy("run_id", "i").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["run_id", "i"], "left")
            .select("run_id",
                    F.timestamp_micros(F.col("from_us") + F.col("i") * F.col("slide_us"))
                    .alias("window_start"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def late_rows(posts: DataFrame, window_s: int = 60, allowance_s: int = 600) -> DataFrame:
    """Rows whose arrival is at or after their event window's end plus an allowance,
    with the delay in whole seconds."""
    w_us = window_s * 1_000_000
    end = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(w_us)) + w_us)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000)
    return (posts.where(F.col("ts").isNotNull())
            .withColumn("delay_s", delay.cast("bigint"))
            .withColumn("late", F.col("received_at") >= F.timestamp_add("SECOND", F.lit(allowance_s), end)))


def late_row_audit(posts: DataFrame) -> DataFrame:
    """Per UTC hour of event time: rows, late rows and the largest delay."""
    return (late_rows(posts)
            .groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("late").alias("late_rows"),
                 F.max("delay_s").alias("max_delay_s")))
