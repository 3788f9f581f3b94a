"""Periods in which a run's post volume clearly exceeds its usual level.

Each window of a run is either calm or in a burst.  A window in a burst costs the run's mean volume
less ln 2 for each of its posts, every burst costs ln T more (T: the run's windows up to the last with
a post), and calm windows cost nothing.  The cheapest division of the run is the result, so a single
busy window need not make a burst, nor a short dip end one.

How much dearer it is to be in a burst than calm after a window follows from the same number one
window before: held between 0 and ln T, plus the window's own cost.  Below 0 the window is in a burst,
from ln T on it is calm, and in between it is like the window after it.  Windows without posts are
never stored: a series of them only raises the number, so they are all alike and take one step.
A run has at most one row for each of its windows, however many posts it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LN2 = math.log(2)


def _excess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the excess cost of a burst after each window, and after the empty ones that follow it.

    Takes runs one after the other, each in order of its windows; one number is carried along."""
    run, value = None, 0.0
    for batch in batches:
        after_window, after_gap = [], []
        for run_id, posts, gap, mean, opening in zip(
                batch["run_id"], batch["posts"], batch["gap"], batch["mean"], batch["opening"]):
            if run_id != run:
                run, value = run_id, opening  # before its first window, a run is calm
            value = min(max(value, 0.0), opening) + mean - posts * LN2
            after_window.append(value)
            if gap:
                value = min(max(value, 0.0) + (gap - 1) * mean, opening) + mean
            after_gap.append(value)
        yield batch.assign(after_window=after_window, after_gap=after_gap)


def volume_bursts(counts: DataFrame) -> DataFrame:
    """(run_id, burst_start, burst_end, posts, weight) for each burst.

    counts: run_id, from_us, window_us, window_index and posts of every window that has posts.
    weight: what the burst saves against calm windows, before the cost of opening it."""
    totals = counts.groupBy("run_id").agg(F.sum("posts").alias("all_posts"), (F.max("window_index") + 1).alias("windows"))
    in_order = Window.partitionBy("run_id").orderBy("window_index")
    following = F.coalesce(F.lead("window_index").over(in_order) - F.col("window_index") - 1, F.lit(0))
    steps = (counts.withColumn("gap", following).join(totals, "run_id")
             .withColumn("mean", F.col("all_posts") / F.col("windows"))
             .withColumn("opening", F.log(F.col("windows").cast("double")))
             .select("run_id", "from_us", "window_us", "window_index", "posts", "gap", "mean", "opening"))
    schema = ("run_id bigint, from_us bigint, window_us bigint, window_index bigint, posts bigint, gap bigint, "
              "mean double, opening double, after_window double, after_gap double")
    walked = steps.repartition("run_id").sortWithinPartitions("run_id", "window_index").mapInPandas(_excess, schema)

    calm_gap = (F.col("gap") > 0) & (F.col("after_gap") >= F.col("opening"))
    known = (F.when(F.col("after_window") < 0, True).when(F.col("after_window") >= F.col("opening"), False)
             .when(calm_gap, False))
    backwards = Window.partitionBy("run_id").orderBy(F.desc("window_index")).rowsBetween(Window.unboundedPreceding, 0)
    states = (walked.withColumn("known", known)
              .withColumn("burst", F.coalesce(F.last("known", ignorenulls=True).over(backwards), F.lit(False)))
              .withColumn("goes_on", F.col("burst") & ~calm_gap))
    opens = F.when(~F.coalesce(F.lag("goes_on").over(in_order), F.lit(False)), F.col("window_index"))
    bursts = (states.withColumn("opens", opens).where("burst")
              .withColumn("first", F.last("opens", ignorenulls=True).over(in_order))
              .groupBy("run_id", "from_us", "window_us", "mean", "first")
              .agg(F.max("window_index").alias("last"), F.sum("posts").alias("posts")))
    at = lambda index: F.timestamp_micros(F.col("from_us") + index * F.col("window_us"))
    return bursts.select(
        "run_id", at(F.col("first")).alias("burst_start"), at(F.col("last") + 1).alias("burst_end"), "posts",
        (F.col("posts") * LN2 - F.col("mean") * (F.col("last") - F.col("first") + 1)).alias("weight"))
