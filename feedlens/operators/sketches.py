"""Approximate counts with bounded memory: HyperLogLog++ for distinct authors, Spark's
sketch of frequent items for top terms, and a Count-Min sketch for term totals.

The Count-Min sketch is built with DataFrame aggregates: each term occurrence
adds 1 to one counter in each of ``depth`` rows (bucket = xxhash64(term, row)
mod ``width``), so the sketch per run holds depth x width counters however large
the vocabulary.  A term's estimate is the minimum of its counters: never below
the exact count, and above it by at most eps * N with probability 1 - delta
(width = ceil(e / eps), depth = ceil(ln(1 / delta))).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .volume import with_tumbling_window


def approx_distinct_authors(rp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per run and tumbling window."""
    return (with_tumbling_window(rp).groupBy("run_id", "window_start")
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("user_name", rsd))
                 .cast("bigint").alias("authors_est")))


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _buckets(df: DataFrame, width: int, depth: int) -> DataFrame:
    return (df.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
            .withColumn("bucket", F.pmod(F.xxhash64("term", "row"), F.lit(width))))


def count_min_estimates(tokens: DataFrame, eps: float, delta: float) -> DataFrame:
    """(run_id, term, n_est) for every term occurring in a run's tokens."""
    width, depth = sketch_shape(eps, delta)
    sketch = (_buckets(tokens.select("run_id", "term"), width, depth)
              .groupBy("run_id", "row", "bucket").agg(F.count(F.lit(1)).alias("c")))
    terms = _buckets(tokens.select("run_id", "term").distinct(), width, depth)
    return (terms.join(sketch, ["run_id", "row", "bucket"])
            .groupBy("run_id", "term").agg(F.min("c").cast("bigint").alias("n_est")))


def approx_top_terms(tokens: DataFrame, label: str, k: int = 9, tracked: int = 10_000) -> DataFrame:
    """Top k terms per run by estimated count, ordered by estimate then term.

    Only ``tracked`` terms per run are held at a time.  With 10,000 an estimate is off by
    less than 0.1 % of the run's tokens."""
    items = tokens.groupBy("run_id").agg(F.expr(f"approx_top_k(term, {10 * k}, {tracked})").alias("top"))
    w = Window.partitionBy("run_id").orderBy(F.desc("count"), F.asc("item"))
    return (items.select("run_id", F.inline("top")).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("run_id", "rank", F.col("item").alias(label), "count"))
