"""Reading the post feed as a stream, and dropping repeated deliveries from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.tracking import POST_COLUMNS, dedupe_posts
from . import store


def start_copy(posts_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Land every row of the stream unchanged (the file sink's log makes each
    micro-batch land exactly once, also after a restart)."""
    return (posts_stream.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_dedupe(posts_stream: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None):
    """Store the first delivery of each post in every micro-batch.

    Deliveries can be read in any order, so an earlier one may still follow in a later
    micro-batch; ``first_deliveries`` takes the first of all that are stored.
    """
    return (posts_stream.writeStream
            .foreachBatch(lambda batch, batch_id: store.write_batch(dedupe_posts(batch), out, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """One row per post_id of what ``start_dedupe`` has stored so far."""
    return dedupe_posts(spark.read.parquet(out).select(*POST_COLUMNS))
