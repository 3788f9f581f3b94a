"""Parsing socket-framed text continuously as chunks arrive.

Each micro-batch is parsed together with the unfinished record each connection
carried from the previous batch (stored as a one-chunk-per-connection table
versioned by batch id).  Every piece followed by a '---' is final and emitted;
the last piece of each connection is carried on.  Because the carried text
starts right after a delimiter, re-scanning it with the new chunks finds exactly
the delimiters a scan of the whole stream would.  Outputs and carried state are
written per batch id, so a replayed batch rewrites the same rows.  When the
stream ends, ``flush`` emits the carried records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizes import small_side
from ..sources import framed
from . import store

_CARRY = ("conn_id bigint, chunk_id bigint, received_at timestamp, body string, "
          "next_record bigint")


def _carried(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    log = store.read_log(spark, state)
    if log is None:
        return spark.createDataFrame([], _CARRY)
    prev = log.where(F.col(store.BATCH) < batch_id)
    latest = prev.agg(F.max(store.BATCH)).first()[0]
    if latest is None:
        return spark.createDataFrame([], _CARRY)
    return prev.where(F.col(store.BATCH) == latest).drop(store.BATCH)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                  state: str) -> None:
    carried = _carried(spark, state, batch_id)
    chunks = (batch.select("conn_id", "chunk_id", "received_at", "body")
              .unionByName(carried.select("conn_id", "chunk_id", "received_at", "body")))
    pieces = framed.split_pieces(chunks).persist()
    # Where each connection's carried piece starts: the smallest chunk id it covers.
    starts = chunks.groupBy("conn_id").agg(F.min("chunk_id").alias("first_chunk"))
    offsets = small_side(carried.select("conn_id", "next_record"))
    done = pieces.where(~F.col("last"))
    records = framed.records_from_pieces(done)
    records = (records.join(offsets, "conn_id", "left")
               .withColumn("record_no", F.col("record_no") + F.coalesce("next_record", F.lit(1)) - 1)
               .select("conn_id", "record_no", "received_at", "user_name", "text"))
    store.write_batch(records, out, batch_id)
    kept = (done.where(F.col("text").contains("+++")).groupBy("conn_id")
            .agg(F.count(F.lit(1)).alias("_kept")))
    tails = (pieces.where(F.col("last")).join(starts, "conn_id")
             .join(offsets, "conn_id", "left").join(kept, "conn_id", "left")
             .select("conn_id", F.col("first_chunk").alias("chunk_id"), "received_at",
                     F.col("text").alias("body"),
                     (F.coalesce("next_record", F.lit(1)) + F.coalesce("_kept", F.lit(0)))
                     .alias("next_record")))
    # Connections whose carried piece is empty keep only their record counter.
    counters = (offsets.join(kept, "conn_id", "full")
                .join(tails.select("conn_id"), "conn_id", "left_anti")
                .select("conn_id", F.lit(None).cast("bigint").alias("chunk_id"),
                        F.lit(None).cast("timestamp").alias("received_at"),
                        F.lit("").alias("body"),
                        (F.coalesce("next_record", F.lit(1)) + F.coalesce("_kept", F.lit(0)))
                        .alias("next_record")))
    store.write_batch(tails.unionByName(counters), state, batch_id)
    pieces.unpersist()


def start(spark: SparkSession, chunk_stream: DataFrame, out: str, state: str, checkpoint: str,
          trigger: dict | None = None):
    return (chunk_stream.writeStream
            .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out, state))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def flush(spark: SparkSession, state: str) -> DataFrame:
    """Records still carried when the stream ended (each connection's last piece,
    if it holds '+++')."""
    carried = _carried(spark, state, 1 << 62)
    tails = carried.where(F.col("body").contains("+++"))
    parts = F.split(F.col("body"), framed.SEP_REGEX, 2)
    return tails.select("conn_id", F.col("next_record").alias("record_no"), "received_at",
                        parts[0].alias("user_name"), parts[1].alias("text"))


def emitted(spark: SparkSession, out: str, state: str) -> DataFrame:
    """All records: those emitted by the batches plus the flushed tails."""
    log = store.read_log(spark, out)
    flushed = flush(spark, state)
    if log is None:
        return flushed
    return log.drop(store.BATCH).unionByName(flushed)


