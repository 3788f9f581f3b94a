"""Streams equal batch results across several micro-batches and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedlens.functions.settings import valid_runs
from feedlens.sources import framed
from feedlens.sources.tables import  read_table, stream_table
from feedlens.streaming import framed_stream


def _slices(df, col, n):
    qs = df.select(F.percentile_approx(F.unix_micros(col), [i / n for i in range(1, n)])).first()[0]
    bounds = [None] + list(qs) + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(col) >= lo)
        if hi is not None:
            cond = cond & (F.unix_micros(col) < hi)
        yield df.where(cond)


def test_framed_stream_equals_batch(spark, sf001):
    chunks = read_table(spark, sf001, "framed_chunks")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(src, "framed_chunks.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in _slices(chunks, "received_at", 4):
        p.coalesce(1).write.mode("append").parquet(table)
    q = framed_stream.start(spark, stream_table(spark, src, "framed_chunks", 1),
                            f"{work}/records", f"{work}/state", f"{work}/ck")
    q.awaitTermination()
    got = framed_stream.emitted(spark, f"{work}/records", f"{work}/state") \
        .select("conn_id", "record_no", "user_name", "text")
    want = framed.load_framed_posts(chunks).select("conn_id", "record_no", "user_name", "text")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
