"""Declared schemas and readers for the service's stored tables.

Every reader passes an explicit schema, so no job pays for (or depends on)
schema inference, and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FRAMED_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CORPUS_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TRACKING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("batch_interval", T.StringType()),
    T.StructField("window_time", T.StringType()),
    T.StructField("process_times", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("languages", T.StringType()),
])

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "feed_messages": FEED_MESSAGES,
    "framed_chunks": FRAMED_CHUNKS,
    "corpus_lines": CORPUS_LINES,
    "stop_words": STOP_WORDS,
    "tracking_runs": TRACKING_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one stored table folder as an unbounded stream with its declared schema.

    The folder is watched for new Parquet files; each micro-batch reads the files
    that arrived since the last one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob naming the table (a single file or a folder of files), so the source
    # lists the parent folder and picks up the table's files as they appear.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
