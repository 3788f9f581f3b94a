"""Keyed result tables that streaming jobs update in place.

Plain Parquet has no MERGE, so a keyed table is kept as a changelog: every
micro-batch writes the rows it changes into its own ``batch_id`` partition
(overwriting that partition, so a replayed batch leaves the table as it was),
and readers take, per key, the row of the latest batch.  Values written are
absolute (the count over everything received so far), never increments, so
applying an update twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Store one batch's changed rows (replacing an earlier attempt of the same batch),
    partitioned by the columns ``by`` within the batch."""
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *by).parquet(path))


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as err:  # an empty log has no files yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row per key."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH)


def current_groups(log: DataFrame, group_keys: list[str], snapshot_every: int = 1 << 62) -> DataFrame:
    """Rows of the latest batch that wrote each group (a group's rows are replaced
    together, e.g. a window's whole ranking).  Where every ``snapshot_every``th batch writes
    all groups, nothing older than the last of these is read."""
    last = log.agg(F.max(BATCH)).first()[0]
    if last is not None:
        log = log.where(F.col(BATCH) >= last - last % snapshot_every)
    latest = log.groupBy(*group_keys).agg(F.max(BATCH).alias("_latest"))
    return (log.join(latest, group_keys)
            .where(F.col(BATCH) == F.col("_latest")).drop("_latest", BATCH))


def upsert(updates: DataFrame, path: str, batch_id: int) -> None:
    """Merge rows replacing stored rows with equal keys (see module docstring)."""
    write_batch(updates, path, batch_id)

