"""Spark session settings and shared storage locations.

Jobs that persist intermediate state (streaming checkpoints, landed tables, saved
models, report tables) write below the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``).  Where it is unset they use a folder below
the warehouse, which on a cluster must be shared storage too.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every feedlens job relies on: UTC wall clock for window labels, AQE so
# shuffle partition counts and join strategies adapt to the data actually seen.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Of repeated keys in a JSON object the last counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings feedlens assumes (safe to call repeatedly)."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            # The state store provider is fixed per checkpoint; only set it when
            # nothing else chose one.
            if spark.conf.get(key, None):
                continue
        spark.conf.set(key, value)
    shared_root(spark)  # makes sure checkpoint() has a folder to write to
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder set
    with ``setCheckpointDir``).  When neither is configured, a folder below the
    session's warehouse (``spark.sql.warehouse.dir``, shared storage on a
    cluster) is used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        root = getter() if getter else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/feedlens-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_location(spark: SparkSession, name: str, data_dir: str, *settings: DataFrame) -> str:
    """Where a job keeps what it writes about the tables of ``data_dir``: the same folder at
    every call, so that a stream resumes there and a report replaces the one before.

    What a stream has stored holds for the ``settings`` that it ran with (runs, stop words, lines
    that a model was trained on).  With other rows in them it begins anew in another folder."""
    key = data_dir.rstrip("/")
    for rows in settings:
        key += str(tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()))
    return f"{shared_root(spark)}/feedlens/{name}-{hashlib.sha256(key.encode()).hexdigest()[:12]}"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared root for one job run."""
    return f"{shared_root(spark)}/feedlens/{name}-{uuid.uuid4().hex[:12]}"
