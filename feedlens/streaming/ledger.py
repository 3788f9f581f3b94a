"""A stored table of counts that a stream adds to, and that is compacted while it runs.

Every micro-batch adds entries: a key, and what to add to its count ``n``.  A count is the sum
of its entries.  Compaction puts one entry for each key in place of all before it.

Folders below the table's path:
  <g>/batches/batch_id=<b>   entries of micro-batch b
  <g>/compacted              one entry for each key, for all micro-batches before g
  generations                a row with g for each compaction that was completed

The highest such g is the one that counts (0 before any compaction).  Its row appears at once, so a
reader sees the entries before compaction or after it.  A compaction that was stopped before has
no effect and is written anew.  What it replaced stays until the next one or ``clear_replaced``,
so that queries already running can end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store


class Ledger:
    def __init__(self, spark: SparkSession, path: str, keys: str):
        """keys: the key columns with their types, as in a schema."""
        self.spark, self.path = spark, path
        self.schema = f"{keys}, n bigint"
        self.columns = spark.createDataFrame([], self.schema).columns
        self.keys = self.columns[:-1]

    def _generations(self) -> list[int]:
        log = store.read_log(self.spark, f"{self.path}/generations", "generation bigint")
        return [0] if log is None else sorted({0, *(r[0] for r in log.distinct().collect())})

    def add(self, entries: DataFrame, batch_id: int) -> None:
        """Stores a micro-batch's entries, in place of those of an earlier attempt."""
        generation = self._generations()[-1]
        if batch_id >= generation:  # else a repeated batch that has been compacted already
            store.write_batch(self._summed(entries), f"{self.path}/{generation}/batches", batch_id)

    def _summed(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.keys).agg(F.sum("n").alias("n")).where("n != 0")

    def entries(self) -> DataFrame:
        """All entries that count, as they are stored."""
        generation = self._generations()[-1]
        found = self.spark.createDataFrame([], self.schema)
        for part in ("compacted", "batches"):
            stored = store.read_log(self.spark, f"{self.path}/{generation}/{part}", self.schema)
            if stored is not None:
                found = found.unionByName(stored.select(*self.columns))
        return found

    def counts(self) -> DataFrame:
        """Each key with its count; keys whose count is 0 are left out."""
        return self._summed(self.entries())

    def compact(self, batch_id: int) -> None:
        """Puts one entry for each key in place of all entries up to a micro-batch.

        To be called between micro-batches, by the process that runs the stream."""
        self.clear_replaced()
        generation = batch_id + 1
        if generation > self._generations()[-1]:
            self.counts().write.mode("overwrite").parquet(f"{self.path}/{generation}/compacted")
            self._switch(generation)

    def compact_all(self) -> None:
        """Compacts whatever has been added so far, and empties what that replaces."""
        stored = store.read_log(self.spark, f"{self.path}/{self._generations()[-1]}/batches", f"{self.schema}, {store.BATCH} bigint")
        last = None if stored is None else stored.agg(F.max(store.BATCH)).first()[0]
        if last is not None:
            self.compact(last)
        self.clear_replaced()

    def _switch(self, generation: int) -> None:
        self.spark.createDataFrame([(generation,)], "generation bigint").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/generations")

    def clear_replaced(self) -> None:
        """Empties what the last compaction has replaced."""
        replaced = self._generations()[:-1]
        if replaced:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/{replaced[-1]}")
