"""Which rows classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from its key alone; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of the key.

    The same rows are chosen however the table is partitioned.
    """
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))
