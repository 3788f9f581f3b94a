"""Columns that are costly to compute and used many times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once for each row.

    Spark moves a filter below the columns that it tests, and then computes these anew wherever
    the filter names them.  It does not do so with what an array is exploded to."""
    return rows.select("*", F.explode(F.array(value)).alias(name))
