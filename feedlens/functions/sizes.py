"""Broadcasting tables that are small by nature, once that has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def small_side(table: DataFrame, most: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """The table, marked for broadcast if it has at most ``most`` rows; else Spark chooses the join.

    Where a table that is cheaper to count bounds its size, ``bound`` is counted in its place."""
    counted = table if bound is None else bound
    return F.broadcast(table) if counted.limit(most + 1).count() <= most else table
