"""Distributed prefix scans (running sums and maxima) over long ordered groups.

A running aggregate with ``Window.partitionBy(group).orderBy(key)`` sends a whole
group to one task.  For groups that can be as large as the data (one socket
connection, say), the scan is done in two levels instead: rows are cut into
blocks of bounded size by their order key, each block is scanned on its own, and
only the per-block totals (one row per block) are scanned per group and joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_KEYS = 1 << 14


def prefix_scan(df: DataFrame, group: str, order: str, value: str, out: str,
                how: str = "sum", inclusive: bool = False,
                block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Adds ``out``: the running ``how`` ('sum' or 'max') of ``value`` over the rows
    of the same ``group`` ordered by ``order`` (a unique, non-negative integer key
    within the group); exclusive of the current row unless ``inclusive``.
    Empty prefixes give 0 for sums and null for maxima."""
    agg = F.sum if how == "sum" else F.max
    blk = "_scan_block"
    d = df.withColumn(blk, F.floor(F.col(order) / block_keys))
    frame = Window.partitionBy(group, blk).orderBy(order)
    upto = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_scan_in", agg(value).over(upto))
    totals = d.groupBy(group, blk).agg(agg(value).alias("_scan_tot"))
    before = Window.partitionBy(group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_scan_prev", agg("_scan_tot").over(before)).drop("_scan_tot")
    d = d.join(totals, [group, blk], "left")
    if how == "sum":
        res = F.coalesce("_scan_prev", F.lit(0)) + F.coalesce("_scan_in", F.lit(0))
    else:
        res = F.greatest("_scan_prev", "_scan_in")
    return d.withColumn(out, res).drop(blk, "_scan_in", "_scan_prev")
