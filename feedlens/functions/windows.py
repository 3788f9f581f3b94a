"""Window arithmetic on microsecond timestamps.

Runs carry their own window lengths, so windows are computed with integer
arithmetic on ``unix_micros`` instead of the ``window()`` function (whose
durations must be literals).  Tumbling windows are aligned to the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_window_start(ts, length_us) -> Column:
    """Start of the epoch-aligned window of ``length_us`` microseconds holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, _col(length_us)))


def sliding_window_starts(ts, length_us, slide_us) -> Column:
    """Starts of every epoch-aligned window of ``length_us`` sliding by ``slide_us``
    that holds ``ts`` (length a multiple of slide): an array of length/slide values."""
    us = F.unix_micros(_col(ts))
    last = us - F.pmod(us, _col(slide_us))
    count = (_col(length_us) / _col(slide_us)).cast("bigint")
    return F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1),
                       lambda k: F.timestamp_micros(last - k * _col(slide_us)))


def period_index(ts, from_us, length_us) -> Column:
    """0-based index of the observation window holding ``ts`` (windows start at from_us)."""
    d = F.unix_micros(_col(ts)) - _col(from_us)
    return ((d - F.pmod(d, _col(length_us))) / _col(length_us)).cast("bigint")


def period_window_start(from_us, index, length_us) -> Column:
    return F.timestamp_micros(_col(from_us) + _col(index) * _col(length_us))
