"""Parsing and checking of tracking-run settings.

Each run names a word to track, a slide (batch interval), a window length and a
number of windows, all configured as strings of seconds.  A run can start only
when the three numbers are positive integers and the window is a whole number of
slides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import tracked_word, word_anchor, word_match_pattern

_POSITIVE_INT = "^[0-9]+$"
#: Start of the year 10000, in seconds since 1970.
LAST_SECOND = 253_402_300_800


def _positive_int(c: str):
    s = F.trim(F.col(c))
    n = F.when(s.rlike(_POSITIVE_INT), F.expr(f"try_cast(trim({c}) AS BIGINT)"))
    return F.when(n > 0, n)


def parse_run_settings(runs: DataFrame) -> DataFrame:
    """Typed settings of every configured run and why it cannot start (null if it can).

    problem: 'not_integer' when slide, window or count is not a positive integer;
    'slide_not_divisor' when the window is not a multiple of the slide;
    'too_long' when the period ends after the year 9999;
    'empty_word' when nothing is left of the keyword.
    """
    langs = F.filter(F.transform(F.split(F.col("languages"), ",", -1), lambda x: F.trim(x)),
                     lambda x: x != "")
    typed = runs.select(
        "run_id",
        tracked_word("keyword").alias("word"),
        _positive_int("batch_interval").alias("slide_s"),
        _positive_int("window_time").alias("window_s"),
        _positive_int("process_times").alias("windows"),
        langs.alias("languages"),
        F.col("started_at").alias("observe_from"),
    )
    span = F.try_multiply("window_s", "windows")
    end = F.try_add(F.unix_seconds(F.coalesce("observe_from", F.lit("1970-01-01").cast("timestamp"))), span)
    fits = F.coalesce(end < LAST_SECOND, F.lit(False))
    problem = (
        F.when(F.col("slide_s").isNull() | F.col("window_s").isNull() | F.col("windows").isNull(),
               F.lit("not_integer"))
        .when(F.col("window_s") % F.col("slide_s") != 0, F.lit("slide_not_divisor"))
        .when(~fits, F.lit("too_long"))
        .when(F.col("word") == "", F.lit("empty_word"))
    )
    return typed.select(
        "run_id", "word", "slide_s", "window_s", "windows", "languages", "observe_from",
        F.when(fits & F.col("observe_from").isNotNull(),
               F.timestamp_add("SECOND", span, F.col("observe_from"))).alias("observe_to"),
        problem.alias("problem"),
    ).withColumn("valid", F.col("problem").isNull())


def valid_runs(runs: DataFrame) -> DataFrame:
    """Runs that can start, with the columns the tracking operators need.

    A run is valid when slide, window and count are positive integers and the
    window is a multiple of the slide.  Microsecond forms of the period and window
    length are carried along for window arithmetic, and the word's match pattern
    and join anchor are precomputed once per run.
    """
    s = parse_run_settings(runs)
    return (s.where(F.col("problem").isNull() | (F.col("problem") == "empty_word"))
            .select(
                "run_id", "word", "slide_s", "window_s", "windows", "languages",
                "observe_from", "observe_to",
                (F.col("window_s") * F.col("windows")).alias("duration_s"),
                F.unix_micros("observe_from").alias("from_us"),
                F.unix_micros("observe_to").alias("to_us"),
                (F.col("window_s") * 1_000_000).alias("window_us"),
                (F.col("slide_s") * 1_000_000).alias("slide_us"),
                word_match_pattern("word").alias("pattern"),
                word_anchor("word").alias("anchor"),
            ))
