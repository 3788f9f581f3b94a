"""Selecting each tracking run's posts.

A run's posts are the feed posts (one row per post_id) with author, text and
event time present, a language tag among the run's languages, an event time
inside the run's observation period, and text that mentions the run's word as a
whole word (case ignored).

Matching many runs against a large feed is done as an equi-join, not a cross
join: every whole-word occurrence of a word makes the word's first maximal
word-character run (its *anchor*) one of the text's maximal word runs.  Posts
are joined to runs on that anchor (the run table is broadcast after its size is
checked) and each candidate pair is then confirmed with the exact whole-word
pattern.  Repeated deliveries are collapsed after the filters, so only matching
rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import word_runs
from ..functions.windows import period_index

# Largest run table that is broadcast to the scan; larger tables are joined by a
# shuffle on the anchor.
MAX_BROADCAST_RUNS = 100_000

POST_COLUMNS = ["post_id", "ts", "received_at", "user_id", "user_name", "lang", "text"]

# Run settings carried along with each matched post for the window arithmetic.
RUN_COLUMNS = ["run_id", "word", "slide_s", "window_s", "windows", "from_us", "to_us",
               "window_us", "slide_us", "observe_from", "duration_s"]


def run_table_summary(runs: DataFrame):
    """Size and bounds of a (small) run table, used for broadcast decisions and to
    push global filters into the post scan.  Returns one Row."""
    return runs.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("from_us").alias("first_from"),
        F.max("to_us").alias("last_to"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("languages")))).alias("langs"),
        F.array_sort(F.collect_set("anchor")).alias("anchors"),
    ).first()


def _micros(us: int):
    return F.timestamp_micros(F.lit(us).cast("bigint"))


def _runs_side(runs: DataFrame, n: int) -> DataFrame:
    return F.broadcast(runs) if n <= MAX_BROADCAST_RUNS else runs


def match_words(posts: DataFrame, runs: DataFrame, summary=None) -> DataFrame:
    """Pairs (run, post row) where the post's lower-cased text holds the run's word
    as a whole word.  Keeps every input row (repeats included) and the run columns."""
    summary = summary or run_table_summary(runs)
    side = _runs_side(runs, summary.n)
    lowered = posts.where(F.col("text").isNotNull()).withColumn("_lower", F.lower("text"))
    anchors = [a for a in summary.anchors if a]
    if summary.n <= MAX_BROADCAST_RUNS:
        # Only explode the word runs that can match some run's anchor.
        cand_tokens = F.array_intersect(word_runs("_lower"), F.array(*[F.lit(a) for a in anchors])) \
            if anchors else F.array().cast("array<string>")
    else:
        cand_tokens = word_runs("_lower")
    tokens = lowered.select("*", F.explode(cand_tokens).alias("_anchor"))
    anchored = tokens.join(side.where(F.col("anchor") != ""),
                           tokens["_anchor"] == side["anchor"], "inner").drop("_anchor")
    matched = anchored
    if "" in summary.anchors:
        # Words with no letter, digit or underscore have no anchor; those (rare)
        # runs are checked against every post by pattern alone.
        loose = lowered.join(side.where(F.col("anchor") == ""),
                             F.expr("_lower RLIKE pattern"), "inner")
        matched = matched.unionByName(loose.select(*matched.columns))
    return matched.where(F.expr("_lower RLIKE pattern")).drop("_lower")


def prefilter_posts(posts: DataFrame, summary, time_col: str = "ts") -> DataFrame:
    """Filters implied by every run, pushed into the post scan: required columns
    present, language among some run's languages, time inside the union of the
    observation periods."""
    cond = (F.col("user_name").isNotNull() & F.col("text").isNotNull()
            & F.col("lang").isin(list(summary.langs or [])))
    if time_col == "ts":
        cond = cond & F.col("ts").isNotNull()
        if summary.first_from is not None:
            cond = cond & (F.col("ts") >= _micros(summary.first_from)) & \
                (F.col("ts") < _micros(summary.last_to))
    elif summary.last_to is not None:
        # Only rows after every period can be dropped early: an earlier row might
        # be a post's first arrival.
        cond = cond & (F.col(time_col) < _micros(summary.last_to))
    return posts.where(cond)


def run_post_rows(posts: DataFrame, runs: DataFrame, time_col: str = "ts",
                  summary=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matching (run, post row) pairs before repeated deliveries are collapsed:
    word, language and (for event time) observation period checked.  Works on
    batch and streaming posts alike.  ``keep`` names further columns of the posts."""
    summary = summary or run_table_summary(runs)
    pre = prefilter_posts(posts.select(*POST_COLUMNS, *keep), summary, time_col)
    pairs = match_words(pre, runs.select(*RUN_COLUMNS, "languages", "pattern", "anchor"), summary)
    pairs = pairs.where(F.array_contains("languages", F.col("lang"))).drop("languages", "pattern",
                                                                          "anchor")
    if time_col == "ts":
        pairs = pairs.where((F.unix_micros("ts") >= F.col("from_us")) &
                            (F.unix_micros("ts") < F.col("to_us")))
    return pairs


def with_period_index(rows: DataFrame, time_col: str = "ts") -> DataFrame:
    return rows.withColumn("t", F.col(time_col)) \
        .withColumn("window_index", period_index("t", "from_us", "window_us"))


def run_posts(posts: DataFrame, runs: DataFrame, time_col: str = "ts") -> DataFrame:
    """Each valid run's posts, one row per (run_id, post_id).

    ``runs`` is the output of ``valid_runs``.  With ``time_col='received_at'`` a
    post's time is its earliest arrival instead of its event time.
    Columns: run settings (RUN_COLUMNS) + post columns + ``t`` (the post's time)
    and ``window_index`` (0-based window of the observation period).
    """
    keys = ["run_id", "post_id"]
    pairs = run_post_rows(posts, runs, time_col)
    one = (pairs.groupBy(*keys)
           .agg(F.min("received_at").alias("received_at"),
                *[F.any_value(c).alias(c) for c in RUN_COLUMNS + POST_COLUMNS
                  if c not in keys + ["received_at"]]))
    if time_col != "ts":
        one = one.where((F.unix_micros(time_col) >= F.col("from_us")) &
                        (F.unix_micros(time_col) < F.col("to_us")))
    return with_period_index(one, time_col)


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: its first delivery.  Deliveries at the same time are ordered
    by their other values, so the result does not depend on how the rows are stored."""
    order = ["received_at", "ts", "user_id", "user_name", "lang", "text"]
    return (posts.groupBy("post_id").agg(F.min(F.struct(*order)).alias("p"))
            .select("post_id", "p.*").select(*POST_COLUMNS))


def drop_incomplete_posts(posts: DataFrame) -> DataFrame:
    """Post rows with both an author name and a text (blank ones kept)."""
    return posts.where(F.col("user_name").isNotNull() & F.col("text").isNotNull())


def incomplete_posts(posts: DataFrame) -> DataFrame:
    """(lacks_name, lacks_text, rows): how many rows drop_incomplete_posts leaves out."""
    return (posts.groupBy(F.col("user_name").isNull().alias("lacks_name"), F.col("text").isNull().alias("lacks_text"))
            .agg(F.count(F.lit(1)).alias("rows")).where("lacks_name OR lacks_text"))


def filter_language(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, post_id, lang) for every run and distinct post whose language tag is
    exactly one of the run's languages; an equi-join on the tag."""
    summary = run_table_summary(runs)
    run_langs = runs.select("run_id", F.explode(F.array_distinct("languages")).alias("lang"))
    tagged = posts.where(F.col("lang").isin(list(summary.langs or []))).select("post_id", "lang")
    return (tagged.join(_runs_side(run_langs, summary.n), "lang")
            .dropDuplicates(["run_id", "post_id"])
            .select("run_id", "post_id", "lang"))


def filter_tracked(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, post_id) for every run and distinct post whose text mentions the
    run's word as a whole word, over all times and languages."""
    pairs = match_words(posts.select("post_id", "text"),
                        runs.select("run_id", "pattern", "anchor"), run_table_summary(runs))
    return pairs.select("run_id", "post_id").distinct()


def bounded_observation(run_posts_df: DataFrame) -> DataFrame:
    return run_posts_df.select("run_id", "post_id", "ts", "window_index")
