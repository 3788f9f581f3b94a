"""Keywords and hashtags that appear alongside a tracked word.

Counts are two-phase aggregates keyed by (run, window, term).  Per-window top-k
uses ``row_number`` over (run, window) with a ``<= k`` filter, which Spark plans
as a ``WindowGroupLimit``: each map task keeps at most k rows per window before
the shuffle, so a burst window never moves its whole vocabulary.  The stop list
is a small configuration table, broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizes import small_side
from ..functions.text import hashtag_terms, keyword_terms, whitespace_tokens
from .volume import period_grid, with_tumbling_window

# Largest stop list that is broadcast; longer lists are joined by a shuffle.
MAX_BROADCAST_STOP_WORDS = 1_000_000

PER_WINDOW_K = 100
RELATED_K = 9


def distinct_texts(posts: DataFrame) -> DataFrame:
    """One row per post_id with a text (repeated deliveries carry the same text)."""
    return posts.where(F.col("text").isNotNull()).select("post_id", "text") \
        .dropDuplicates(["post_id"])


def normalize_posts(posts: DataFrame) -> DataFrame:
    from ..functions.text import normalize_text
    return distinct_texts(posts).select("post_id", normalize_text("text").alias("clean"))


def keyword_tokens(posts: DataFrame) -> DataFrame:
    return distinct_texts(posts).select(
        "post_id", F.posexplode(keyword_terms("text")).alias("pos", "term"))


def hashtag_tokens(posts: DataFrame) -> DataFrame:
    return distinct_texts(posts).select(
        "post_id", F.posexplode(hashtag_terms("text")).alias("pos", "term"))


def stop_word_side(stop_words: DataFrame) -> DataFrame:
    """The distinct stop words as a join side (exact, case-sensitive, untrimmed)."""
    side = stop_words.select(F.col("word").alias("term")).where(F.col("term").isNotNull()).distinct()
    return small_side(side, MAX_BROADCAST_STOP_WORDS)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return tokens.join(stop_word_side(stop_words), "term", "left_anti")


def run_keyword_tokens(rp: DataFrame, stop_words: DataFrame, *keep: str) -> DataFrame:
    """Keyword tokens of each run's posts, stop words removed, with the window and columns to keep."""
    toks = with_tumbling_window(rp).select(
        "run_id", "post_id", "window_start", "window_index", *keep,
        F.explode(keyword_terms("text")).alias("term"))
    return remove_stop_words(toks, stop_words)


def run_hashtag_tokens(rp: DataFrame, *keep: str) -> DataFrame:
    return with_tumbling_window(rp).select(
        "run_id", "post_id", "window_start", "window_index", *keep,
        F.explode(hashtag_terms("text")).alias("term"))


def term_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("run_id", "window_start", "term").agg(F.count(F.lit(1)).alias("n"))


def window_top(counts: DataFrame, k: int | None = PER_WINDOW_K) -> DataFrame:
    """Per (run, window): terms by n descending then term (code point) ascending,
    1-based rank; the first k kept (all when k is None)."""
    w = Window.partitionBy("run_id", "window_start").orderBy(F.desc("n"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k else ranked


def tag_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.select("run_id", "window_start", F.lit(kind).alias("kind"), "term", "n", "rank")


def exclude_tracked_term(tops: DataFrame, runs: DataFrame) -> DataFrame:
    """Drops the run's word from keyword rankings and '#word' from hashtag rankings;
    ranks are not renumbered."""
    words = small_side(runs.select("run_id", "word"))
    tracked = F.when(F.col("kind") == "hashtag", F.concat(F.lit("#"), F.col("word"))) \
        .otherwise(F.col("word"))
    return (tops.join(words, "run_id").where(F.col("term") != tracked)
            .select("run_id", "window_start", "kind", "term", "n", "rank"))


def merge_term_counts(excluded: DataFrame) -> DataFrame:
    return (excluded.groupBy("run_id", "kind", "term")
            .agg(F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("windows")))


def top_per_run(df: DataFrame, total_col: str, k: int = RELATED_K) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.desc(total_col), F.asc("term"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def related_terms(merged: DataFrame, kind: str, label: str, k: int = RELATED_K) -> DataFrame:
    top = top_per_run(merged.where(F.col("kind") == kind), "total", k)
    return top.select("run_id", "rank", F.col("term").alias(label),
                      F.col("total").alias("count"))


def exact_related_terms(tokens: DataFrame, runs: DataFrame, kind: str, label: str,
                        k: int = RELATED_K) -> DataFrame:
    """Top k terms by exact total over all of a run's posts (no per-window cut)."""
    return top_of_totals(tokens.groupBy("run_id", "term").agg(F.count(F.lit(1)).alias("total")), runs, kind, label, k)


def top_of_totals(totals: DataFrame, runs: DataFrame, kind: str, label: str, k: int = RELATED_K) -> DataFrame:
    totals = exclude_tracked_term(
        totals.select("run_id", F.lit(None).cast("timestamp").alias("window_start"),
                      F.lit(kind).alias("kind"), "term", F.col("total").alias("n"),
                      F.lit(0).alias("rank")), runs) \
        .select("run_id", "term", F.col("n").alias("total"))
    top = top_per_run(totals, "total", k)
    return top.select("run_id", "rank", F.col("term").alias(label), F.col("total").alias("count"))


def term_timeline(tokens: DataFrame, runs: DataFrame, kind: str) -> DataFrame:
    """Occurrences of each of a run's top terms in every observation window, zeros
    included.  The tokens are counted once, for the totals and the windows alike."""
    counts = tokens.groupBy("run_id", "term", "window_index").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    top = top_of_totals(counts.groupBy("run_id", "term").agg(F.sum("n").alias("total")), runs, kind, "term")
    chosen = small_side(top.select("run_id", "term"), bound=runs)
    grid = period_grid(runs).join(chosen, "run_id")
    return (grid.join(counts, ["run_id", "term", "window_index"], "left")
            .select("run_id", F.col("term").alias(kind), "window_start",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# The spans of 2^level steps, starting at multiples of their length, that make up the steps
# from "begin" to before "end".
_SPANS = """
filter(flatten(transform(sequence(0, length(bin(end)) - 1), level -> transform(
  array(named_struct('lo', shiftright(begin + shiftleft(1L, level) - 1, level), 'hi', shiftright(end, level))),
  s -> named_struct('level', level,
                    'head', IF(s.lo < s.hi AND s.lo % 2 = 1, s.lo, NULL),
                    'tail', IF(s.lo < s.hi AND s.hi % 2 = 1, s.hi - 1, NULL))))),
  s -> s.head IS NOT NULL OR s.tail IS NOT NULL)
"""


def running_related(excluded_hashtags: DataFrame, runs: DataFrame) -> DataFrame:
    """The related-hashtag leaderboard after each observation window of a run.

    A hashtag's total stands from one of its windows to the next.  Those steps are cut into
    aligned spans of 1, 2, 4, ... steps, and only the leaders of each span are kept.  A step
    lies in one span of each length, so its leaders are among theirs: no task ever holds a
    whole run, and a long run costs a logarithm more rows, not a board per step and hashtag.
    """
    settings = small_side(runs.select("run_id", "from_us", "window_us", "windows"))
    since = F.greatest(F.unix_micros("window_start") - F.col("from_us"), F.lit(0))
    updates = (excluded_hashtags.join(settings, "run_id")
               .withColumn("begin", F.floor(since / F.col("window_us")))
               .groupBy("run_id", "windows", "begin", "term").agg(F.sum("n").cast("bigint").alias("n")))
    in_order = Window.partitionBy("run_id", "term").orderBy("begin")
    standing = updates.select(
        "run_id", "term", "begin", F.sum("n").over(in_order).alias("count"),
        F.coalesce(F.lead("begin").over(in_order), F.col("windows").cast("bigint")).alias("end"))
    spans = (standing.select("run_id", "term", "count", F.explode(F.expr(_SPANS)).alias("s"))
             .select("run_id", "term", "count", "s.level", F.explode(F.array("s.head", "s.tail")).alias("span"))
             .where(F.col("span").isNotNull()))

    def leaders(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("count"), F.asc("term"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RELATED_K)

    steps = (runs.select("run_id", "windows", F.explode(F.expr("sequence(0L, windows - 1L)")).alias("step"))
             .select("run_id", "step", F.explode(F.expr("sequence(0, length(bin(windows)) - 1)")).alias("level"))
             .withColumn("span", F.expr("shiftright(step, level)")))
    board = steps.join(leaders(spans, "run_id", "level", "span").drop("rank"), ["run_id", "level", "span"])
    return leaders(board, "run_id", "step").select("run_id", "step", "rank", F.col("term").alias("hashtag"), "count")


def run_summary(runs: DataFrame, timeline: DataFrame, keywords: DataFrame,
                hashtags: DataFrame) -> DataFrame:
    peak_w = timeline.groupBy("run_id").agg(F.max("n").alias("peak_window_posts"))
    peak_k = keywords.groupBy("run_id").agg(F.max("count").alias("peak_keyword"))
    peak_h = hashtags.groupBy("run_id").agg(F.max("count").alias("peak_hashtag"))
    return (runs.select("run_id", "word", "duration_s")
            .join(peak_w, "run_id", "left").join(peak_k, "run_id", "left")
            .join(peak_h, "run_id", "left")
            .select("run_id", "word", F.col("duration_s").cast("bigint").alias("duration_s"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["peak_window_posts", "peak_keyword", "peak_hashtag"]]))


def copied_text(text: str) -> Column:
    """A text without its links, letters lower-cased and white space made single spaces."""
    return F.array_join(F.filter(whitespace_tokens(F.lower(text)), lambda p: ~p.rlike("^https?://")), " ")


def copied_texts(run_posts_df: DataFrame) -> DataFrame:
    """(run_id, copied_text, posts, authors, first_post_id) for every text that at least two
    of a run's posts share, ignoring links, case and white space."""
    return (run_posts_df.select("run_id", "post_id", "ts", "user_id", copied_text("text").alias("copied_text"))
            .groupBy("run_id", "copied_text")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"),
                 F.min(F.struct("ts", "post_id")).alias("first"))
            .where("posts > 1").select("run_id", "copied_text", "posts", "authors",
                                       F.col("first.post_id").alias("first_post_id")))
