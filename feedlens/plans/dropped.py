"""Accounts for every row that the loading jobs read: kept, or dropped for which reason.

Each source is classified in one pass.  What it drops is stored with its reason, and what it keeps
leaves a row without content, so that all counts come from the same stored result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.tracking import POST_COLUMNS, dedupe_posts
from ..sources import corpus, feed_json, framed

KEPT, REPEAT = "kept", "repeat"
SCHEMA = "source string, reason string, n bigint, item string"


def _items(rows: DataFrame, source: str, reason: Column, item: Column, n: Column | None = None) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), reason.alias("reason"),
                       (F.lit(1) if n is None else n).cast("bigint").alias("n"), F.when(reason != KEPT, item).alias("item"))


def _first_of_each(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Adds ``first``: whether no row with the same key comes before in ``order``.

    Rows are matched by key and place, so that a key with many rows is spread over the tasks."""
    place = F.struct(*order)
    rows = rows.withColumn("place", place).withColumn("mark", F.xxhash64("place"))
    least = rows.groupBy(key).agg(F.min("place").alias("least")).select(
        F.col(key).alias("own"), "least", F.xxhash64("least").alias("least_mark"))
    same = (F.col(key) == F.col("own")) & (F.col("mark") == F.col("least_mark")) & F.col("place").eqNullSafe(F.col("least"))
    return rows.join(least, same, "left").withColumn("first", F.col("own").isNotNull()).drop(
        "place", "mark", "own", "least", "least_mark")


def parsed_messages(messages: DataFrame) -> DataFrame:
    """What ``message_items`` reads of raw messages, several times: to be kept meanwhile."""
    return feed_json.parse_messages(messages).select("seq", "received_at", "payload", "reason", "post_id")


def message_items(parsed: DataFrame) -> DataFrame:
    """Raw messages: rejected ones by reason, later deliveries of a post as repeats."""
    posts = _first_of_each(parsed.where("reason = 'post'"), "post_id", ["received_at", "seq"])
    item = F.to_json(F.struct("seq", "received_at", "payload"))
    return _items(parsed.where("reason != 'post'"), "feed_messages", F.col("reason"), item).unionByName(
        _items(posts, "feed_messages", F.when(F.col("first"), KEPT).otherwise(REPEAT), item))


def post_items(posts: DataFrame) -> DataFrame:
    """Rows of the feed without a time, a name or a text, and repeated deliveries of the others.

    Equal rows are counted together with the first deliveries among them; what exceeds these was dropped."""
    lacking = (F.when(F.col("ts").isNull(), "no_time").when(F.col("user_name").isNull(), "no_name")
               .when(F.col("text").isNull(), "no_text"))
    firsts = dedupe_posts(posts.where(lacking.isNull() & F.col("post_id").isNotNull()))
    counted = lambda rows, copies, first: rows.select(*POST_COLUMNS, F.lit(copies).alias("copies"), F.lit(first).alias("first"))
    rows = (counted(posts, 1, 0).unionByName(counted(firsts, 0, 1))
            .groupBy(*POST_COLUMNS).agg(F.sum("copies").alias("copies"), F.sum("first").alias("first")))
    part = lambda reason, n: F.struct(reason.alias("reason"), n.alias("n"))
    parts = F.array(part(F.lit(KEPT), F.col("first")), part(F.coalesce(lacking, F.lit(REPEAT)), F.col("copies") - F.col("first")))
    rows = rows.select(*POST_COLUMNS, F.inline(parts)).where("n > 0")
    item = F.to_json(F.struct("post_id", "received_at", "ts", "user_id", "user_name", "lang", "text"))
    return _items(rows, "feed_posts", F.col("reason"), item, F.col("n"))


def corpus_items(lines: DataFrame) -> DataFrame:
    """Lines of the corpus without a usable label or text."""
    rows = corpus.classify_corpus_lines(lines)
    reason = F.when(F.col("reason") == "ok", KEPT).otherwise(F.col("reason"))
    return _items(rows, "corpus_lines", reason, F.to_json(F.struct("line_no", "line")))


def piece_items(chunks: DataFrame) -> DataFrame:
    """Pieces of each connection's stream; those without '+++' have no author."""
    pieces = framed.split_pieces(chunks).select("conn_id", "piece", "text")
    silent = chunks.groupBy("conn_id").agg(F.max(F.length("body")).alias("most")).where("most = 0").select(
        "conn_id", F.lit(0).cast("bigint").alias("piece"), F.lit("").alias("text"))
    reason = F.when(F.col("text").contains("+++"), KEPT).otherwise("no_author")
    return _items(pieces.unionByName(silent), "framed_chunks", reason, F.to_json(F.struct("conn_id", "piece", "text")))


def store_items(items: list[DataFrame], path: str) -> DataFrame:
    """Writes what was dropped (``item``, with its source and reason) and returns the counts."""
    for number, rows in enumerate(items):
        rows.write.mode("overwrite" if number == 0 else "append").partitionBy("source", "reason") \
            .option("partitionOverwriteMode", "static").parquet(path)
    stored = items[0].sparkSession.read.schema(SCHEMA).parquet(path)
    return stored.groupBy("source", "reason").agg(F.sum("n").alias("n"))
