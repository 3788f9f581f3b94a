"""What the loading jobs drop, row by row."""

import datetime as dt
import json

from feedlens import jobs
from feedlens.plans import dropped
from feedlens.sources.tables import CORPUS_LINES, FEED_MESSAGES, FEED_POSTS, FRAMED_CHUNKS

T0 = dt.datetime(2026, 3, 2)
T1 = T0 + dt.timedelta(hours=1)


def _dropped(items):
    """Dropped rows by reason, each as often as it was dropped, and how many were kept."""
    rows = [(r["reason"], r["item"] and json.loads(r["item"]), r["n"]) for r in items.collect()]
    return sum(n for reason, _, n in rows if reason == "kept"), [(reason, item) for reason, item, n in rows
                                                                for _ in range(n) if reason != "kept"]


def test_repeats_of_posts(spark):
    posts = [(1, T0, T1, 1, "ann", "en", "late"), (1, T0, T0, 1, "ann", None, "b"), (1, T0, T0, 1, "ann", "en", "a"),
             (2, T0, T0, 1, "", None, ""), (2, T0, T0, 1, "", None, ""), (2, T0, T0, 1, "", None, ""),
             (3, None, T0, 1, None, "en", "x"), (3, None, T0, 1, None, "en", "x"), (3, T0, T1, 1, "bo", "en", "x"),
             (None, T0, T0, 1, "ann", "en", "no id")]
    kept, rows = _dropped(dropped.post_items(spark.createDataFrame(posts, FEED_POSTS)))
    assert kept == 3
    assert sorted((reason, item.get("post_id") or 0, item["text"]) for reason, item in rows) == [
        ("no_time", 3, "x"), ("no_time", 3, "x"), ("repeat", 0, "no id"), ("repeat", 1, "a"), ("repeat", 1, "late"),
        ("repeat", 2, ""), ("repeat", 2, "")]
    assert _dropped(dropped.post_items(spark.createDataFrame([], FEED_POSTS))) == (0, [])


def test_posts_are_read_for_their_first_deliveries_and_once_more(spark, tmp_path):
    spark.createDataFrame([(1, T0, T0, 1, "ann", "en", "a")], FEED_POSTS).write.parquet(f"{tmp_path}/posts")
    plan = dropped.post_items(spark.read.schema(FEED_POSTS).parquet(f"{tmp_path}/posts"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 2 and "Join" not in plan.toString()


def test_messages_are_parsed_once(spark, tmp_path, monkeypatch):
    """Odd messages (made up for the test): a repeat, equal rows, an id of null, text that is no JSON."""
    post = '{"id": %s, "user": {"name": "ann"}, "text": "sky"}'
    messages = [(1, T0, post % 1), (2, T1, post % 1), (3, T0, post % 2), (3, T0, post % 2), (4, T0, post % "null"), (5, T0, "{")]
    tables = {"feed_messages": (messages, FEED_MESSAGES), "feed_posts": ([], FEED_POSTS), "corpus_lines": ([], CORPUS_LINES),
              "framed_chunks": ([], FRAMED_CHUNKS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plans, items_of = [], dropped.message_items

    def message_items(parsed):
        items = items_of(parsed)
        plans.append(items._jdf.queryExecution().executedPlan().toString())
        return items

    monkeypatch.setattr(dropped, "message_items", message_items)
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = cached()
    got = {(r["source"], r["reason"]): r["n"] for r in jobs.dropped_rows_report(spark, str(tmp_path)).collect()}
    assert got == {("feed_messages", "kept"): 3, ("feed_messages", "repeat"): 1, ("feed_messages", "no_id"): 1,
                   ("feed_messages", "not_object"): 1}
    # Each branch reads the parsed rows, which are gone afterwards.
    assert len([line for line in plans[0].splitlines() if "InMemoryTableScan" in line]) == 3 and cached() <= before
