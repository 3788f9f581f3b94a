"""Live jobs give the same result for any order of messages and any stops.

All posts and messages are made up for the tests.
"""

import datetime as dt
import json
import random
import tempfile

import pytest

from feedlens import jobs
from feedlens.sources.tables import CORPUS_LINES, FEED_MESSAGES, FEED_POSTS, FRAMED_CHUNKS, STOP_WORDS, TRACKING_RUNS
from feedlens.streaming import tracked
from feedlens.streaming.ledger import Ledger

T0 = dt.datetime(2026, 3, 2, 12)
DAYS = "Mon Mar 02 12:%02d:00 +0000 2026"


def _post(number, minute, text, name="ann", **more):
    return json.dumps({"id": number, "text": text, "user": {"id": 7, "name": name}, "lang": "en",
                       "created_at": DAYS % minute, **more})


def _deleted(number):
    return json.dumps({"delete": {"status": {"id": number, "user_id": 99}}})


# (received after minutes, payload); of post 1 the delivery at 1 counts, so its window is the first
MESSAGES = [
    (9, _post(1, 25, "Sky late #late", "zoe")), (1, _post(1, 5, "sky good #one #one")), (2, _post(2, 6, "SKY bad", "bob")),
    (3, _post(3, 15, "sky good #two")), (4, _deleted(3)), (5, _post(3, 15, "sky good #two")), (6, _deleted(4)),
    (7, _post(4, 16, "sky bad #gone")), (8, _deleted(12345)), (8, _deleted(3)), (10, "{bad"), (11, _post(5, 26, "skyline")),
    (12, _post(6, 27, "the sky good")), (13, _deleted("x"))]
RUNS = [(1, "#Sky", "600", "600", "3", T0, "en"), (2, "sky", "9999999999999", "9999999999999", "9999999999999", T0, "en")]


def _table(spark, rows, schema, folder, name, mode="overwrite"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def feed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _table(spark, RUNS, TRACKING_RUNS, folder, "tracking_runs")
    _table(spark, [("the",)], STOP_WORDS, folder, "stop_words")
    lines = [(i, f"{i % 2}\\t{'good' if i % 2 else 'bad'} thing") for i in range(60)]
    _table(spark, [(i, line.replace("\\t", "\t")) for i, line in lines], CORPUS_LINES, folder, "corpus_lines")
    return folder


def _deliver(spark, folder, numbers):
    rows = [(i, T0 + dt.timedelta(minutes=MESSAGES[i][0]), MESSAGES[i][1]) for i in numbers]
    _table(spark, rows, FEED_MESSAGES, folder, "feed_messages", "append")


def test_live_report(spark, feed):
    order = random.Random(2).sample(range(len(MESSAGES)), len(MESSAGES))
    for part in (order[:5], order[5:9], order[9:]):
        _deliver(spark, feed, part)
        report = jobs.live_feed_report(spark, feed)
    got = {(r["table_name"], r["pos"]): (r["label"], r["n"], r["ratio"]) for r in report.collect()}
    assert got == {
        ("counts", 1): ("12:00:00", 2, None), ("counts", 2): ("12:10:00", 2, None), ("counts", 3): ("12:20:00", 1, None),
        ("users", 1): (None, 4, None), ("time", 1): (None, 1800, None), ("tracking_word", 1): ("sky", None, None),
        ("keywords", 1): ("good", 3, None), ("keywords", 2): ("bad", 2, None), ("keywords", 3): ("one", 2, None),
        ("keywords", 4): ("gone", 1, None), ("keywords", 5): ("two", 1, None),
        ("hashtags", 1): ("#one", 2, None), ("hashtags", 2): ("#gone", 1, None), ("hashtags", 3): ("#two", 1, None),
        ("ratio", 1): ("P", None, 0.6), ("ratio", 2): ("N", None, 0.4)}
    assert spark.sql("SELECT n FROM live_rankings WHERE term = '#one'").collect()[0][0] == 2


@pytest.mark.parametrize("seed", [1, 3])
def test_deleted_posts_stay_out(spark, feed, seed):
    order = random.Random(seed).sample(range(len(MESSAGES)), len(MESSAGES))
    for part in (order[:7], order[7:]):
        _deliver(spark, feed, part)
        left = jobs.remove_deleted_posts(spark, feed)
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    assert {tuple(r) for r in left.collect()} == {(1, minute(0), 2, 0), (1, minute(10), 0, 2), (1, minute(20), 1, 0)}
    assert {tuple(r) for r in jobs.remove_deleted_posts(spark, feed).collect()} == {tuple(r) for r in left.collect()}
    landed = jobs.landed_posts(spark, feed).entries().collect()
    assert sorted((r["post_id"], r["text"], r["n"]) for r in landed) == [
        (1, "sky good #one #one", 1), (2, "SKY bad", 1), (5, "skyline", 1), (6, "the sky good", 1)]


def test_entries_of_all_kinds_read_the_same_stored_changes(spark, feed, monkeypatch):
    """Otherwise posts are followed and matched with the runs once more for every kind of entry."""
    plans, entries = [], tracked.post_entries
    monkeypatch.setattr(tracked, "post_entries", lambda changes: (
        plans.append(changes._jdf.queryExecution().optimizedPlan().toString()), entries(changes))[1])
    _deliver(spark, feed, range(5))
    jobs.remove_deleted_posts(spark, feed)
    assert plans and all("Join" not in plan for plan in plans)


def test_streams_follow_the_settings(spark, feed):
    posts = [(1, T0, T0, 1, "ann", "en", "sky"), (2, T0, T0, 1, "ann", "en", "sea")]
    _table(spark, posts, FEED_POSTS, feed, "feed_posts")
    for run, word in ((1, "sky"), (2, "sea"), (1, "sky")):
        _table(spark, [(run, word, "600", "600", "3", T0, "en")], TRACKING_RUNS, feed, "tracking_runs")
        for job in (jobs.live_track_stream, jobs.stream_tumbling, jobs.publish_window_results, jobs.score_posts_stream):
            assert {r["run_id"] for r in job(spark, feed).collect()} == {run}, job


def test_ledger_survives_stops_and_repeated_batches(spark, monkeypatch):
    ledger = Ledger(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts", "word string")
    add = lambda batch, *rows: ledger.add(spark.createDataFrame(rows, "word string, n bigint"), batch)
    counts = lambda rows: {tuple(r) for r in rows.collect()}
    assert counts(ledger.counts()) == set()
    ledger.compact_all()
    add(0, ("a", 2), ("b", 1), ("a", 1))
    add(1, ("b", -1), ("c", 5))
    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.compact(1)
    assert counts(ledger.counts()) == {("a", 3), ("c", 5)} and ledger.entries().count() == 4
    before = ledger.counts()
    ledger.compact(1)
    add(1, ("b", -1), ("c", 5))  # the stream was stopped before it noted that batch 1 was done
    assert counts(before) == counts(ledger.entries()) == {("a", 3), ("c", 5)}
    add(2, ("a", -3), ("d", 1))
    ledger.compact(2)
    ledger.compact(2)
    assert counts(ledger.entries()) == {("c", 5), ("d", 1)}
    ledger.compact_all()
    assert spark.read.option("recursiveFileLookup", True).parquet(ledger.path + "/0", ledger.path + "/2").count() == 0


def test_dropped_rows(spark, feed):
    _deliver(spark, feed, range(len(MESSAGES)))
    post = (1, T0, T0, 1, "ann", "en", "sky")
    posts = [post, post, (1, T0, T0 + dt.timedelta(1), 1, None, "en", "x"), (1, T0, T0 + dt.timedelta(2), 1, "ann", "en", "sky"),
             (2, None, T0, 1, None, "en", None), (3, T0, T0, 1, "", None, " "), (4, T0, T0, 1, "bo", "en", None)]
    _table(spark, posts, FEED_POSTS, feed, "feed_posts")
    _table(spark, [(1, "1\tfine"), (2, "1\tfine"), (3, ""), (4, "x\tbad"), (5, "1")], CORPUS_LINES, feed, "corpus_lines")
    chunks = [(1, 1, T0, "--"), (2, 1, T0, "-a+++b---"), (3, 1, T0, "---c"), (4, 2, T0, ""), (5, 2, T0, "")]
    _table(spark, chunks, FRAMED_CHUNKS, feed, "framed_chunks")
    got = {(r["source"], r["reason"]): r["n"] for r in jobs.dropped_rows_report(spark, feed).collect()}
    assert got == {
        ("feed_messages", "kept"): 6, ("feed_messages", "repeat"): 2, ("feed_messages", "delete_notice"): 5,
        ("feed_messages", "not_object"): 1, ("feed_posts", "kept"): 2, ("feed_posts", "repeat"): 2,
        ("feed_posts", "no_time"): 1, ("feed_posts", "no_name"): 1, ("feed_posts", "no_text"): 1,
        ("corpus_lines", "kept"): 2, ("corpus_lines", "empty_line"): 1, ("corpus_lines", "bad_label"): 1,
        ("corpus_lines", "no_tab"): 1, ("framed_chunks", "kept"): 1, ("framed_chunks", "no_author"): 4}


def test_a_run_of_absurd_length_is_left_out(spark, feed):
    assert {r["run_id"]: r["problem"] for r in jobs.validate_run_settings(spark, feed).collect()} == {1: None, 2: "too_long"}
    assert [r["run_id"] for r in jobs.skipped_runs(spark, feed).collect()] == [2]
