"""One row per post, from its first delivery, in whatever order deliveries are read.

All posts and messages here are made up for the tests.
"""

import datetime as dt
import json
import tempfile

import pytest

from feedlens.operators import terms
from feedlens.sources.tables import FEED_POSTS, stream_table
from feedlens.streaming import feed

T0 = dt.datetime(2026, 3, 2, 12)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_stream_keeps_first_delivery_across_batches_and_restarts(spark):
    source, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    batches = [[(1, _at(0), _at(9), 5, "ann", "en", "late copy"), (2, None, _at(3), 6, None, "en", "only")],
               [(1, _at(0), _at(1), 5, "ann", "en", "first"), (1, _at(0), _at(4), 5, "ann", "en", "again")]]
    for rows in batches:
        spark.createDataFrame(rows, FEED_POSTS).write.mode("append").parquet(f"{source}/feed_posts.parquet")
        feed.start_dedupe(stream_table(spark, source, "feed_posts"), f"{work}/out", f"{work}/ck").awaitTermination()
    got = {r["post_id"]: (r["text"], r["received_at"]) for r in feed.first_deliveries(spark, f"{work}/out").collect()}
    assert got == {1: ("first", _at(1)), 2: ("only", _at(3))}


def _post(i, text):
    return json.dumps({"id": i, "text": text, "user": {"id": 7, "name": "bo"}, "lang": "en",
                       "created_at": "Mon Mar 02 00:04:21 +0000 2026"})


def test_copied_texts_ignore_links_case_and_space(spark):
    rows = spark.createDataFrame(
        [(1, 10, _at(2), 1, "Buy NOW http://a.example/1"), (1, 11, _at(1), 2, "buy  now https://b.example/2"),
         (1, 12, _at(0), 3, "buy now!"), (2, 10, _at(2), 1, "Buy NOW")],
        "run_id bigint, post_id bigint, ts timestamp, user_id bigint, text string")
    assert [tuple(r) for r in terms.copied_texts(rows).collect()] == [(1, "buy now", 2, 2, 11)]
