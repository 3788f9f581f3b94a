"""Whole jobs on small tables, against values worked out by hand.  All posts and lines are made up."""

import datetime as dt
import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.session import job_location

DAY = dt.datetime(2026, 3, 2)
POSTS = [  # id, seconds into the day, author, language, text
    (1, 10, "ann", "en", "good fun cup #win"), (2, 20, "bob", "en", "bad sad cup #win"),
    (3, 150, "ann", "es", "good cup #lose"), (4, 30, "eve", "fr", "good cup"),
    (5, 180, "bob", "en", "sad cup"), (6, 90_000, "bob", "en", "good cup")]


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def write_posts(spark, folder, posts):
    rows = [(i, at(s), at(s + 1), 7, name, lang, text) for i, s, name, lang, text in posts]
    spark.createDataFrame(rows, "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, "
                                "user_name string, lang string, text string") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/feed_posts.parquet")


def write_settings(spark, folder):
    runs = [(1, " #Cup", "60", "60", "3", DAY, "en, es"), (2, "cup", "86400", "86400", "2", DAY, "en"),
            (3, "cup", "often", "60", "3", DAY, "en")]
    spark.createDataFrame(runs, "run_id bigint, keyword string, batch_interval string, window_time string, "
                                "process_times string, started_at timestamp, languages string") \
        .write.parquet(f"{folder}/tracking_runs.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    lines = ["1\tgood good fun", "0\tbad sad", "1\tgood fun"] * 30 + ["x\tnone"]
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string") \
        .write.parquet(f"{folder}/corpus_lines.parquet")


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_posts(spark, folder, POSTS + POSTS[:1])
    write_settings(spark, folder)
    return folder


def rows(df, run=1):
    return {tuple(r)[1:] for r in df.where(F.col("run_id") == run).collect()}


def test_run_posts_and_sentiment(spark, tables):
    assert rows(jobs.bounded_observation(spark, tables)) == {(1, at(10), 0), (2, at(20), 0), (3, at(150), 2)}
    assert rows(jobs.classify_posts(spark, tables)) == {(1, 1), (2, 0), (3, 1)}
    assert rows(jobs.positives_per_window(spark, tables)) == {(at(0), 2, 1), (at(120), 1, 1)}
    assert rows(jobs.sentiment_timeline(spark, tables)) == {(at(0), 2, .5), (at(60), 0, 1.), (at(120), 1, 1.)}
    for job in (jobs.sentiment_ratio, jobs.window_idf_sentiment_ratio):
        assert {k: round(v, 6) for k, v in rows(job(spark, tables))} == {"P": .666667, "N": .333333}


def test_weights_within_windows(spark, tables):
    got = {r[1:3]: r[4] for r in rows(jobs.grouped_tfidf(spark, tables))}
    assert got[1, "good"] == pytest.approx(math.log(3 / 2)) and got[1, "cup"] == 0 and got[3, "good"] == 0


def test_corpus_and_model(spark, tables):
    labelled = {r.line_no: (r.label, r.tokens) for r in jobs.attach_labels(spark, tables).collect()}
    assert len(labelled) == 90 and labelled[0] == (1, ["good", "good", "fun"]) and labelled[1] == (0, ["bad", "sad"])
    buckets = jobs.hashed_term_frequencies(spark, tables).where("line_no = 0").collect()
    assert sorted(r.tf for r in buckets) == [1, 2]
    train = [n for n, in jobs.train_test_split(spark, tables).where("is_train").select("line_no").collect()]
    weight = jobs.tfidf_weights(spark, tables).where("line_no = 0 AND term = 'good'").first()
    df = sum(labelled[n][0] for n in train)
    assert weight.tf == 2 and weight.weight == pytest.approx(2 * math.log((len(train) + 1) / (df + 1)))
    priors = {r.label: (r.docs, r.pi) for r in jobs.train_naive_bayes(spark, tables).collect()}
    assert priors[1][0] == df and priors[1][1] > priors[0][1]
    accuracy = jobs.model_accuracy(spark, tables).first()
    assert accuracy.test_rows == accuracy.correct == 90 - len(train) and accuracy.accuracy == 1
    scored = jobs.score_with_saved_model(spark, tables).collect()
    assert {r.line_no: r.prediction for r in scored} == {n: v[0] for n, v in labelled.items() if n not in train}
    where = job_location(spark, "sentiment-model", tables)
    counted = {r.reason: r["lines"] for r in spark.read.parquet(f"{where}/corpus_lines").collect()}
    assert counted.pop("ok") == 90 and list(counted.values()) == [1]


def test_sketches_are_exact_on_few_items(spark, tables):
    assert rows(jobs.approx_distinct_authors(spark, tables)) == {(at(0), 2), (at(120), 1)}
    assert dict(rows(jobs.approx_keyword_counts(spark, tables)))["good"] == 2
    assert rows(jobs.approx_related_hashtags(spark, tables)) == {(1, "#win", 2), (2, "#lose", 1)}


def test_report_is_read_exported_and_totalled(spark, tables):
    assert rows(jobs.read_report(spark, tables)) == {("00:00:00", 2), ("00:01:00", 0), ("00:02:00", 1)}
    exported = rows(jobs.export_json_records(spark, tables))
    assert {json.loads(r)["Hashtag"]: json.loads(r)["Count"] for t, r in exported if t == "hashtags"} \
        == {"#win": 2, "#lose": 1}
    assert ("users", '{"Users":3}') in exported and ("tracking_word", '{"Tracking_word":"cup"}') in exported
    word, posts, author_windows, authors, seconds, positive = rows(jobs.track_report(spark, tables)).pop()
    assert (word, posts, author_windows, authors, seconds) == ("cup", 3, 3, 2, 180)
    assert positive == pytest.approx(2 / 3)
    skipped = spark.read.parquet(f"{job_location(spark, 'track-report', tables)}/skipped_runs").collect()
    assert [tuple(r) for r in skipped] == [(3, "cup", "not_integer")]


def test_streams_resume_where_they_stopped(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_settings(spark, folder)
    write_posts(spark, folder, POSTS[:1])
    first = rows(jobs.publish_window_results(spark, folder))
    assert (at(0), "hashtag", "#win", 1, 1) in first
    assert rows(jobs.score_posts_stream(spark, folder)) == {(1, at(0), 1)}
    write_posts(spark, folder, POSTS)  # the first post once more
    now = rows(jobs.publish_window_results(spark, folder))
    assert {r[2:] for r in now if r[1] == "hashtag"} == {("#win", 2, 1), ("#lose", 1, 1)}
    assert now == {tuple(r)[1:] for r in spark.table("window_rankings").where("run_id = 1").collect()}
    batch = jobs.window_rankings(spark, folder)
    assert now == rows(batch.select("run_id", "window_start", "kind", "term", "n", "rank"))
    assert rows(jobs.score_posts_stream(spark, folder)) == {(1, at(0), 1), (2, at(0), 0), (3, at(120), 1)}
