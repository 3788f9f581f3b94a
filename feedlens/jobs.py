"""One entry point per feedlens job.

Each function takes a SparkSession and the folder holding the stored tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame; nothing is collected.
Jobs that write (reports, landed posts, models, streams) write below the shared
checkpoint folder named by the session (see ``feedlens.session``), each to the same
place for the same tables: called again, a stream resumes and a report is replaced.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.sizes import small_side
from .functions.settings import parse_run_settings, valid_runs
from .operators import bursts, phrases, reposts, sentiment, sketches, terms, tracking, trends, volume
from .plans import dropped, ingest, report, training
from .sources import corpus, feed_json, framed
from .session import apply_defaults, job_location
from .sources.tables import FEED_POSTS, read_table, stream_table
from .streaming import changes, feed, framed_stream, live, sessions, tracked
from .streaming.ledger import Ledger


# ---------------------------------------------------------------- shared inputs

def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return valid_runs(read_table(spark, data_dir, "tracking_runs"))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, "feed_posts")


def _run_posts(spark: SparkSession, data_dir: str, time_col: str = "ts") -> DataFrame:
    return tracking.run_posts(_posts(spark, data_dir), _runs(spark, data_dir), time_col)


def _first_run_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's posts, every post with the values of its first delivery."""
    return tracking.run_posts(tracking.dedupe_posts(_posts(spark, data_dir)), _runs(spark, data_dir))


def _write_dropped(spark: SparkSession, data_dir: str, name: str, counts: DataFrame) -> None:
    """Stores what a loading job leaves out, counted by reason."""
    counts.write.mode("overwrite").parquet(f"{job_location(spark, name, data_dir)}/dropped_counts")


# ---------------------------------------------------------------- settings and filters

def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_run_settings(read_table(spark, data_dir, "tracking_runs"))


def skipped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that no job starts, with the setting at fault."""
    return validate_run_settings(spark, data_dir).join(
        _runs(spark, data_dir).select("run_id"), "run_id", "left_anti").select("run_id", "word", "problem")


def filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.filter_tracked(_posts(spark, data_dir), _runs(spark, data_dir))


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.filter_language(_posts(spark, data_dir), _runs(spark, data_dir))


def drop_incomplete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an author and a text; how many lack which of them is stored in dropped_counts."""
    _write_dropped(spark, data_dir, "incomplete-posts", incomplete_posts(spark, data_dir))
    return tracking.drop_incomplete_posts(_posts(spark, data_dir))


def incomplete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows drop_incomplete_posts leaves out, by what they lack."""
    return tracking.incomplete_posts(_posts(spark, data_dir))


def dedupe_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.dedupe_posts(_posts(spark, data_dir))


def bounded_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.bounded_observation(_run_posts(spark, data_dir))


# ---------------------------------------------------------------- volume and authors

def posts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.posts_per_window(_run_posts(spark, data_dir))


def authors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.authors_per_window(_run_posts(spark, data_dir))


def total_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.total_authors(_run_posts(spark, data_dir), _runs(spark, data_dir))


def volume_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.volume_timeline(_run_posts(spark, data_dir), _runs(spark, data_dir)) \
        .drop("window_index")


def total_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.total_posts(
        volume.volume_timeline(_run_posts(spark, data_dir), _runs(spark, data_dir)))


def sliding_volume_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.sliding_volume_timeline(_run_posts(spark, data_dir), _runs(spark, data_dir))


def arrival_time_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.window_volume(_run_posts(spark, data_dir, time_col="received_at"))


def volume_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a run's volume clearly exceeds its usual level."""
    return bursts.volume_bursts(_first_run_posts(spark, data_dir).groupBy("run_id", "from_us", "window_us", "window_index")
                                .agg(F.count(F.lit(1)).alias("posts")))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets late rows aside with their delay, and counts them by hour of event time."""
    posts = _posts(spark, data_dir)
    volume.late_rows(posts).where("late").drop("late").write.mode("overwrite") \
        .parquet(f"{job_location(spark, 'late-rows', data_dir)}/rows")
    return volume.late_row_audit(posts)


# ---------------------------------------------------------------- keywords and hashtags

def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.normalize_posts(_posts(spark, data_dir))


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.keyword_tokens(_posts(spark, data_dir))


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.hashtag_tokens(_posts(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.remove_stop_words(terms.keyword_tokens(_posts(spark, data_dir)),
                                   _stop_words(spark, data_dir)).select("post_id", "pos", "term")


def _keyword_tokens_of_runs(spark, data_dir, rp=None):
    rp = rp if rp is not None else _run_posts(spark, data_dir)
    return terms.run_keyword_tokens(rp, _stop_words(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_counts(_keyword_tokens_of_runs(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_counts(terms.run_hashtag_tokens(_run_posts(spark, data_dir)))


def window_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.window_top(keyword_counts(spark, data_dir))


def window_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.window_top(hashtag_counts(spark, data_dir))


def window_rankings(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    """Per-window top keywords and hashtags of every run, tagged by kind."""
    rp = rp if rp is not None else _run_posts(spark, data_dir)
    kw = terms.window_top(terms.term_counts(_keyword_tokens_of_runs(spark, data_dir, rp)))
    ht = terms.window_top(terms.term_counts(terms.run_hashtag_tokens(rp)))
    return terms.tag_kind(kw, "keyword").unionByName(terms.tag_kind(ht, "hashtag"))


def exclude_tracked_term(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    return terms.exclude_tracked_term(window_rankings(spark, data_dir, rp), _runs(spark, data_dir))


def merge_term_counts(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    return terms.merge_term_counts(exclude_tracked_term(spark, data_dir, rp))


def related_keywords(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    return terms.related_terms(merge_term_counts(spark, data_dir, rp), "keyword", "keyword")


def related_hashtags(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    return terms.related_terms(merge_term_counts(spark, data_dir, rp), "hashtag", "hashtag")


def related_keywords_exact(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    return terms.exact_related_terms(_keyword_tokens_of_runs(spark, data_dir, rp),
                                     _runs(spark, data_dir), "keyword", "keyword")


def related_hashtags_exact(spark: SparkSession, data_dir: str, rp=None) -> DataFrame:
    rp = rp if rp is not None else _run_posts(spark, data_dir)
    return terms.exact_related_terms(terms.run_hashtag_tokens(rp), _runs(spark, data_dir),
                                     "hashtag", "hashtag")


def copied_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that several of a run's posts share but for links, case and white space."""
    return terms.copied_texts(_first_run_posts(spark, data_dir))


def related_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases whose words belong together in a run's posts."""
    return phrases.related_phrases(_first_run_posts(spark, data_dir), _stop_words(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that surge in the whole feed, hour by hour."""
    return trends.trending_hashtags(tracking.dedupe_posts(_posts(spark, data_dir)))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive share of the posts with each of a run's top related hashtags."""
    rp = _first_run_posts(spark, data_dir)
    top = related_hashtags(spark, data_dir, rp)
    return sentiment.hashtag_shares(sentiment.classify_run_posts(_model(spark, data_dir), rp), rp, top)


def keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_timeline(_keyword_tokens_of_runs(spark, data_dir), _runs(spark, data_dir), "keyword")


def hashtag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_timeline(terms.run_hashtag_tokens(_run_posts(spark, data_dir)), _runs(spark, data_dir),
                               "hashtag")


def running_related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    excluded = exclude_tracked_term(spark, data_dir).where(F.col("kind") == "hashtag")
    return terms.running_related(excluded, _runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rp = _run_posts(spark, data_dir)
    runs = _runs(spark, data_dir)
    merged = merge_term_counts(spark, data_dir, rp)
    return terms.run_summary(runs, volume.volume_timeline(rp, runs),
                             terms.related_terms(merged, "keyword", "keyword"),
                             terms.related_terms(merged, "hashtag", "hashtag"))


# ---------------------------------------------------------------- corpus and sentiment model

def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


_SAVED_MODELS: dict[tuple, str] = {}


def _corpus_key(spark: SparkSession, data_dir: str) -> tuple:
    """Changes with the application and with any line of the corpus."""
    lines = _corpus(spark, data_dir).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("line_no", "line"))).first()
    return spark.sparkContext.applicationId, data_dir, *lines


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the sentiment model of the corpus is saved; trained if this application has
    not trained it on these lines yet."""
    key = _corpus_key(spark, data_dir)
    if key not in _SAVED_MODELS:
        _SAVED_MODELS[key], _ = training.train_and_save(
            _corpus(spark, data_dir), job_location(spark, "sentiment-model", data_dir))
    return _SAVED_MODELS[key]


def _model(spark: SparkSession, data_dir: str):
    return PipelineModel.load(saved_model_path(spark, data_dir))


def load_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines of the corpus; the others are counted by reason in dropped_counts."""
    _write_dropped(spark, data_dir, "labeled-corpus", corpus_rejects(spark, data_dir).where("reason != 'ok'"))
    return corpus.load_labeled_corpus(_corpus(spark, data_dir))


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_reject_counts(_corpus(spark, data_dir))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.labelled_documents(_corpus(spark, data_dir))


def model_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select("line_no", "tokens")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select("line_no", "is_train")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select("line_no", "label", "is_train", "tokens")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, path = training.training_summary(
        _corpus(spark, data_dir), job_location(spark, "sentiment-model", data_dir))
    _SAVED_MODELS[_corpus_key(spark, data_dir)] = path
    return summary


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.hashed_term_frequencies(None, _docs(spark, data_dir))


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.class_priors(_model(spark, data_dir), _docs(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.accuracy_report(_model(spark, data_dir), _docs(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    # The model is saved by the training job and read back here; this job never
    # touches the training rows.
    loaded = PipelineModel.load(saved_model_path(spark, data_dir))
    test = _docs(spark, data_dir).where(~F.col("is_train"))
    return sentiment.predict(loaded, test, ["line_no"])


def _vocabulary_inputs(spark, data_dir):
    docs = _docs(spark, data_dir)
    tf = sentiment.term_frequencies(docs)
    m = sentiment.training_size(docs)
    return docs, tf, m, sentiment.fit_idf(tf, m)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vocabulary_inputs(spark, data_dir)[3]


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, tf, m, idf = _vocabulary_inputs(spark, data_dir)
    return sentiment.tfidf_weights(tf, idf, m)


def vocabulary_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, tf, m, idf = _vocabulary_inputs(spark, data_dir)
    return sentiment.vocabulary_naive_bayes(tf, idf, docs, m)


def score_vocabulary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, tf, m, idf = _vocabulary_inputs(spark, data_dir)
    params = sentiment.vocabulary_naive_bayes(tf, idf, docs, m)
    return sentiment.score_vocabulary_model(tf, idf, params, docs)


# ---------------------------------------------------------------- sentiment of tracked posts

def _predictions(spark, data_dir, rp=None):
    rp = rp if rp is not None else _run_posts(spark, data_dir)
    return sentiment.classify_run_posts(_model(spark, data_dir), rp)


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir).select("run_id", "post_id", "prediction")


def positives_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.positives_per_window(_predictions(spark, data_dir))


def sentiment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_ratio(_predictions(spark, data_dir), _runs(spark, data_dir))


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_timeline(_predictions(spark, data_dir),
                                        volume.period_grid(_runs(spark, data_dir)))


def grouped_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.grouped_tfidf(_run_posts(spark, data_dir))


def window_idf_sentiment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    rp = _run_posts(spark, data_dir)
    pred = sentiment.window_idf_predictions(_model(spark, data_dir),
                                            sentiment.grouped_tfidf(rp), rp)
    return sentiment.sentiment_ratio(pred, _runs(spark, data_dir))


# ---------------------------------------------------------------- raw feed and framed text

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, "feed_messages")


def load_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and text of each message that has both; the others are counted by reason in dropped_counts."""
    _write_dropped(spark, data_dir, "json-posts", unusable_messages(spark, data_dir).where("reason != 'kept'"))
    return feed_json.load_json_posts(_messages(spark, data_dir))


def unusable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages load_json_posts keeps, and how many it drops for each reason."""
    return feed_json.drop_reasons(_messages(spark, data_dir)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"))


def repost_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the one that started it, how far it is from there and how far that one spread."""
    return reposts.repost_trees(feed_json.first_reposts(_messages(spark, data_dir)))


def quarantine_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rejected messages with their reason, and counts each reason."""
    parsed = feed_json.parse_messages(_messages(spark, data_dir))
    parsed.where(F.col("reason") != "post").select("seq", "received_at", "reason", "payload") \
        .write.mode("overwrite").parquet(f"{job_location(spark, 'quarantine', data_dir)}/messages")
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each source the loading jobs keep and drop, by reason; dropped rows are stored."""
    apply_defaults(spark)
    source = lambda name: read_table(spark, data_dir, name)
    messages = dropped.parsed_messages(source("feed_messages")).persist(StorageLevel.DISK_ONLY)
    messages.count()  # else the branches of the next plan start together, and each parses the messages
    items = [dropped.message_items(messages), dropped.post_items(source("feed_posts")),
             dropped.corpus_items(source("corpus_lines")), dropped.piece_items(source("framed_chunks"))]
    counts = dropped.store_items(items, f"{job_location(spark, 'dropped-rows', data_dir)}/items")
    messages.unpersist()
    return counts


def load_framed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return framed.load_framed_posts(read_table(spark, data_dir, "framed_chunks")) \
        .drop("received_at")


# ---------------------------------------------------------------- streaming jobs

def _stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_posts")


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def live_track_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    where = job_location(spark, "live-track", data_dir, _runs(spark, data_dir))
    _run_stream(live.start_window_counts(spark, _stream_posts(spark, data_dir),
                                         _runs(spark, data_dir), f"{where}/windows",
                                         f"{where}/checkpoint"))
    return live.stored_window_counts(spark, f"{where}/windows")


def _window_counts_for(spark, data_dir, tumbling: bool) -> DataFrame:
    runs = _runs(spark, data_dir)
    runs = runs.where(F.col("window_s") == F.col("slide_s")) if tumbling else \
        runs.where(F.col("window_s") > F.col("slide_s"))
    where = job_location(spark, "tumbling" if tumbling else "sliding", data_dir, runs)
    _run_stream(live.start_window_counts(spark, _stream_posts(spark, data_dir), runs,
                                         f"{where}/windows", f"{where}/checkpoint"))
    return live.stored_window_counts(spark, f"{where}/windows")


def stream_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_counts_for(spark, data_dir, True).drop("window_end")


def stream_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_counts_for(spark, data_dir, False)


def publish_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top terms; SQL can read them as ``window_rankings`` while the stream runs."""
    where = job_location(spark, "rankings", data_dir, _runs(spark, data_dir), _stop_words(spark, data_dir))
    _run_stream(live.start_window_rankings(
        spark, _stream_posts(spark, data_dir), _runs(spark, data_dir), _stop_words(spark, data_dir),
        f"{where}/rankings", f"{where}/checkpoint", view="window_rankings"))
    return live.stored_rankings(spark, f"{where}/rankings")


def scores_location(spark: SparkSession, data_dir: str) -> str:
    """Where score_posts_stream keeps its predictions and positive counts."""
    return job_location(spark, "scores", data_dir, _runs(spark, data_dir), _corpus(spark, data_dir))


def score_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    where = scores_location(spark, data_dir)
    _run_stream(live.start_scoring(spark, _stream_posts(spark, data_dir), _runs(spark, data_dir),
                                   _model(spark, data_dir), f"{where}/predictions", f"{where}/positives",
                                   f"{where}/checkpoint"))
    return spark.read.parquet(f"{where}/predictions").select("run_id", "post_id", "window_start", "prediction")


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    where = job_location(spark, "post-stream", data_dir)
    _run_stream(feed.start_copy(_stream_posts(spark, data_dir), f"{where}/posts",
                                f"{where}/checkpoint"))
    return spark.read.schema(FEED_POSTS).parquet(f"{where}/posts")


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    where = job_location(spark, "dedupe", data_dir)
    _run_stream(feed.start_dedupe(_stream_posts(spark, data_dir), f"{where}/posts",
                                  f"{where}/checkpoint"))
    return feed.first_deliveries(spark, f"{where}/posts")


# ---------------------------------------------------------------- report tables

def write_report_tables(spark: SparkSession, data_dir: str, root: str):
    """Store the runs' posts once and the seven report tables made from them, in place of
    an earlier report; returns (manifest, posts, runs)."""
    runs = _runs(spark, data_dir)
    _run_posts(spark, data_dir).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .parquet(f"{root}/run_posts")
    rp = spark.read.parquet(f"{root}/run_posts")
    parts = report.report_parts(rp, runs, _stop_words(spark, data_dir), _model(spark, data_dir))
    return report.write_tables(spark, report.report_tables(parts, runs), runs, root), rp, runs


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_report_tables(spark, data_dir, job_location(spark, "report", data_dir))[0]


def track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole tracking job: skipped runs listed and report tables written, per-run totals
    returned."""
    root = job_location(spark, "track-report", data_dir)
    skipped_runs(spark, data_dir).write.mode("overwrite").parquet(f"{root}/skipped_runs")
    _, rp, runs = write_report_tables(spark, data_dir, root)
    return report.run_totals(spark, root, rp, runs)


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_location(spark, "read-report", data_dir)
    write_report_tables(spark, data_dir, root)
    return report.read_table(spark, root, "counts")


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_location(spark, "export-report", data_dir)
    write_report_tables(spark, data_dir, root)
    return report.export_json_records(spark, root, f"{root}/json")


def land_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = f"{job_location(spark, 'tracked-posts', data_dir)}/posts"
    report.land_tracked_posts(_run_posts(spark, data_dir), _runs(spark, data_dir), root)
    return spark.read.parquet(root).select("run_id", "post_id", "ts", "event_date", "user_name",
                                           "lang", "text")


# ---------------------------------------------------------------- approximate counts

def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_authors(_run_posts(spark, data_dir))


def approx_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = _keyword_tokens_of_runs(spark, data_dir)
    return sketches.count_min_estimates(toks, eps=0.001, delta=0.001)


def approx_related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir)
    toks = terms.run_hashtag_tokens(_run_posts(spark, data_dir))
    toks = toks.join(small_side(runs.select("run_id", "word")), "run_id") \
        .where(F.col("term") != F.concat(F.lit("#"), F.col("word"))).drop("word")
    return sketches.approx_top_terms(toks, "hashtag")


# ---------------------------------------------------------------- landing raw input

def land_feed_messages(spark: SparkSession, data_dir: str, where: str) -> DataFrame:
    """Land the messages that a folder has gained since the last call with ``where``:
    rejected ones with their reason, posts by event date."""
    apply_defaults(spark)
    messages = stream_table(spark, data_dir, "feed_messages")
    _run_stream(ingest.start_quarantine(messages, f"{where}/quarantine", f"{where}/checkpoint-quarantine"))
    _run_stream(ingest.start_landing(messages, f"{where}/posts", f"{where}/checkpoint-posts"))
    return ingest.read_landed(spark, f"{where}/posts")


def ingest_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed: rejected messages quarantined with their reason, posts
    landed once per id, partitioned by event date."""
    return land_feed_messages(spark, data_dir, job_location(spark, "ingest-feed", data_dir)).drop("seq")


def ingest_framed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    where = job_location(spark, "ingest-framed", data_dir)
    ingest.land_framed_records(read_table(spark, data_dir, "framed_chunks"), where)
    return spark.read.parquet(f"{where}/records").select(
        "conn_id", "record_no", "received_at", "user_name", "text")


def stream_framed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    where = job_location(spark, "framed-stream", data_dir)
    _run_stream(framed_stream.start(spark, stream_table(spark, data_dir, "framed_chunks"),
                                    f"{where}/records", f"{where}/state",
                                    f"{where}/checkpoint"))
    return framed_stream.emitted(spark, f"{where}/records", f"{where}/state") \
        .select("conn_id", "record_no", "user_name", "text")


# ---------------------------------------------------------------- live jobs that can take back

def live_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job: raw messages to report tables, which replace those of the run before.

    Rejected messages are stored with their reason.  SQL can read the current top terms as
    ``live_rankings`` while the stream runs.  Called again, the job goes on with new messages."""
    runs, stop_words = _runs(spark, data_dir), _stop_words(spark, data_dir)
    where = job_location(spark, "live-feed", data_dir, runs, stop_words, _corpus(spark, data_dir))
    messages, model = stream_table(spark, data_dir, "feed_messages"), _model(spark, data_dir)
    _run_stream(ingest.start_quarantine(messages, f"{where}/quarantine", f"{where}/checkpoint-quarantine"))
    counts = Ledger(spark, f"{where}/windows", tracked.WINDOW_COUNTS)
    _run_stream(tracked.start(
        changes.message_events(messages), runs, counts, lambda rp: tracked.report_entries(rp, stop_words, model),
        f"{where}/checkpoint", after_batch=lambda: tracked.publish_rankings(counts, "live_rankings")))
    parts = tracked.report_parts(counts.counts().checkpoint(), runs)
    report.write_tables(spark, report.report_tables(parts, runs), runs, f"{where}/report")
    return report.report_rows(parts, runs)


def remove_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes down the posts that delete notices name: from the landed posts and the runs' window counts.

    The stream remembers deleted ids, so that later deliveries stay out."""
    runs = _runs(spark, data_dir)
    where = job_location(spark, "takedowns", data_dir, runs)
    counts, landed = Ledger(spark, f"{where}/windows", tracked.WINDOW_COUNTS), landed_posts(spark, data_dir)
    _run_stream(tracked.start(
        changes.message_events(stream_table(spark, data_dir, "feed_messages"), takedowns=True), runs, counts,
        tracked.post_entries, f"{where}/checkpoint", landed=landed, compact_every=1))
    landed.clear_replaced()  # the texts of deleted posts are gone from storage, too
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)
    return counts.counts().groupBy("run_id", "window_start").agg(of_kind("posts"), of_kind("removed"))


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how often authors take part in the talk about a run's word.

    Called again, the job goes on with new posts."""
    runs = _runs(spark, data_dir)
    where = job_location(spark, "author-sessions", data_dir, runs)
    times = Ledger(spark, f"{where}/times", sessions.POST_TIMES)
    _run_stream(sessions.start(changes.post_events(_stream_posts(spark, data_dir)), runs, times, f"{where}/sessions",
                               f"{where}/checkpoint"))
    return sessions.stored_sessions(spark, f"{where}/sessions")


def landed_posts(spark: SparkSession, data_dir: str) -> Ledger:
    """The posts that remove_deleted_posts has landed and not taken down; ``n`` is 1 for each."""
    where = job_location(spark, "takedowns", data_dir, _runs(spark, data_dir))
    return Ledger(spark, f"{where}/posts", tracked.LANDED)


def compacted_window_terms(spark: SparkSession, data_dir: str, compact_every: int = 2,
                           files_per_batch: int = 1) -> DataFrame:
    """Counts of every keyword and hashtag of the runs' windows, compacted while the posts are read.

    ``files_per_batch`` files of the table of posts are a micro-batch.  Returns the entries left in storage."""
    runs, stop_words = _runs(spark, data_dir), _stop_words(spark, data_dir)
    where = job_location(spark, "window-terms", data_dir, runs, stop_words)
    counts = Ledger(spark, f"{where}/windows", tracked.WINDOW_COUNTS)
    _run_stream(tracked.start(
        changes.post_events(stream_table(spark, data_dir, "feed_posts", files_per_batch)), runs, counts,
        lambda rp: tracked.term_entries(rp, stop_words), f"{where}/checkpoint", compact_every=compact_every))
    counts.compact_all()
    return counts.entries()
