"""Jobs against independent DuckDB statements over the sf0.01 tables."""

import os

import duckdb
import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import reference_sql as R

TABLES = ["feed_posts", "feed_messages", "framed_chunks", "corpus_lines", "stop_words",
          "tracking_runs"]
NAMES = ["posts_per_window", "authors_per_window", "total_authors", "volume_timeline",
         "total_posts", "sliding_volume_timeline", "filter_tracked", "filter_language",
         "arrival_time_volume", "hashtag_counts", "window_top_keywords", "merge_term_counts",
         "related_keywords", "related_hashtags", "related_keywords_exact",
         "related_hashtags_exact", "keyword_timeline", "run_summary", "hashtag_tokens",
         "corpus_rejects", "load_labeled_corpus", "train_test_split", "dedupe_feed_posts",
         "drop_incomplete_posts"]


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_convert(None).dt.as_unit("us") \
                .astype("int64")
        elif df[c].dtype == float:
            df[c] = df[c].round(6)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return c


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = con.execute(getattr(R, name.upper())).df()[list(got.columns)]
    assert len(got) == len(want)
    assert (_norm(got).values == _norm(want).values).all()
