"""DuckDB statements that state what the tracking queries return.

They are written independently of the Spark operators (plain SQL over the stored
tables, registered as views under their table names) and are used by the tests
to check the Spark results.  ``RUN_POSTS`` defines the two shared building
blocks: the valid runs and each run's posts.
"""

RUN_POSTS = r"""
WITH runs0 AS (
  SELECT run_id,
         lower(trim(keyword)) AS w0,
         CASE WHEN regexp_full_match(trim(batch_interval), '[0-9]+')
              THEN TRY_CAST(trim(batch_interval) AS BIGINT) END AS slide_s,
         CASE WHEN regexp_full_match(trim(window_time), '[0-9]+')
              THEN TRY_CAST(trim(window_time) AS BIGINT) END AS window_s,
         CASE WHEN regexp_full_match(trim(process_times), '[0-9]+')
              THEN TRY_CAST(trim(process_times) AS BIGINT) END AS windows,
         started_at,
         list_transform(string_split(languages, ','), lambda x: trim(x)) AS langs
  FROM tracking_runs
),
runs AS (
  SELECT run_id,
         CASE WHEN starts_with(w0, '#') THEN substr(w0, 2) ELSE w0 END AS word,
         slide_s, window_s, windows, started_at, langs,
         window_s * windows AS duration_s,
         epoch_us(started_at) AS from_us,
         epoch_us(started_at) + window_s * windows * 1000000 AS to_us,
         window_s * 1000000 AS window_us,
         slide_s * 1000000 AS slide_us
  FROM runs0
  WHERE slide_s > 0 AND window_s > 0 AND windows > 0 AND window_s % slide_s = 0
),
posts AS (
  SELECT post_id, any_value(ts) AS ts, min(received_at) AS received_at,
         any_value(user_name) AS user_name, any_value(lang) AS lang, any_value(text) AS text
  FROM feed_posts GROUP BY post_id
),
run_posts AS (
  SELECT r.*, p.post_id, p.ts, p.received_at, p.user_name, p.lang, p.text, epoch_us(p.ts) AS ts_us,
         (epoch_us(p.ts) - r.from_us) // r.window_us AS window_index
  FROM runs r JOIN posts p
    ON list_contains(r.langs, p.lang)
   AND p.ts IS NOT NULL AND p.user_name IS NOT NULL AND p.text IS NOT NULL
   AND epoch_us(p.ts) >= r.from_us AND epoch_us(p.ts) < r.to_us
   AND regexp_matches(lower(p.text),
        '(?:^|[^\p{L}\p{N}_])' || regexp_replace(r.word, '([^\p{L}\p{N}])', '\\\1', 'g')
        || '(?:$|[^\p{L}\p{N}_])')
)
"""

POSTS_PER_WINDOW = RUN_POSTS + r"""
SELECT run_id,
       make_timestamp(ts_us - ts_us % window_us) AS window_start,
       make_timestamp(ts_us - ts_us % window_us + window_us) AS window_end,
       count(*) AS n
FROM run_posts GROUP BY ALL
"""

AUTHORS_PER_WINDOW = RUN_POSTS + r"""
SELECT run_id, make_timestamp(ts_us - ts_us % window_us) AS window_start,
       count(DISTINCT user_name) AS authors
FROM run_posts GROUP BY ALL
"""

TOTAL_AUTHORS = RUN_POSTS + r"""
, per_window AS (
  SELECT run_id, ts_us - ts_us % window_us AS w, count(DISTINCT user_name) AS a
  FROM run_posts GROUP BY ALL
)
SELECT r.run_id,
       CAST(coalesce((SELECT sum(a) FROM per_window p WHERE p.run_id = r.run_id), 0) AS BIGINT)
         AS author_windows,
       (SELECT count(DISTINCT user_name) FROM run_posts q WHERE q.run_id = r.run_id)
         AS distinct_authors
FROM runs r
"""

VOLUME_TIMELINE = RUN_POSTS + r"""
, grid AS (
  SELECT r.run_id, i, make_timestamp(r.from_us + i * r.window_us) AS window_start
  FROM runs r, range(0, r.windows) t(i)
)
SELECT g.run_id, g.window_start, strftime(g.window_start, '%H:%M:%S') AS time_label,
       count(p.post_id) AS n
FROM grid g LEFT JOIN run_posts p ON p.run_id = g.run_id AND p.window_index = g.i
GROUP BY ALL
"""

TOTAL_POSTS = RUN_POSTS + r"""
SELECT r.run_id, count(p.post_id) AS posts
FROM runs r LEFT JOIN run_posts p USING (run_id) GROUP BY ALL
"""

BOUNDED_OBSERVATION = RUN_POSTS + r"""
SELECT run_id, post_id, ts, window_index FROM run_posts
"""

SLIDING_VOLUME_TIMELINE = RUN_POSTS + r"""
, grid AS (
  SELECT r.run_id, r.from_us + i * r.slide_us AS s, r.window_us
  FROM runs r, range(0, (r.to_us - r.from_us) // r.slide_us) t(i)
  WHERE r.window_s > r.slide_s
)
SELECT g.run_id, make_timestamp(g.s) AS window_start, count(p.post_id) AS n
FROM grid g LEFT JOIN run_posts p
  ON p.run_id = g.run_id AND p.ts_us >= g.s AND p.ts_us < g.s + g.window_us
GROUP BY ALL
"""

FILTER_TRACKED = RUN_POSTS.replace("run_posts AS (", "unused AS (") + r"""
SELECT DISTINCT r.run_id, p.post_id FROM runs r JOIN posts p
  ON p.text IS NOT NULL AND regexp_matches(lower(p.text),
        '(?:^|[^\p{L}\p{N}_])' || regexp_replace(r.word, '([^\p{L}\p{N}])', '\\\1', 'g')
        || '(?:$|[^\p{L}\p{N}_])')
"""

FILTER_LANGUAGE = RUN_POSTS + r"""
SELECT r.run_id, p.post_id, p.lang FROM runs r JOIN posts p ON list_contains(r.langs, p.lang)
"""

ARRIVAL_TIME_VOLUME = RUN_POSTS.replace(
    "epoch_us(p.ts) >= r.from_us AND epoch_us(p.ts) < r.to_us",
    "epoch_us(p.received_at) >= r.from_us AND epoch_us(p.received_at) < r.to_us").replace(
    "AND p.ts IS NOT NULL ", "") + r"""
SELECT run_id,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % window_us) AS window_start,
       count(*) AS posts, count(DISTINCT user_name) AS authors
FROM run_posts GROUP BY ALL
"""

# White space and punctuation as in feedlens.functions.text, in RE2 syntax.
_WS = r"'[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
_KW_TERMS = ("list_filter(regexp_split_to_array(lower(translate(text, ',.!?:;\"@&()#-\\/+', '')), "
             + _WS + "), lambda x: x <> '')")
_HT_TERMS = ("list_transform(list_filter(list_transform(list_filter(regexp_split_to_array(text, "
             + _WS + "), lambda x: x <> ''), lambda x: translate(x, ',.!?', '')), "
             "lambda x: starts_with(x, '#')), lambda x: lower(x))")

RUN_TERMS = RUN_POSTS + f"""
, kw AS (
  SELECT run_id, post_id, window_index, make_timestamp(ts_us - ts_us % window_us) AS window_start,
         unnest({_KW_TERMS}) AS term
  FROM run_posts
), keywords AS (
  SELECT * FROM kw WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), hashtags AS (
  SELECT run_id, post_id, window_index, make_timestamp(ts_us - ts_us % window_us) AS window_start,
         unnest({_HT_TERMS}) AS term
  FROM run_posts
), kcounts AS (
  SELECT run_id, window_start, term, count(*) AS n FROM keywords GROUP BY ALL
), hcounts AS (
  SELECT run_id, window_start, term, count(*) AS n FROM hashtags GROUP BY ALL
), tops AS (
  SELECT run_id, window_start, 'keyword' AS kind, term, n,
         CAST(row_number() OVER (PARTITION BY run_id, window_start ORDER BY n DESC, term) AS INT) AS rank
  FROM kcounts
  UNION ALL
  SELECT run_id, window_start, 'hashtag', term, n,
         CAST(row_number() OVER (PARTITION BY run_id, window_start ORDER BY n DESC, term) AS INT)
  FROM hcounts
), excluded AS (
  SELECT t.* FROM tops t JOIN runs r USING (run_id)
  WHERE t.rank <= 100
    AND t.term <> CASE WHEN t.kind = 'hashtag' THEN '#' || r.word ELSE r.word END
), merged AS (
  SELECT run_id, kind, term, CAST(sum(n) AS BIGINT) AS total, count(*) AS windows
  FROM excluded GROUP BY ALL
)
"""

KEYWORD_COUNTS = RUN_TERMS + "SELECT * FROM kcounts"
HASHTAG_COUNTS = RUN_TERMS + "SELECT * FROM hcounts"
WINDOW_TOP_KEYWORDS = RUN_TERMS + \
    "SELECT run_id, window_start, term, n, rank FROM tops WHERE kind = 'keyword' AND rank <= 100"
WINDOW_TOP_HASHTAGS = RUN_TERMS + \
    "SELECT run_id, window_start, term, n, rank FROM tops WHERE kind = 'hashtag' AND rank <= 100"
EXCLUDE_TRACKED_TERM = RUN_TERMS + "SELECT * FROM excluded"
MERGE_TERM_COUNTS = RUN_TERMS + "SELECT * FROM merged"
_RELATED = """
SELECT * FROM (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY total DESC, term) AS INT) AS rank,
         term AS {kind}, total AS count
  FROM merged WHERE kind = '{kind}') WHERE rank <= 9
"""
RELATED_KEYWORDS = RUN_TERMS + _RELATED.format(kind="keyword")
RELATED_HASHTAGS = RUN_TERMS + _RELATED.format(kind="hashtag")
RELATED_KEYWORDS_EXACT = RUN_TERMS + """
SELECT * FROM (
  SELECT k.run_id,
         CAST(row_number() OVER (PARTITION BY k.run_id ORDER BY count(*) DESC, k.term) AS INT) AS rank,
         k.term AS keyword, count(*) AS count
  FROM keywords k JOIN runs r USING (run_id) WHERE k.term <> r.word GROUP BY k.run_id, k.term
) WHERE rank <= 9
"""
RELATED_HASHTAGS_EXACT = RELATED_KEYWORDS_EXACT.replace("FROM keywords k", "FROM hashtags k") \
    .replace("k.term <> r.word", "k.term <> '#' || r.word").replace("AS keyword", "AS hashtag")
KEYWORD_TIMELINE = RELATED_KEYWORDS_EXACT.replace("SELECT * FROM (", ", top AS (SELECT * FROM (", 1) \
    .rstrip() + """)
, grid AS (
  SELECT r.run_id, i, make_timestamp(r.from_us + i * r.window_us) AS window_start
  FROM runs r, range(0, r.windows) t(i)
)
SELECT g.run_id, t.keyword, g.window_start,
       (SELECT count(*) FROM keywords k
         WHERE k.run_id = g.run_id AND k.term = t.keyword AND k.window_index = g.i) AS n
FROM grid g JOIN top t USING (run_id)
"""
HASHTAG_TIMELINE = RELATED_HASHTAGS_EXACT.replace("SELECT * FROM (", ", top AS (SELECT * FROM (", 1) \
    .rstrip() + """)
, grid AS (
  SELECT r.run_id, i, make_timestamp(r.from_us + i * r.window_us) AS window_start
  FROM runs r, range(0, r.windows) t(i)
)
SELECT g.run_id, t.hashtag, g.window_start,
       (SELECT count(*) FROM hashtags k
         WHERE k.run_id = g.run_id AND k.term = t.hashtag AND k.window_index = g.i) AS n
FROM grid g JOIN top t USING (run_id)
"""
RUN_SUMMARY = RUN_TERMS + """
, tl AS (
  SELECT r.run_id, i, (SELECT count(*) FROM run_posts p WHERE p.run_id = r.run_id AND p.window_index = i) AS n
  FROM runs r, range(0, r.windows) t(i)
), rk AS (
  SELECT run_id, kind, total, row_number() OVER (PARTITION BY run_id, kind ORDER BY total DESC, term) AS rn
  FROM merged
)
SELECT r.run_id, r.word, r.duration_s,
       coalesce((SELECT max(n) FROM tl WHERE tl.run_id = r.run_id), 0) AS peak_window_posts,
       coalesce((SELECT max(total) FROM rk WHERE rk.run_id = r.run_id AND kind = 'keyword' AND rn <= 9), 0)
         AS peak_keyword,
       coalesce((SELECT max(total) FROM rk WHERE rk.run_id = r.run_id AND kind = 'hashtag' AND rn <= 9), 0)
         AS peak_hashtag
FROM runs r
"""
NORMALIZE_POSTS = """
SELECT post_id, lower(translate(any_value(text), ',.!?:;"@&()#-\\/+', '')) AS clean
FROM feed_posts WHERE text IS NOT NULL GROUP BY post_id
"""
KEYWORD_TOKENS = f"""
WITH p AS (SELECT post_id, any_value(text) AS text FROM feed_posts WHERE text IS NOT NULL GROUP BY post_id),
t AS (SELECT post_id, {_KW_TERMS} AS terms FROM p)
SELECT post_id, CAST(i - 1 AS INT) AS pos, terms[i] AS term FROM t, range(1, len(terms) + 1) r(i)
"""
HASHTAG_TOKENS = KEYWORD_TOKENS.replace(_KW_TERMS, _HT_TERMS)
REMOVE_STOP_WORDS = KEYWORD_TOKENS.rstrip() + \
    " WHERE terms[i] NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"

LIVE_TRACK_STREAM = RUN_POSTS + r"""
, win AS (
  SELECT run_id, user_name, window_us,
         ts_us - ts_us % slide_us - k * slide_us AS s
  FROM run_posts, range(0, window_us // slide_us) t(k)
)
SELECT run_id, make_timestamp(s) AS window_start, make_timestamp(s + window_us) AS window_end,
       count(*) AS posts, count(DISTINCT user_name) AS authors
FROM win GROUP BY ALL
"""
STREAM_TUMBLING = RUN_POSTS + r"""
SELECT run_id, make_timestamp(ts_us - ts_us % window_us) AS window_start,
       count(*) AS posts, count(DISTINCT user_name) AS authors
FROM run_posts WHERE window_s = slide_s GROUP BY ALL
"""
STREAM_SLIDING = LIVE_TRACK_STREAM.replace("FROM run_posts, range", "FROM run_posts, range") \
    .replace("FROM win GROUP BY ALL",
             "FROM win WHERE run_id IN (SELECT run_id FROM runs WHERE window_s > slide_s) GROUP BY ALL")
PUBLISH_WINDOW_RESULTS = RUN_TERMS + "SELECT * FROM tops WHERE rank <= 100"
UNION_RANKINGS = PUBLISH_WINDOW_RESULTS
DROP_INCOMPLETE_POSTS = "SELECT * FROM feed_posts WHERE user_name IS NOT NULL AND text IS NOT NULL"
DEDUPE_FEED_POSTS = """
SELECT post_id, any_value(ts) AS ts, min(received_at) AS received_at, any_value(user_id) AS user_id,
       any_value(user_name) AS user_name, any_value(lang) AS lang, any_value(text) AS text
FROM feed_posts GROUP BY post_id
"""
_STRIP = (r"regexp_replace({x}, '^[\t-\r\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}"
          r"\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\t-\r\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}"
          r"\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '', 'g')")
CORPUS_CLASSES = f"""
WITH f AS (
  SELECT line_no, line, string_split(line, chr(9)) AS parts FROM corpus_lines
), c AS (
  SELECT line_no, {_STRIP.format(x="parts[1]")} AS label, {_STRIP.format(x="coalesce(parts[2], '')")} AS text,
         CASE WHEN regexp_replace(line, '\\r$', '') = '' THEN 'empty_line'
              WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
              WHEN {_STRIP.format(x="parts[1]")} NOT IN ('0', '1') THEN 'bad_label'
              WHEN {_STRIP.format(x="coalesce(parts[2], '')")} = '' THEN 'no_text'
              ELSE 'ok' END AS reason
  FROM f
)
"""
CORPUS_REJECTS = CORPUS_CLASSES + "SELECT reason, count(*) AS lines FROM c GROUP BY reason"
LOAD_LABELED_CORPUS = CORPUS_CLASSES + \
    "SELECT line_no, CAST(label AS INT) AS label, text FROM c WHERE reason = 'ok'"
TRAIN_TEST_SPLIT = CORPUS_CLASSES + """
SELECT line_no, substr(md5('0:' || CAST(line_no AS VARCHAR)), 1, 4) < 'b333' AS is_train
FROM c WHERE reason = 'ok'
"""
