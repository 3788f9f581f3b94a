"""TF-IDF + multinomial Naive Bayes sentiment model.

Two forms of the same model:

* the *hashed* model, a ``pyspark.ml`` Pipeline (tokeniser, HashingTF with 2^20
  buckets, IDF fitted on the training rows, NaiveBayes with smoothing 1.0).  It
  is saved and loaded whole, so scoring uses the training IDF and never refits;
* the *vocabulary* model, the same formulas over a long table keyed by term,
  built from joins and aggregates, whose parameters can be read per term.

All scoring is JVM-side (ml transformers, built-in expressions); the model's
per-bucket parameters are shipped to executors by Spark ML itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE_RUN, hashtag_terms
from ..functions.windows import epoch_window_start

NUM_FEATURES = 1 << 20
SMOOTHING = 1.0

_SQL_WS = WHITESPACE_RUN.replace("\\", "\\\\")
TOKENIZE_SQL = f"SELECT *, array_remove(split(text, '{_SQL_WS}'), '') AS tokens FROM __THIS__"


def sentiment_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENIZE_SQL),
        HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=SMOOTHING, modelType="multinomial", featuresCol="features",
                   labelCol="label"),
    ])


def fit_sentiment_model(training: DataFrame) -> PipelineModel:
    """Fit on (label, text) training rows; both labels must occur."""
    training = training.select("label", "text").persist()  # read once for each stage that is fitted
    try:
        labels = {r[0] for r in training.select("label").distinct().collect()}
        if labels != {0, 1}:
            raise ValueError(f"training rows must hold both labels 0 and 1, found {sorted(labels)}")
        return sentiment_pipeline().fit(training)
    finally:
        training.unpersist()


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``prediction`` (0/1 int) to ``keep`` columns of df (which has ``text``)."""
    scored = model.transform(df.select(*dict.fromkeys(keep + ["text"])))
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def nb_stage(model: PipelineModel):
    return model.stages[-1]


def class_priors(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """(label, docs, pi) for labels 0 and 1 of the hashed model."""
    pi = [float(x) for x in nb_stage(model).pi.toArray()]
    counts = docs.where("is_train").groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    pis = F.create_map(F.lit(0), F.lit(pi[0]), F.lit(1), F.lit(pi[1]))
    return counts.select("label", "docs", pis[F.col("label")].alias("pi"))


def hashed_term_frequencies(model_or_none, docs: DataFrame,
                            num_features: int = NUM_FEATURES) -> DataFrame:
    """(line_no, bucket, tf): each document's raw terms counted into hash buckets
    with the same hashing as the model."""
    tf = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="tf").transform(docs)
    sparse = F.from_json(F.to_json(F.struct("tf")),
                         "struct<tf:struct<indices:array<int>,values:array<double>>>")
    return (tf.select("line_no", sparse.alias("s"))
            .select("line_no", F.explode(F.arrays_zip("s.tf.indices", "s.tf.values")).alias("e"))
            .select("line_no", F.col("e.indices").alias("bucket"), F.col("e.values").alias("tf")))


def term_likelihoods(model: PipelineModel, terms: DataFrame) -> DataFrame:
    """(term, theta0, theta1): the hashed model's log-likelihoods of each term's
    bucket, read by scoring a one-term document without IDF (raw score minus prior)."""
    stages = model.stages
    hashing, nb = stages[1], stages[-1]
    pi = [float(x) for x in nb.pi.toArray()]
    one = terms.select("term", F.array("term").alias("tokens"))
    raw = nb.transform(hashing.transform(one).withColumnRenamed("tf", nb.getFeaturesCol()))
    arr = vector_to_array("rawPrediction")
    return raw.select("term", (arr[0] - F.lit(pi[0])).alias("theta0"),
                      (arr[1] - F.lit(pi[1])).alias("theta1"))


# ------------------------------------------------------------------ vocabulary form

def term_frequencies(docs: DataFrame) -> DataFrame:
    """(line_no, label, is_train, term, tf): occurrences of each distinct term per line."""
    return (docs.select("line_no", "label", "is_train", F.explode("tokens").alias("term"))
            .groupBy("line_no", "label", "is_train", "term").agg(F.count(F.lit(1)).alias("tf")))


def training_size(docs: DataFrame) -> int:
    return docs.where("is_train").count()


def fit_idf(tf: DataFrame, m: int) -> DataFrame:
    """(term, df, idf) over training documents, idf = ln((m + 1) / (df + 1))."""
    return (tf.where("is_train").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((F.lit(m) + 1) / (F.col("df") + 1))))


def tfidf_weights(tf: DataFrame, idf: DataFrame, m: int) -> DataFrame:
    """(line_no, term, tf, weight) for every line; terms unseen in training have df 0."""
    return (tf.join(idf, "term", "left")
            .select("line_no", "term", "tf",
                    (F.col("tf") * F.coalesce("idf", F.log(F.lit(m) + 1))).alias("weight")))


def vocabulary_naive_bayes(tf: DataFrame, idf: DataFrame, docs: DataFrame, m: int) -> DataFrame:
    """(label, term, pi, theta) for labels 0 and 1 and every training term."""
    w = tf.where("is_train").join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    class_term = w.groupBy("label", "term").agg(F.sum("w").alias("W"))
    class_total = class_term.groupBy("label").agg(F.sum("W").alias("W_total"))
    v = idf.count()
    m_c = docs.where("is_train").groupBy("label").agg(F.count(F.lit(1)).alias("m_c"))
    grid = idf.select("term", F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
    return (grid.join(class_term, ["label", "term"], "left")
            .join(F.broadcast(class_total), "label", "left")
            .join(F.broadcast(m_c), "label", "left")
            .select("label", "term",
                    F.log((F.coalesce("m_c", F.lit(0)) + 1) / F.lit(m + 2)).alias("pi"),
                    F.log((F.coalesce("W", F.lit(0.0)) + 1) /
                          (F.coalesce("W_total", F.lit(0.0)) + F.lit(v))).alias("theta")))


def score_vocabulary_model(tf: DataFrame, idf: DataFrame, params: DataFrame,
                           docs: DataFrame) -> DataFrame:
    """(line_no, label, score0, score1, prediction) for the test lines; terms outside
    the training vocabulary are ignored."""
    theta = params.groupBy("term").agg(
        F.max(F.when(F.col("label") == 0, F.col("theta"))).alias("theta0"),
        F.max(F.when(F.col("label") == 1, F.col("theta"))).alias("theta1"))
    # Two class priors: read once on the driver and used as literals.
    pis = {int(r["label"]): float(r["pi"])
           for r in params.groupBy("label").agg(F.first("pi").alias("pi")).collect()}
    sums = (tf.where(~F.col("is_train")).join(idf, "term").join(theta, "term")
            .withColumn("w", F.col("tf") * F.col("idf"))
            .groupBy("line_no").agg(F.sum(F.col("w") * F.col("theta0")).alias("s0"),
                                    F.sum(F.col("w") * F.col("theta1")).alias("s1")))
    test = docs.where(~F.col("is_train")).select("line_no", "label")
    scored = (test.join(sums, "line_no", "left")
              .select("line_no", "label",
                      (F.lit(pis[0]) + F.coalesce("s0", F.lit(0.0))).alias("score0"),
                      (F.lit(pis[1]) + F.coalesce("s1", F.lit(0.0))).alias("score1")))
    return scored.withColumn("prediction", (F.col("score1") > F.col("score0")).cast("int"))


# ------------------------------------------------------------------ scoring tracked posts

def classify_run_posts(model: PipelineModel, rp: DataFrame) -> DataFrame:
    """(run_id, post_id, window_index, window_start, prediction) for each run's posts."""
    base = rp.withColumn("window_start", epoch_window_start("t", "window_us"))
    return predict(model, base, ["run_id", "post_id", "window_index", "window_start"])


def positives_per_window(pred: DataFrame) -> DataFrame:
    return (pred.groupBy("run_id", "window_start")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("prediction") == 1).alias("positives")))


def share_rows(per_run: DataFrame) -> DataFrame:
    """Two rows per run from (run_id, posts, positives): P = positives / posts
    (1.0 with no posts) and N = 1 - P."""
    p = F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("posts")), F.lit(1.0))
    return (per_run.withColumn("p", p)
            .select("run_id", F.explode(F.array(
                F.struct(F.lit("P").alias("PN"), F.col("p").alias("ratio")),
                F.struct(F.lit("N").alias("PN"), (F.lit(1.0) - F.col("p")).alias("ratio"))))
                .alias("r"))
            .select("run_id", "r.PN", "r.ratio"))


def sentiment_ratio(pred: DataFrame, runs: DataFrame) -> DataFrame:
    per_run = pred.groupBy("run_id").agg(F.count(F.lit(1)).alias("posts"),
                                         F.count_if(F.col("prediction") == 1).alias("positives"))
    return share_rows(runs.select("run_id").join(per_run, "run_id", "left"))


def sentiment_timeline(pred: DataFrame, grid: DataFrame) -> DataFrame:
    per = (pred.groupBy("run_id", "window_index")
           .agg(F.count(F.lit(1)).alias("posts"),
                F.count_if(F.col("prediction") == 1).alias("positives")))
    return (grid.join(per, ["run_id", "window_index"], "left")
            .select("run_id", "window_start",
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("posts")),
                               F.lit(1.0)).alias("positive_share")))


def grouped_tfidf(rp: DataFrame) -> DataFrame:
    """IDF refitted inside each run's tumbling window: (run_id, window_start, post_id,
    term, tf, weight) with weight = tf * ln((m_w + 1) / (df_w + 1))."""
    from ..functions.text import model_tokens
    base = rp.withColumn("window_start", epoch_window_start("t", "window_us"))
    tf = (base.select("run_id", "window_start", "post_id", F.explode(model_tokens("text")).alias("term"))
          .groupBy("run_id", "window_start", "post_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df_w = tf.groupBy("run_id", "window_start", "term").agg(F.count(F.lit(1)).alias("df_w"))
    m_w = base.groupBy("run_id", "window_start").agg(F.count(F.lit(1)).alias("m_w"))
    return (tf.join(df_w, ["run_id", "window_start", "term"]).join(m_w, ["run_id", "window_start"])
            .select("run_id", "window_start", "post_id", "term", "tf",
                    (F.col("tf") * F.log((F.col("m_w") + 1) / (F.col("df_w") + 1))).alias("weight")))


def window_idf_predictions(model: PipelineModel, weights: DataFrame, rp: DataFrame) -> DataFrame:
    """(run_id, post_id, prediction) scoring window-IDF weights with the hashed
    model's priors and likelihoods; a post whose weights are all zero gets the
    class with the larger prior (ties to 0)."""
    pi = [float(x) for x in nb_stage(model).pi.toArray()]
    theta = term_likelihoods(model, weights.select("term").distinct())
    sums = (weights.join(theta, "term")
            .groupBy("run_id", "post_id")
            .agg(F.sum(F.col("weight") * F.col("theta0")).alias("s0"),
                 F.sum(F.col("weight") * F.col("theta1")).alias("s1")))
    s0 = F.lit(pi[0]) + F.coalesce("s0", F.lit(0.0))
    s1 = F.lit(pi[1]) + F.coalesce("s1", F.lit(0.0))
    return (rp.select("run_id", "post_id").join(sums, ["run_id", "post_id"], "left")
            .select("run_id", "post_id", (s1 > s0).cast("int").alias("prediction")))


def hashtag_shares(predictions: DataFrame, run_posts_df: DataFrame, top: DataFrame) -> DataFrame:
    """(run_id, rank, hashtag, posts, positive_posts, positive_share) for each top hashtag of a
    run: how many of the posts that hold it are predicted positive."""
    held = run_posts_df.select("run_id", "post_id", F.explode(F.array_distinct(hashtag_terms("text"))).alias("hashtag"))
    scored = held.join(top.select("run_id", "rank", "hashtag"), ["run_id", "hashtag"]).join(
        predictions.select("run_id", "post_id", "prediction"), ["run_id", "post_id"])
    positive = F.sum((F.col("prediction") == 1).cast("bigint"))
    return scored.groupBy("run_id", "rank", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), positive.alias("positive_posts"),
        (positive / F.count(F.lit(1))).alias("positive_share"))
