"""Loading the labelled sentiment corpus (``label<TAB>text`` lines).

Dirty lines are classified, never raised on: every line gets the first matching
reason, and only lines with reason 'ok' are used for training and testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.once import with_value
from ..functions.text import WHITESPACE, model_tokens

REASONS = ["empty_line", "no_tab", "bad_label", "no_text", "ok"]


def strip_whitespace(c) -> Column:
    """Remove surrounding white space (the 29 white-space characters, CR included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def classify_corpus_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line, reason, label, text) for every corpus line.

    reason: 'empty_line' (empty once a trailing CR is removed), 'no_tab',
    'bad_label' (field 1 stripped is not exactly 0 or 1), 'no_text' (field 2
    stripped is empty), else 'ok'.  Fields after the second are ignored."""
    fields = F.split(F.col("line"), "\t", -1)
    lines = with_value(lines, "fields", F.struct(strip_whitespace(F.get(fields, 0)).alias("label"),
                                                 strip_whitespace(F.get(fields, 1)).alias("text")))
    label, text = F.col("fields.label"), F.col("fields.text")
    reason = (F.when(F.regexp_replace("line", "\r$", "") == "", F.lit("empty_line"))
              .when(~F.col("line").contains("\t"), F.lit("no_tab"))
              .when(~label.isin("0", "1"), F.lit("bad_label"))
              .when(F.coalesce(text, F.lit("")) == "", F.lit("no_text"))
              .otherwise(F.lit("ok")))
    return lines.select(
        "line_no", "line", reason.alias("reason"),
        F.when(label.isin("0", "1"), label.cast("int")).alias("label"),
        text.alias("text"))


def load_labeled_corpus(lines: DataFrame) -> DataFrame:
    """(line_no, label, text) for the usable lines; repeated lines stay separate."""
    return (classify_corpus_lines(lines).where(F.col("reason") == "ok")
            .select("line_no", "label", "text"))


def corpus_reject_counts(lines: DataFrame) -> DataFrame:
    return classify_corpus_lines(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def split_flag(line_no, seed: int = 0) -> Column:
    """Seeded 70/30 split that does not depend on partitioning: training when the
    first four hex digits of md5('<seed>:<line_no>') are below 'b333'."""
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    key = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.substring(F.md5(key), 1, 4) < F.lit("b333")


def labelled_documents(lines: DataFrame, seed: int = 0) -> DataFrame:
    """(line_no, label, is_train, text, tokens) for every usable line."""
    docs = load_labeled_corpus(lines)
    return docs.select("line_no", "label", split_flag("line_no", seed).alias("is_train"),
                       "text", model_tokens("text").alias("tokens"))
