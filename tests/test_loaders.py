"""JSON, framed-text and corpus loaders on small made-up inputs."""

import datetime as dt

from feedlens.sources import corpus, framed


def test_framed_records_across_chunks(spark):
    # Made-up socket chunks: edges cut through delimiters and names.
    bodies = ["---Ann+++one\ntwo-", "-", "-Bo+++C+++x----", "-", "", "--", "--Cy+++"]
    rows = [(10 + i, 1, dt.datetime(2026, 3, 2, 0, 0, i), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "chunk_id bigint, conn_id bigint, received_at timestamp, body string")
    got = [(r.record_no, r.user_name, r.text, r.received_at.second)
           for r in framed.load_framed_posts(df).orderBy("record_no").collect()]
    whole = "".join(bodies)
    expected = [p.split("+++", 1) for p in whole.split("---") if "+++" in p]
    assert [(g[1], g[2]) for g in got] == [tuple(e) for e in expected]
    assert [g[0] for g in got] == [1, 2, 3]
    assert [g[3] for g in got] == [0, 2, 6]


def test_corpus_lines(spark):
    rows = [(1, '1\t"a" b\textra'), (2, "x\ty"), (3, "1"), (4, ""), (5, "\r"), (6, " 0 \t text \r"),
            (7, "1\t  "), (8, "1.0\tz")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    reasons = {r.line_no: r.reason for r in corpus.classify_corpus_lines(df).collect()}
    assert reasons == {1: "ok", 2: "bad_label", 3: "no_tab", 4: "empty_line", 5: "empty_line",
                       6: "ok", 7: "no_text", 8: "bad_label"}
    kept = sorted((r.line_no, r.label, r.text) for r in corpus.load_labeled_corpus(df).collect())
    assert kept == [(1, 1, '"a" b'), (6, 0, "text")]
