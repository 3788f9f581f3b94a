"""Framed text cut into chunks at random, against an ordinary split of the whole stream."""

import datetime as dt
import random

from feedlens.sources import framed


def test_equals_split_of_whole_stream(spark):
    pick = random.Random(1)
    chunks, records, dropped = [], {}, {}
    for conn in range(300):  # made-up streams, mostly dashes
        stream = "".join(pick.choice(["-", "-", "-", "+++", "a", "b\n", "--", "---x+++"])
                         for _ in range(pick.randint(1, 25)))
        arrivals, start, number = [], 0, 0
        while start < len(stream):
            body = stream[start:start + pick.choice([0, 1, 1, 2, 3, 5])]
            arrived = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=number)
            chunks.append((conn, number * 7, arrived, body))
            arrivals += [arrived] * len(body)
            start, number = start + len(body), number + 1
        start, kept, dropped[conn] = 0, 0, 0
        for piece in stream.split("---"):
            if "+++" in piece:
                kept += 1
                records[conn, kept] = (arrivals[start], *piece.split("+++", 1))
            else:
                dropped[conn] += 1
            start += len(piece) + 3
    pick.shuffle(chunks)
    table = spark.createDataFrame(chunks, "conn_id bigint, chunk_id bigint, received_at timestamp, body string")
    got = framed.load_framed_posts(table.repartition(5)).collect()
    assert {(r.conn_id, r.record_no): (r.received_at, r.user_name, r.text) for r in got} == records
    pieces = framed.dropped_pieces(framed.split_pieces(table)).collect()
    assert {r.conn_id: r.dropped_pieces for r in pieces} == dropped
