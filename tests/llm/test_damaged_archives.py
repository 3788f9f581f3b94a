"""Archives that are cut off or hold wrong headers.  They are made up for the test."""

import gzip

from feedlens.llm import warc


def _record(name, body, more=""):
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\n{more}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


def test_what_is_there_is_returned(spark, tmp_path):
    body = " ".join(map(str, range(3000)))
    packed = gzip.compress(_record("<a>", "whole") + _record("<b>", body))
    (tmp_path / "cut.warc.gz").write_bytes(packed[:-len(packed) // 3])
    (tmp_path / "odd.warc").write_bytes(_record("<c>", "odd", "WARC-Segment-Number: x\r\n") + _record("<d>", "fine"))
    (tmp_path / "junk.warc.gz").write_bytes(b"\x1f\x8bjunk")
    (tmp_path / "empty.warc").write_bytes(b"")
    got = {r["record_id"]: (bytes(r["payload"]).decode(), r["whole"]) for r in warc.read_archives(spark, f"file://{tmp_path}").collect()}
    cut, whole = got.pop("<b>")
    assert body.startswith(cut) and cut and not whole
    assert got == {"<a>": ("whole", True), "<c>": ("odd", False), "<d>": ("fine", True)}
