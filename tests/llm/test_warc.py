"""Pages survive the round trip through archives, in segments and chunks of any size."""

from __future__ import annotations

import hashlib

import pytest

from partsledger.llm import queries, warc


def expected(rows):
    first = {}
    for page_id, html in rows:
        data = (html or "").encode()
        if len(data) >= 100 and page_id is not None:
            first[data] = min(first.get(data, page_id), page_id)
    out = []
    for page_id, html in rows:
        data = (html or "").encode()
        to = first.get(data)
        revisits = to is not None and page_id != to and page_id is not None
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisits else "response", to if revisits else None))
    return sorted(map(repr, out))


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_all_pages(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{path}/pages.parquet").collect()]
    assert sorted(repr(tuple(r)) for r in queries.archived_pages(spark, path).collect()) == expected(rows)


def test_payloads_with_odd_bytes(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n😀" * 2000
    rows = [(1, "u", long), (2, None, long), (3, "a b\nc", None), (4, "u", ""), (5, "u", "x\n"), (6, "u", long + "!"), (6, "u", long + "!"), (None, "u", "z")]
    warc.write_archives(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string"), f"{tmp_path}/a", segment_bytes=777)
    got = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert len(got) == len(rows) and [r.refers_to[:11] for r in got if r.kind == "revisit"] == ["<urn:page:1"]
    assert sorted(r.payload.decode() for r in got if r.kind == "response") == sorted(html or "" for i, _, html in rows if i != 2)


def test_lost_segment_is_noticed(spark, tmp_path):
    block = warc.HTTP_HEAD + warc._chunked(b"p" * 500)
    first = warc._record({"WARC-Type": "response", "WARC-Record-ID": "<a>", "WARC-Segment-Number": 1}, block[:300])
    last = warc._record({"WARC-Type": "continuation", "WARC-Record-ID": "<b>", "WARC-Segment-Origin-ID": "<a>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": len(block)}, block[300:])
    (tmp_path / "whole.warc").write_bytes(last + first)
    assert warc.read_archives(spark, str(tmp_path / "whole.warc")).first().payload == b"p" * 500
    (tmp_path / "cut.warc").write_bytes(first + last.replace(b"p\r\n", b"\r\n").replace(b"Content-Length: %d" % len(block[300:]), b"Content-Length: %d" % (len(block[300:]) - 1)))
    with pytest.raises(Exception, match="total length"):
        warc.read_archives(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 0
