"""Write web pages as WARC archives and read them back, segmented records included.

``write_archives`` writes each page as a response record with a chunked HTTP
message. A block over the segment size goes on in continuation records. Of
pages with equal payloads, the one with the smallest page_id is the response;
the others revisit it and carry no payload.

``read_archives`` takes any such archives apart: continuation records are
grouped by the id of the record they continue, put in order of segment number
and checked against the total length; then chunked transfer framing is decoded.
A record with a missing or damaged segment fails the job, as its payload would
be wrong.

A NULL html is an empty payload, a NULL url or page_id is written as a dash.
Repeated rows of a page are written and read back as often as they occur.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.store import stored

# Smallest payload that is worth a revisit record.
LEAST_REVISITED = 100
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
# Records in one archive file, which one task reads whole.
FILE_RECORDS = 4_000
END = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORDS = "record_id string, kind string, uri string, refers_to string, origin string, segment int, total long, block binary"


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != END:
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response message."""
    head, _, body = block.partition(END + END)
    framed = any(k.strip().lower() == b"transfer-encoding" and b"chunked" in v.lower() for k, _, v in (h.partition(b":") for h in head.split(END)))
    return dechunked(body) if framed else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (head.encode(), len(block), block)


def _written(segment_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All records of a page as one value, without the last newline, which the line writer adds."""

    def records(page_id: int | None, url: str | None, html: bytes | None, digest: str, first: int | None) -> bytes:
        name, date = f"<urn:page:{'-' if page_id is None else page_id}:{digest}>", "1970-01-01T00:00:00Z"
        fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": " ".join((url or "-").split()), "WARC-Payload-Digest": f"sha256:{digest}"}
        if first is not None:
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            return _record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{first}:{digest}>", "WARC-Profile": profile}, b"")
        block = HTTP_HEAD + _chunked(html or b"")
        parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
        kind = {"WARC-Type": "response", **fields, "Content-Type": "application/http; msgtype=response"}
        if len(parts) == 1:
            return _record(kind, block)
        out = [_record({**kind, "WARC-Segment-Number": 1}, parts[0])]
        for n, part in enumerate(parts[1:], 2):
            last = len(block) if n == len(parts) else None
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{n}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
            out.append(_record({**own, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": last}, part))
        return b"".join(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pydict()
                rows = [records(*r)[:-1] for r in zip(*(part[c] for c in ("page_id", "url", "html", "digest", "first")), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    return run


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC files into the new folder ``path``."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.cast("binary").alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = stored(
        keyed.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.min("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    first = F.when(F.col("page_id") != F.col("response"), F.col("response")).alias("first")
    named = keyed.join(repeated, "digest", "left").select("page_id", "url", F.when(first.isNull(), F.col("html")).alias("html"), "digest", first)
    # The text writer puts bytes out as they are and ends each value with a newline, the last byte of a record.
    lines = named.mapInArrow(_written(segment_bytes), "value binary").select(F.col("value").cast("string").alias("value"))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive's bytes, in order."""
    at = 0
    while at < len(archive):
        end = archive.index(END + END, at)
        version, *lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        if archive[at : at + 4] != END + END:
            raise ValueError("a record does not end where its length says")
        total = fields.get("warc-segment-total-length")
        yield {
            "record_id": fields["warc-record-id"], "kind": fields["warc-type"], "uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "origin": fields.get("warc-segment-origin-id"),
            "segment": int(fields.get("warc-segment-number", 0)), "total": int(total) if total else None, "block": archive[end + 4 : at],
        }
        at += 4


def _parsed(segmented: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Records of archives: those in segments as they are, or the whole ones with their payload as block."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, rows = content.as_py(), []
                for record in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    if bool(record["segment"]) == segmented and record["kind"] in ("response", "revisit", "continuation"):
                        if record["kind"] == "response" and not segmented:
                            record["block"] = payload_of(record["block"])
                        rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)
                        rows = []
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)

    return run


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ordered segments of each record, check them, and take the payload out."""
    for batch in batches:
        for row in batch.to_pylist():
            segments = row.pop("segments")
            block = b"".join(s["block"] for s in segments)
            if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or len(block) != segments[-1]["total"]:
                raise ValueError(f"{row['record_id']} lacks a segment or has a wrong total length")
            yield pa.RecordBatch.from_pylist([{**row, "payload": payload_of(block)}], pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("n", pa.int64()), ("payload", pa.binary())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id``, ``kind``, ``uri``, ``refers_to`` and ``payload`` of each response and revisit record; a revisit has no payload."""
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_parsed(segmented=False), RECORDS).select("record_id", "kind", "uri", "refers_to", F.when(F.col("kind") == "response", F.col("block")).alias("payload"))
    parts = files.mapInArrow(_parsed(segmented=True), RECORDS)
    # A page in several rows has its record, and so each segment, as many times.
    each = parts.groupBy(F.coalesce("origin", "record_id").alias("record_id"), "segment").agg(
        F.max("uri").alias("uri"), F.max("total").alias("total"), F.first("block").alias("block"), F.count("*").alias("n")
    )
    records = each.groupBy("record_id").agg(F.max("uri").alias("uri"), F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("segment", "total", "block"))).alias("segments"))
    joined = records.mapInArrow(_payloads, "record_id string, uri string, n long, payload binary")
    again = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return whole.union(again.select("record_id", F.lit("response").alias("kind"), "uri", F.lit(None).cast("string").alias("refers_to"), "payload"))
