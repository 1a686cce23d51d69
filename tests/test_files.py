"""File reading and layout inference: independent readers, built cases and odd tables."""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partsledger.operators import layout as L
from partsledger.plans import files as plans
from partsledger.sources import files as S

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _column(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _read_sheet(content: bytes) -> dict[int, list[str]]:
    """Cell texts of the first sheet, read with the standard library only."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = z.namelist()
        strings = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            strings = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]
        sheet = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))[0]
        root = ET.fromstring(z.read(sheet))
    rows = {}
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            v = c.find("m:v", NS)
            text = v.text if v is not None and v.text is not None else ""
            if c.get("t") == "s":
                text = strings[int(text)]
            elif c.get("t") == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            cells[_column(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows[int(row.get("r")) - 1] = [cells.get(i, "") for i in range(width)]
    return rows


def test_workbooks_match_standard_library_reader(spark, sf_mid):
    got = {(r.file_id, r.row_idx): list(r.cells) for r in plans.scan_workbooks(spark, sf_mid).collect()}
    con = duckdb.connect()
    files = con.execute(
        f"SELECT file_id, content FROM read_parquet('{sf_mid}/landed_files.parquet') WHERE lower(filename) LIKE '%.xlsx'"
    ).fetchall()
    expected = {}
    for file_id, content in files:
        if content[:2] != b"PK":
            continue
        for idx, cells in _read_sheet(content).items():
            expected[(file_id, idx)] = cells
    assert expected, "the tables hold workbook files"
    assert got == expected


def test_delimited_quotes_bom_and_delimiter(spark):
    # File contents made up for the test: a BOM, quoted delimiters and a quoted line break.
    text = '﻿Part;Desc;Price\r\n"A;1";"two\nlines";"1,5"\r\n\r\nB;x;2\n'
    files = spark.createDataFrame(
        [("f1", "list.csv", text.encode("utf-8"))], "file_id string, filename string, content binary"
    )
    rows = [(r.row_idx, list(r.cells), r.delimiter) for r in S.scan_delimited(files).orderBy("row_idx").collect()]
    assert rows == [
        (0, ["Part", "Desc", "Price"], ";"),
        (1, ["A;1", "two\nlines", "1,5"], ";"),
        (2, [], ";"),
        (3, ["B", "x", "2"], ";"),
    ]


def test_latin1_fallback(spark):
    files = spark.createDataFrame(
        [("f1", "a.txt", "Teil\tPreis\nZündkerze\t1,00\n".encode("latin-1"))],
        "file_id string, filename string, content binary",
    )
    rows = [list(r.cells) for r in S.scan_delimited(files).orderBy("row_idx").collect()]
    assert rows[1] == ["Zündkerze", "1,00"]


def test_route_by_extension_and_leading_bytes(spark):
    files = spark.createDataFrame(
        [("a", "x.CSV", b"a,b"), ("b", "y.xlsx", b"  [1]"), ("c", "z.xlsx", b"PK\x03\x04"), ("d", "w.xls", b"\xd0\xcf"),
         ("e", "noext", b"")],
        "file_id string, filename string, content binary",
    )
    got = {r.file_id: (r.extension, r.reader, r.reason) for r in S.route_files(files).collect()}
    assert got == {
        "a": ("csv", "delimited", None),
        "b": ("xlsx", "json", None),
        "c": ("xlsx", "workbook", None),
        "d": ("xls", "rejected", "unsupported file type: xls"),
        "e": ("", "rejected", "unsupported file type: "),
    }


@pytest.mark.parametrize(
    "cell,fmt,price,error",
    [
        ('="1.234,50"', "comma", Decimal("1234.5"), None),
        ("1,234.50", "dot", Decimal("1234.5"), None),
        ("EUR 12.5", "dot", Decimal("12.5"), None),
        ("-3", "dot", Decimal("0"), "NEGATIVE_PRICE"),
        ("12d", "dot", Decimal("0"), "INVALID_PRICE"),
        ("nan", "dot", Decimal("0"), "INVALID_PRICE"),
        ("1_0", "dot", Decimal("0"), "INVALID_PRICE"),
        ("", "dot", Decimal("0"), None),
        ("5 EUR", "dot", Decimal("0"), "INVALID_PRICE"),
    ],
)
def test_price_cleaning(spark, cell, fmt, price, error):
    df = spark.createDataFrame([(cell, fmt)], "t string, f string")
    row = df.select(L.parse_price(L.unwrap_cell(F.col("t")), F.col("f")).alias("p")).first().p
    if cell.startswith("EUR"):
        currencies = spark.createDataFrame([(["EUR ", "EUR"],)], "price_prefixes array<string>")
        stripped = L.strip_price_prefix(df.withColumn("_text", L.unwrap_cell(F.col("t"))), currencies)
        row = stripped.select(L.parse_price(F.col("_text"), F.col("f")).alias("p")).first().p
    assert (row.price, row.error) == (price, error)


def test_blank_run_cuts_the_sheet(spark):
    rows = [("f", 0, ["Part", "Price"]), ("f", 1, ["A", "1"])]
    rows += [("f", i, [""]) for i in range(2, 52)]
    rows += [("f", 52, ["B", "2"])]
    rows += [("f", i, ["  "]) for i in range(53, 153)]
    rows += [("f", 153, ["footer", "x"])]
    raw = spark.createDataFrame(rows, "file_id string, row_idx int, cells array<string>")
    headers = spark.createDataFrame([("f", 0)], "file_id string, header_row int")
    kept = [r.row_idx for r in L.trim_blank_tail(raw, headers).orderBy("row_idx").collect()]
    assert kept == [1, 52]


@pytest.mark.parametrize(
    "name",
    ["route_files", "scan_delimited", "scan_workbooks", "scan_json_records", "scan_json_grid", "match_headers",
     "choose_header_row", "choose_price_column", "match_json_fields", "layout_diagnostics", "trim_blank_tail",
     "clean_prices", "parse_quality", "reject_report", "currency_evidence"],
)
def test_runs_on_odd_tables(spark, odd, name):
    assert getattr(plans, name)(spark, odd).count() >= 0


def _landed(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(name, name, content) for name, content in files.items()], "file_id string, filename string, content binary")


def test_json_cells_keep_their_text_and_can_be_written(spark, tmp_path):
    body = b'[{"part": "A1", "price": 12345678.9, "ok": true, "old": null}, {"price": 1.50, "part": "B2"}]'
    files = _landed(spark, {"a.json": body, "b.xlsx": b" " * 400 + b'{"Data": ' + body + b"}", "bad.json": b"[{", "grid.json": b'[["<b>P</b>", 1.50]]'})
    S.scan_json_records(files).write.parquet(f"{tmp_path}/rows")
    got = sorted((r.file_id, r.row_idx, r.cells) for r in spark.read.parquet(f"{tmp_path}/rows").collect())
    rows = [["part", "price", "ok", "old"], ["A1", "12345678.9", "true", None], ["B2", "1.50", None, None]]
    assert got == [(f, i, r) for f in ("a.json", "b.xlsx") for i, r in enumerate(rows)]
    assert [r.cells for r in S.scan_json_grid(files).collect()] == [["P", "1.50"]]


def test_damaged_files_do_not_stop_others(spark):
    def workbook(text: str) -> bytes:
        held = io.BytesIO()
        with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as package:
            package.writestr("xl/worksheets/sheet1.xml", f'<worksheet><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>{text}</t></is></c></row></sheetData></worksheet>' + " " * 500)
        return held.getvalue()

    whole = workbook("caf&#233;")
    # Deliberately corrupted for this test: bytes inside the packed sheet are overwritten.
    damaged = whole[:60] + b"\xff" * 40 + whole[100:]
    stray = b'part,price\nA1,"5\n' + b"B2,6\n" * 200_000
    files = _landed(spark, {"whole.xlsx": whole, "damaged.xlsx": damaged, "stray.csv": stray, "good.csv": b"part,price\nA1,5\n"})
    assert [r.file_id for r in S.scan_workbooks(files).collect()] == ["whole.xlsx"]
    assert {r.file_id for r in S.scan_delimited(files).collect()} == {"stray.csv", "good.csv"}


def _files(contents: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file_id": [f"f{i}" for i in range(len(contents))], "content": contents})


def test_delimited_rows_of_many_files_come_in_bounded_batches():
    batches = list(S._delimited_records(iter([_files([b"part;price\n" + b"a;1\n" * 999] * 9)])))
    assert max(b.num_rows for b in batches) <= S.CHUNK_ROWS
    rows = [r for b in batches for r in b.to_pylist()]
    assert len(rows) == 9_000 and rows[-1] == {"file_id": "f8", "row_idx": 999, "cells": ["a", "1"], "delimiter": ";"}


def test_workbooks_are_unzipped_in_bounded_batches():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("xl/worksheets/sheet1.xml", " " * S.CHUNK_CHARACTERS)
    batches = list(S._unzip_workbooks(iter([_files([packed.getvalue(), b"damaged", packed.getvalue()])])))
    assert [b.column("file_id").to_pylist() for b in batches] == [["f0"], ["f2"]]


def test_json_rows_of_a_long_file_come_in_bounded_batches():
    content = ("[" + ",".join(['["a", 1]'] * 5_000) + "]").encode()
    batches = list(S._json_rows(of_objects=False)(iter([_files([content, b"[]"])])))
    assert max(b.num_rows for b in batches) <= S.CHUNK_ROWS and sum(b.num_rows for b in batches) == 5_000
