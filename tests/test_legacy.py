"""The legacy conversion equals a plain reading of each file, and built files hit every rule."""

from __future__ import annotations

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from partsledger.operators import legacy as G
from partsledger.plans import legacy
from partsledger.sources.files import read_csv_records

CENT = Decimal("0.01")


def cents(x):
    return x.quantize(CENT, ROUND_HALF_UP)


def read_price(cell, decimal_format, prefixes):
    t = cell.strip()
    t = re.sub(r'^="(.*)"$', r"\1", t)
    t = re.sub(r'^"(.*)"$', r"\1", t.removeprefix("="))
    t = next((t[len(p):] for p in sorted(prefixes, key=len, reverse=True) if p and t.startswith(p)), t)
    t = t.replace(".", "").replace(",", ".") if decimal_format == "comma" else t.replace(",", "")
    return max(Decimal(t), Decimal(0)) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", t, re.ASCII) else Decimal(0)


def convert(tables):
    """Rows by file and row, and the reason for each file without any."""
    prefixes = {p for c in tables["currency_rules"] for p in c["price_prefixes"]}
    layouts, lengths, out, refused = {}, {}, {}, {}
    for one in sorted(tables["legacy_layouts"], key=lambda x: x["ord"]):
        layouts.setdefault((one["supplier"], one["brand"]), one)
    for b in sorted(tables["brand_rules"], key=lambda x: x["ord"]):
        lengths.setdefault(b["brand"], b["min_part_length"])
    for f in tables["legacy_files"]:
        lay = layouts.get((f["supplier"], f["brand"]))
        if not lay:
            refused[f["file_id"]] = "no layout"
            continue
        rows = list(csv.reader(io.StringIO(f["content"].removeprefix("﻿"), newline="")))

        def heads(row, first):
            return row[:1] and row[0].strip() == lay["marker"].strip() if lay["marker"] else row == first

        start = next((i for i, row in enumerate(rows) if heads(row, rows[0])), None)
        if start is None:
            refused[f["file_id"]] = "header not found"
            continue
        found = {}
        for i, row in enumerate(rows[start + 1 :], start + 1):
            if heads(row, rows[start]):
                continue

            def cell(field):
                at = lay[field]
                return row[at - 1].strip() if at and at <= len(row) else ""

            def part(field):
                kept = re.sub("[^A-Za-z0-9]", "", cell(field)[lay["splice"] or 0 :]).upper()
                return kept and kept.zfill(lengths.get(f["brand"]) or 10)

            price = cents(read_price(cell("price_col"), lay["decimal_format"], prefixes))
            if lay["tax_col"] and price:
                tax = cell("tax_col")
                number = re.sub("[^0-9.]", "", tax)
                if re.search(r"[^\W\d_]", tax) or not re.fullmatch(r"\d+\.?\d*|\.\d+", number):
                    refused[f["file_id"]] = "bad tax rate"
                    break
                price = cents(price / (1 + Decimal(number) / 100))
            if lay["discount_percent"] and lay["discount_percent"] > 0:
                price = cents(price * (100 - lay["discount_percent"]) / 100)
            if cell("part_col"):
                same = cell("supersession_col").upper() == cell("part_col").upper()
                found[f["file_id"], i] = (
                    f["brand"], f["supplier"], lay["location"], lay["currency"], part("part_col"), cell("description_col"), part("former_col") or None,
                    None if same else part("supersession_col") or None, price,
                )
        else:
            out |= found
    return out, refused


TABLES = ("legacy_files", "legacy_layouts", "brand_rules", "currency_rules")


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_equals_a_plain_reading(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    tables = {t: [r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/{t}.parquet").collect()] for t in TABLES}
    want, refused = convert(tables)
    got = {(r.file_id, r.row_idx): tuple(r[2:]) for r in legacy.convert_legacy_price_files(spark, root, f"{tmp_path}/out").collect()}
    assert got == want and len(want) > 100
    assert {r.file_id: r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()} == refused
    written = spark.read.option("header", True).csv(f"{tmp_path}/out/exports")
    assert written.count() == len(want) and written.select("price_list_id").distinct().count() == len({k[0] for k in want})


def test_built_files(spark):
    files = spark.createDataFrame(
        [
            ("pages", "S", "B", "Title,,,\nCode,Price,Tax,Next\na-1,118.00,18%,\n\nCode,Price,Tax,Next\nb-2,on request,none,A-1\n,5,18,\nc,10.005,5,c\n"),
            ("no-marker", "S", "B", "Title,,,\na-1,118.00,18%,\n"),
            ("words", "S", "B", "Code,Price,Tax,Next\na,1,18 percent,\nb,2,18,\n"),
            ("no-rate", "S", "B", "Code,Price,Tax,Next\na,0,,\nb,2,,\n"),
            ("unknown", "S", "C", "Code,Price\na,1\n"),
            ("empty", "S", "B", ""),
        ],
        "file_id string, supplier string, brand string, content string",
    )
    columns = "ord int, supplier string, brand string, marker string, part_col int, description_col int, former_col int, supersession_col int, price_col int, tax_col int, decimal_format string, splice int, discount_percent decimal(7,4), location string, currency string"
    layouts = spark.createDataFrame(
        [(2, "S", "B", None, 2, None, None, None, 1, None, "dot", None, None, "X", "EUR"), (1, "S", "B", "Code", 1, None, None, 4, 2, 3, "dot", None, Decimal(10), "X", "EUR")], columns
    )
    rows = read_csv_records(files.selectExpr("file_id", "cast(content as binary) content"))
    placed = G.fixed_layouts(files, rows, layouts)
    assert {r.file_id: (r.layout_ord, r.header_row, r.reason) for r in placed.collect()} == {
        "pages": (1, 1, None), "no-marker": (1, None, "header not found"), "words": (1, 0, None), "no-rate": (1, 0, None),
        "unknown": (None, None, "no layout"), "empty": (1, None, "header not found"),
    }
    brands = spark.createDataFrame([("B", 3, 1)], "brand string, min_part_length int, ord int")
    currencies = spark.createDataFrame([(["Rs.", "Rs"],)], "price_prefixes array<string>")
    converted, rejected = G.convert_rows(G.data_rows(rows, placed), brands, currencies)
    # 118 less 18% tax is 100, less 10% discount 90; 10.01 less 5% tax is 9.53, less 10% 8.58.
    assert {(r.file_id, r.part_number, r.supersession, r.price) for r in converted.collect()} == {
        ("pages", "0A1", None, Decimal("90")), ("pages", "0B2", "0A1", Decimal("0")), ("pages", "00C", None, Decimal("8.58")),
    }
    assert {(r.file_id, r.reason) for r in rejected.collect()} == {("words", "bad tax rate"), ("no-rate", "bad tax rate")}
