"""Web catalog decisions on entries built in the test, plus smoke runs on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from partsledger.operators import catalog as C


@pytest.fixture()
def brands(spark):
    return spark.createDataFrame(
        [(1, "VELTA", ["VLT"], 10, None), (2, "VELTA_OIL", ["VELTA-OIL"], 10, None), (3, "BORGATE", [], 10, None)],
        "ord int, brand string, aliases array<string>, min_part_length int, destination string",
    )


def _entries(spark, rows):
    return spark.createDataFrame(
        rows,
        "listing_id string, supplier_code string, supplier_filename string, raw_brand string, "
        "modified_text string, modified_at timestamp, updated_at timestamp, description string, "
        "enabled_brands array<string>, kind string",
    )


def test_brand_family_longest_prefix(spark, brands):
    entries = _entries(spark, [
        ("l1", "s", "x.xlsx", "VELTA-OIL_20240620", None, None, None, None, None, "api"),
        ("l1", "s", "BORGATE_PART2.xlsx", None, None, None, None, None, None, "html"),
        ("l1", "s", "UNKNOWN_1.xlsx", None, None, None, None, None, None, "html"),
    ])
    got = {r.supplier_filename: (r.brand, r.matched_prefix) for r in C.resolve_brand_families(entries, brands).collect()}
    assert got["x.xlsx"] == ("VELTA_OIL", "VELTA-OIL")
    assert got["BORGATE_PART2.xlsx"] == ("BORGATE", "BORGATE")
    assert got["UNKNOWN_1.xlsx"] == (None, None)


def test_version_sources_in_order(spark):
    ts = dt.datetime(2024, 3, 5, 10, 0)
    entries = _entries(spark, [
        ("l", "s", "A_20240230_20240105.xlsx", None, None, None, None, None, None, "html"),
        ("l", "s", "B.xlsx", None, None, ts, None, None, None, "webdav"),
        ("l", "s", "C.xlsx", None, "05/28/2026 12:00 AM", None, None, None, None, "html"),
        ("l", "s", "D.xlsx", None, None, None, None, "Prices October 2024", None, "api"),
        ("l", "s", "E.xlsx", None, None, None, None, "nothing", None, "api"),
    ])
    got = {r.supplier_filename: (r.version, r.source) for r in C.date_catalog(entries).collect()}
    # 20240230 is not a real date, so the next eight-digit run is used.
    assert got["A_20240230_20240105.xlsx"] == (dt.datetime(2024, 1, 5), "name")
    assert got["B.xlsx"] == (ts, "metadata")
    assert got["C.xlsx"] == (dt.datetime(2026, 5, 28), "metadata")
    assert got["D.xlsx"] == (dt.datetime(2024, 10, 1), "description")
    assert got["E.xlsx"] == (None, None)


def test_unseen_files_date_rules(spark):
    d = dt.datetime(2024, 1, 10)
    dated = spark.createDataFrame(
        [("l", "s", "same", d), ("l", "s", "stored_null", d), ("l", "s", "both_null", None),
         ("l", "s", "incoming_null", None), ("l", "s", "differs", d), ("l", "s", "never", d)],
        "listing_id string, supplier_code string, supplier_filename string, version timestamp",
    )
    seen = spark.createDataFrame(
        [("s", "same", "2024-01-10", None, None), ("s", "stored_null", None, None, None),
         ("s", "both_null", "not a date", None, None), ("s", "incoming_null", "10/01/2024 00:00", None, None),
         ("s", "differs", "2024-01-11", None, None)],
        "supplier_code string, supplier_filename string, valid_from_text string, output_id string, "
        "recorded_at timestamp",
    )
    new = {r.supplier_filename for r in C.unseen_files(dated, seen).collect()}
    assert new == {"incoming_null", "differs", "never"}
