"""Which web files are read, and what the ingest jobs write."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from partsledger.operators import catalog as C
from partsledger.plans import ingest
from partsledger.sources.web import catalog_from_html


SUPPLIERS = "ord int, supplier string, web_code string, default_brand string, brand_terms array<struct<brand:string,enabled:boolean,location:string,currency:string,decimal_format:string,splice:int,discount_percent:decimal(7,4)>>, location string, currency string, decimal_format string, discount_percent decimal(7,4)"


def test_reasons_to_leave_out_web_files(spark):
    day = [dt.datetime(2025, 1, i + 1) for i in range(9)]
    names = ["unlisted", "new", "same", "undated", "later", "off", "poor", "other", "default"]
    landed = spark.createDataFrame([(n, "P" if n != "other" else "Q", f"{n}.csv", day[5]) for n in names], "file_id string, supplier_code string, filename string, landed_at timestamp")
    entries = [("L1", "P", f"{n}.csv", day[2]) for n in names[1:] if n != "other"] + [("L2", "P", "new.csv", day[3]), ("L2", "Q", "other.csv", day[2])]
    dated = spark.createDataFrame(entries, "listing_id string, supplier_code string, supplier_filename string, version timestamp")
    brand = {"off": "OFF", "poor": "POOR", "default": None}
    families = spark.createDataFrame([(e[0], e[2], brand.get(e[2][:-4], "A")) for e in entries], "listing_id string, supplier_filename string, brand string")
    seen = spark.createDataFrame(
        [("P", "new.csv", "2025-01-03", day[4]), ("P", "same.csv", "2025-01-03", day[4]), ("P", "undated.csv", None, day[4]), ("P", "later.csv", None, day[6]), ("P", "later.csv", None, None)],
        "supplier_code string, supplier_filename string, valid_from_text string, recorded_at timestamp",
    )
    terms = [("a", None, "HERE", "USD", None, 2, None), ("A", False, None, None, None, None, None), ("OFF", False, None, "EUR", None, None, None), ("POOR", True, None, None, None, None, None), ("D", True, None, "EUR", None, None, None)]
    suppliers = spark.createDataFrame([(2, "second", "P", None, [], "X", "EUR", "dot", None), (1, "first", "P", "D", terms, "X", None, "comma", None)], SUPPLIERS)
    got = {r.file_id: r for r in C.judge_web_files(landed, dated, families, seen, suppliers).collect()}
    assert {k: r.reason for k, r in got.items()} == {
        "unlisted": "not in any listing", "new": None, "same": "version seen before", "undated": "version seen before", "later": None,
        "off": "brand disabled", "poor": "missing currency", "other": "unknown supplier", "default": None,
    }
    new = got["new"]
    assert (new.supplier_name, new.brand, new.location, new.currency, new.decimal_format, new.splice, new.version) == ("first", "A", "HERE", "USD", "comma", 2, day[3])
    assert got["default"].brand == "D"


def test_links_of_one_row_share_its_time(spark):
    body = "<table><tr><td><a href='a.csv'>a</a> <a href='b.csv'>b</a></td><td>01/02/2025 10:00</td></tr></table>"
    pages = spark.createDataFrame([("L", "P", "html", "http://p.example/x/", body)], "listing_id string, supplier_code string, kind string, url string, body string")
    assert {(r.supplier_filename, r.modified_text) for r in catalog_from_html(pages).collect()} == {("a.csv", "01/02/2025 10:00"), ("b.csv", "01/02/2025 10:00")}


@pytest.mark.parametrize("job,channel", [(ingest.ingest_mail_price_lists, "mail"), (ingest.load_price_archive, "archive")])
def test_jobs_store_their_files(spark, sf_mid, tmp_path, job, channel):
    rows = job(spark, sf_mid, f"{tmp_path}/out")
    lists = spark.read.parquet(f"{tmp_path}/out/price_lists").collect()
    refused = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    landed = spark.read.parquet(f"{sf_mid}/landed_files.parquet").where(F.col("channel") == channel).select("file_id").collect()
    assert sorted(r.file_id for r in lists + refused) == sorted(r.file_id for r in landed) and all(r.reason for r in refused)
    highest = spark.read.parquet(f"{sf_mid}/price_lists.parquet").agg(F.max("price_list_seq")).first()[0]
    assert sorted(r.price_list_seq for r in lists) == list(range(highest + 1, highest + 1 + len(lists))) and {r.status for r in lists} <= {"PENDING"}
    new = rows.where(F.col("file_id").isin([r.file_id for r in lists])).where("part_number IS NOT NULL")
    if lists:
        exported = spark.read.option("header", True).csv(f"{tmp_path}/out/exports")
        assert exported.count() == new.count() > 0 and exported.select("price_list_id").distinct().count() == len(lists)
    if channel == "mail":
        assert spark.read.json(f"{tmp_path}/out/items").count() == rows.count()
        assert spark.read.parquet(f"{tmp_path}/out/price_errors").where("error IS NULL").count() == 0


def test_snapshots_hold_every_item(spark, sf_mid, tmp_path):
    summaries = ingest.write_item_snapshots(spark, sf_mid, f"{tmp_path}/out")
    items = spark.read.json(f"{tmp_path}/out/items")
    want = ingest.ingest_mail_price_lists(spark, sf_mid)
    columns = ["file_id", "part_number", F.col("price").cast("decimal(15,4)")]
    assert sorted(map(tuple, items.select(*columns).collect())) == sorted(map(tuple, want.select(*columns).collect()))
    assert {"supplier", "brand", "date"} <= set(items.columns)
    written = spark.read.json(f"{tmp_path}/out/summaries")
    assert written.count() == summaries.count() and written.agg(F.sum("items")).first()[0] == items.count() > 0
