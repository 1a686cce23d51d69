"""Comparisons across price lists on small tables made up for the tests."""

from __future__ import annotations

from datetime import date

from partsledger.operators import compare
from partsledger.plans import reconciliation as recon

LISTS = "price_list_id string, price_list_seq long, supplier string, brand string, currency string, valid_from_date date"


def lists(spark, *days):
    return spark.createDataFrame([(f"l{i}", i, "s", "b", "EUR", date(2025, 1, day)) for i, day in enumerate(days)], LISTS)


def test_changes_between_lists(spark):
    prices = {"l0": {"up": 1, "down": 4, "same": 2, "gone": 3, "lost": 5, "found": 0, "none": None},
              "l1": {"up": 2, "down": 3, "same": 2, "lost": None, "found": 7, "none": 0, "new": None}, "l2": {"up": 1}}
    rows = [(i, part, price, False) for i, own in prices.items() for part, price in own.items()] + [("l1", "made", 9, True)]
    items = spark.createDataFrame(rows, "price_list_id string, part_number string, effective_price int, is_synthetic boolean")
    items = items.withColumn("effective_price", items.effective_price.cast("decimal(15,4)"))
    got = compare.list_changes(items, lists(spark, 1, 2, 2)).collect()
    assert {r.previous_price_list_id for r in got} == {"l0"}
    assert {r.part_number: (r.change, r.change_percent) for r in got if r.price_list_id == "l1"} == {
        "up": ("DEARER", 100.0), "down": ("CHEAPER", -25.0), "gone": ("DROPPED", None), "lost": ("UNPRICED", None), "found": ("PRICED", None), "new": ("NEW", None)}
    assert {r.change for r in got if r.price_list_id == "l2"} == {"DROPPED"}


def test_items_are_read_once_for_both_sides(spark):
    items = spark.range(3).selectExpr("'l0' AS price_list_id", "string(id) AS part_number", "CAST(id AS decimal(15,4)) AS effective_price", "false AS is_synthetic")
    plan = compare.list_changes(items, lists(spark, 1, 2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 3") == 1


def test_replacements_followed_to_the_end(spark):
    chain = [("l0", f"p{i}", f"p{i + 1}") for i in range(37)]
    rows = [*chain, ("l0", "a", "b"), ("l1", "b", "a"), ("l1", "into", "a"), ("l0", "x", "old"), ("l1", "x", "p30"), ("l2", "x", None), ("l0", "self", "self"), ("none", "q", "r")]
    got = compare.master_supersessions(spark.createDataFrame(rows, "price_list_id string, part_number string, supersession string"), lists(spark, 1, 2, 3))
    found = {r.part_number: (r.successor, r.alternatives, r.terminal_part, r.steps, r.is_circular) for r in got.collect()}
    assert found.keys() == {f"p{i}" for i in range(37)} | {"a", "b", "into", "x"}
    assert all(found[f"p{i}"] == (f"p{i + 1}", 1, "p37", 37 - i, False) for i in range(37))
    assert found["x"] == ("p30", 2, "p37", 8, False)
    assert [found[p][2:] for p in ("a", "b", "into")] == [(None, None, True)] * 3


def test_failed_lists_are_removed_with_their_rows(spark, sf_small, tmp_path):
    failed = recon.retract_failed_lists(spark, sf_small, purge=True, out=str(tmp_path / "left")).collect()
    attempts = {}
    for r in sorted(spark.read.parquet(f"{sf_small}/list_attempts.parquet").collect(), key=lambda r: (r.started_at, r.attempt_seq)):
        attempts[r.price_list_id] = r.status
    ledger = {r.price_list_id for r in spark.read.parquet(f"{sf_small}/price_lists.parquet").collect()}
    gone = {i for i, status in attempts.items() if status == "FAILED"} & ledger
    assert gone and {r.price_list_id for r in failed} == gone
    assert {r.price_list_id for r in spark.read.parquet(str(tmp_path / "left/price_lists.parquet")).collect()} == ledger - gone
    before, after = (spark.read.parquet(f"{at}/price_lines.parquet").count() for at in (sf_small, tmp_path / "left"))
    assert before - after == sum(r.staged_rows for r in failed)
