"""Reconciliation queries against their plain-SQL statements at sf0.01."""

from __future__ import annotations

import pytest

from partsledger.operators import reconcile
from partsledger.plans import reconciliation as recon
from partsledger.plans import reconciliation_sql as sql
from partsledger.sources.tables import read_table
from tests.conftest import assert_same_rows

CASES = [
    (recon.stage_price_lines, sql.STAGED_PRICE_LINES, False),
    (recon.deduplicate_parts, sql.DEDUPLICATED_PARTS, False),
    (recon.duplicate_conflicts, sql.DUPLICATE_PART_ERRORS, False),
    (recon.resolve_chains, sql.REPLACEMENT_WALKS, False),
    (recon.cycle_errors, sql.CIRCULAR_WALK_ERRORS, False),
    (recon.synthetic_conflicts, sql.AMBIGUOUS_SYNTHETIC_PRICES, False),
    (recon.reconcile_price_lists, sql.RECONCILED_PRICE_LISTS, False),
    (recon.list_statistics, sql.LIST_COUNTERS, False),
    (recon.inheritance_audit, sql.INHERITED_PRICE_AUDIT, False),
    (recon.circular_parts, sql.CIRCULAR_PARTS_BY_UPLOAD, True),
    (recon.list_items, sql.LIST_ITEMS_IN_EXPORT_ORDER, True),
    (recon.unreconciled_items, sql.UNRECONCILED_ITEMS, False),
    (recon.processing_errors_summary, sql.ERRORS_WITH_LIST_CONTEXT, True),
    (recon.error_digest, sql.RECENT_ERROR_DIGEST, False),
    (recon.part_price_history, sql.MOST_QUOTED_PART_HISTORY, True),
    (recon.publish_price_exports, sql.EXPORT_MANIFEST, False),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
@pytest.mark.parametrize("query,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, statement, ordered):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, statement, ordered=ordered)


def test_exports_round_trip(spark, sf_small):
    import os
    import tempfile
    import urllib.parse

    out = os.path.join(tempfile.mkdtemp(prefix="exports-test-"), "run")
    manifest = recon.publish_price_exports(spark, sf_small, out)
    back = spark.read.option("header", True).csv(f"{out}/exports")
    assert back.columns[:9] == ["Brand", "Supplier Name", "Location", "Currency", "Part Number", "Description",
                                "FORMER PN", "SUPERSESSION", "Price"]
    per_list = {str(r.price_list_id): r["count"] for r in back.groupBy("price_list_id").count().collect()}
    assert per_list == {r.price_list_id: r.rows for r in manifest.collect()}
    located = {r.price_list_id: r.export_location for r in spark.read.parquet(f"{out}/ledger").where("export_location IS NOT NULL").collect()}
    assert located.keys() == per_list.keys() and len(set(located.values())) == len(located)
    for name in located.values():
        path = urllib.parse.unquote(urllib.parse.urlparse(name).path)
        assert len([f for f in os.listdir(os.path.dirname(path)) if f.endswith(".csv")]) == 1
    rows = recon.reconcile_price_lists(spark, sf_small)
    want = sorted(
        ((r.part_number, str(r.effective_price) if r.effective_price is not None else None)
         for r in rows.select("part_number", "effective_price").collect()),
        key=repr,
    )
    got = sorted(((r["Part Number"], r["Price"]) for r in back.select("Part Number", "Price").collect()), key=repr)
    assert got == want


def test_reconciliation_stores_errors_and_completes_lists(spark, sf_small, tmp_path):
    rows = recon.reconcile_price_lists(spark, sf_small, f"{tmp_path}/out")
    columns = ["price_list_id", "error_type", "part_number"]
    errors = spark.read.parquet(f"{tmp_path}/out/errors").select(*columns).collect()
    assert sorted(errors) == sorted(recon.processing_errors_summary(spark, sf_small).select(*columns).collect())
    ledger = {r.price_list_id: r for r in spark.read.parquet(f"{tmp_path}/out/price_lists").collect()}
    counted = {r.price_list_id: r["count"] for r in rows.groupBy("price_list_id").count().collect()}
    assert {k: r.total_items for k, r in ledger.items() if r.status == "COMPLETED"} == {k: n for k, n in counted.items() if k in ledger}


def test_lines_are_dealt_by_part_before_they_are_sorted(spark, sf_small):
    for query in (reconcile.deduplicate_parts, reconcile.duplicate_conflicts):
        plan = query(read_table(spark, sf_small, "price_lines"))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" in plan
        assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_chain_steps_look_only_among_named_replacements(spark, monkeypatch):
    rows = [("l", f"p{i}", f"p{i + 1}" if i < 3 else None, 1) for i in range(50)]
    parts = spark.createDataFrame(rows, "price_list_id string, part_number string, supersession string, original_price int")
    looked_up, checkpoint = [], type(parts).checkpoint

    def recorded(df, eager=True):
        if "_p" in df.columns:
            looked_up.extend(r._p for r in df.collect())
        return checkpoint(df, eager)

    monkeypatch.setattr(type(parts), "checkpoint", recorded)
    walks = {r.origin_part: (r.terminal_part, r.chain_length) for r in reconcile.resolve_chains(parts).collect()}
    assert walks == {"p0": ("p3", 4), "p1": ("p3", 3), "p2": ("p3", 2)}
    assert sorted(looked_up) == ["p1", "p2", "p3"]


def test_error_digest_reconciles_recent_lists_only(spark, sf_mid, monkeypatch):
    seen, deduplicate = [], reconcile.deduplicate_parts
    monkeypatch.setattr(recon.R, "deduplicate_parts", lambda lines: seen.append(lines) or deduplicate(lines))
    recon.error_digest(spark, sf_mid)
    (lines,) = seen
    assert 0 < lines.select("price_list_id").distinct().count() < read_table(spark, sf_mid, "price_lines").select("price_list_id").distinct().count()


def test_parts_stay_where_later_joins_need_them(spark, sf_small):
    parts = reconcile.materialize_parts(reconcile.deduplicate_parts(read_table(spark, sf_small, "price_lines")))
    grouped = parts.groupBy("price_list_id", "part_number").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_exported_rows_meet_their_manifest_without_a_shuffle(spark, sf_small, tmp_path, monkeypatch):
    exported, write = [], recon.X.write_exports
    monkeypatch.setattr(recon.X, "write_exports", lambda rows, path: exported.append(rows) or write(rows, path))
    manifest = recon.publish_price_exports(spark, sf_small, f"{tmp_path}/out")
    assert "Exchange hashpartitioning" not in exported[0]._jdf.queryExecution().executedPlan().toString()
    assert sorted(spark.read.parquet(f"{tmp_path}/out/manifest").collect()) == sorted(manifest.collect())
