"""Reconciliation queries over a folder of warehouse tables.

Each function takes a session and the folder holding the tables, and returns a
DataFrame. Steps that later ones read several times run when it is called.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.functions.grouping import collect_top_k
from partsledger.operators import compare as C
from partsledger.operators import exports as X
from partsledger.operators import reconcile as R
from partsledger.session import checkpoint_dir, materialize, run_together
from partsledger.sources.tables import read_table, table_path


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lines")


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lists")


def _parts(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated parts, materialized once for the chain walk and the joins after it."""
    return R.materialize_parts(R.deduplicate_parts(_lines(spark, root)))


def reconciled_items(spark: SparkSession, root: str) -> DataFrame:
    """Wide reconciled rows (with chain paths) for the downstream views."""
    parts = _parts(spark, root)
    return R.reconcile_items(parts, R.resolve_chains(parts))


def stage_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.stage_price_lines(_lines(spark, root))


def deduplicate_parts(spark: SparkSession, root: str) -> DataFrame:
    return R.deduplicate_parts(_lines(spark, root))


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_conflicts(_lines(spark, root))


def resolve_chains(spark: SparkSession, root: str) -> DataFrame:
    return R.resolve_chains(_parts(spark, root)).drop("terminal_in_list")


def cycle_errors(spark: SparkSession, root: str) -> DataFrame:
    return R.cycle_errors(R.resolve_chains(_parts(spark, root)))


def synthetic_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return R.synthetic_conflicts(R.resolve_chains(_parts(spark, root)))


def store_reconciled(lines: DataFrame, lists: DataFrame, write: Callable[[str, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Reconcile ``lines`` and store ``items`` and ``errors``; return the items as stored and the counters of each list.

    ``write`` takes a table's name and rows, and returns them read back.
    """
    parts = R.materialize_parts(R.deduplicate_parts(lines))
    walks = R.resolve_chains(parts)
    columns = ["price_list_id", "error_type", "part_number"]
    errors = [e.select(*columns) for e in (R.duplicate_conflicts(lines), R.cycle_errors(walks), R.synthetic_conflicts(walks))]
    stored = {}
    run_together(
        lambda: stored.update(items=write("items", R.reconcile_items(parts, walks))),
        lambda: write("errors", reduce(DataFrame.unionByName, errors)),
    )
    items = stored["items"]
    return items, R.list_statistics(items, parts, lists).drop("supplier", "brand")


def reconcile_price_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconciled rows of every list.

    Writes to ``out`` (by default a new folder beside the session's
    checkpoints): ``items``, ``errors``, and ``price_lists``, the ledger with
    each list's counters and its status COMPLETED.
    """
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/reconciled-{uuid.uuid4().hex}"

    def write(table: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{table}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{table}")

    lists = _lists(spark, root)
    items, counters = store_reconciled(_lines(spark, root), lists, write)
    write("price_lists", lists.join(counters, "price_list_id", "left").withColumnRenamed("reconciliation_status", "status"))
    return R.reconciled_rows(items)


def list_statistics(spark: SparkSession, root: str) -> DataFrame:
    parts = _parts(spark, root)
    items = R.reconcile_items(parts, R.resolve_chains(parts))
    return R.list_statistics(items, parts, _lists(spark, root))


def inheritance_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.inheritance_audit(reconciled_items(spark, root))


def circular_parts(spark: SparkSession, root: str) -> DataFrame:
    items = reconciled_items(spark, root).where(F.col("reconciliation_status") == "CIRCULAR_REF")
    ledger = _lists(spark, root).select("price_list_id", "supplier", "brand", "valid_from_date", "upload_timestamp")
    return items.join(ledger, "price_list_id").select(
        "price_list_id", "supplier", "brand", "valid_from_date", "upload_timestamp",
        "part_number", "supersession", "original_price", "supersession_chain_length",
    ).orderBy(F.col("upload_timestamp").desc(), "price_list_id", "part_number")


def list_items(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled rows in export order: synthetic rows first, then source order."""
    return reconciled_items(spark, root).select(
        "price_list_id", "source_row_number", "part_number", "original_price", "effective_price",
        "supersession", "reconciliation_status", "is_synthetic",
    ).orderBy("price_list_id", F.col("source_row_number").asc_nulls_first(), "part_number")


def unreconciled_items(spark: SparkSession, root: str) -> DataFrame:
    parts = _parts(spark, root)
    walks = R.resolve_chains(parts)
    items = R.reconcile_items(parts, walks).where(~F.col("reconciliation_status").isin("OK", "NO_SUPERSESSION"))
    errors = R.cycle_errors(walks).select("price_list_id", "part_number", "error_message")
    return items.join(errors, ["price_list_id", "part_number"], "left").select(
        "price_list_id", "part_number", "reconciliation_status", "supersession", "original_price", "error_message",
    )


def processing_errors(lines: DataFrame) -> DataFrame:
    """All reconciliation errors of the lists in ``lines``, one row per (list, type, part)."""
    walks = R.resolve_chains(R.materialize_parts(R.deduplicate_parts(lines)))
    cols = ["price_list_id", "error_type", "part_number"]
    return (
        R.duplicate_conflicts(lines).select(*cols)
        .unionByName(R.cycle_errors(walks).select(*cols))
        .unionByName(R.synthetic_conflicts(walks).select(*cols))
    )


def processing_errors_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = _lists(spark, root).select(
        "price_list_id", "price_list_seq", "supplier", "brand", "source_filename", "valid_from_date"
    )
    return processing_errors(_lines(spark, root)).join(ledger, "price_list_id").select(
        "price_list_id", "price_list_seq", "supplier", "brand", "source_filename", "valid_from_date",
        "error_type", "part_number", F.lit(False).alias("is_resolved"),
    ).orderBy("price_list_seq", "error_type", "part_number")


def error_digest(spark: SparkSession, root: str, examples: int = 10) -> DataFrame:
    """Errors of lists uploaded in the 24 hours up to the latest upload, by type.

    The latest upload time is a scalar subquery, not a value pulled to the
    driver. Errors arise inside one list, so only the recent lists are
    reconciled. Examples are a bounded top-k per type.
    """
    lists = _lists(spark, root)
    as_of = lists.agg(F.max("upload_timestamp")).scalar()
    recent = lists.where(
        (F.col("upload_timestamp") > as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("upload_timestamp") <= as_of)
    ).select("price_list_id")
    errors = processing_errors(_lines(spark, root).join(recent, "price_list_id", "left_semi"))
    counts = errors.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("errors"),
        F.countDistinct("price_list_id").alias("lists"),
    )
    samples = collect_top_k(
        errors.select("error_type", "part_number").distinct(),
        ["error_type"],
        [F.col("part_number")],
        examples,
        F.col("part_number"),
    )
    return counts.join(samples, "error_type").select(
        "error_type",
        F.col("errors").cast("bigint"),
        F.col("lists").cast("bigint"),
        F.col("top").alias("examples"),
    )


def part_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every quote of the most-quoted part number (ties to the smallest)."""
    lines = _lines(spark, root)
    top = (
        lines.groupBy("part_number").count()
        .agg(F.min_by("part_number", F.struct(-F.col("count"), F.col("part_number"))))
        .scalar()
    )
    quoted = lines.where(F.col("part_number") == top).select("part_number", "price_list_id", "source_row_number", "price")
    ledger = _lists(spark, root).select(
        "price_list_id", "price_list_seq", "supplier", "brand", "currency", "valid_from_date"
    )
    return quoted.join(ledger, "price_list_id").select(
        "part_number", "price_list_id", "source_row_number", "price_list_seq", "supplier", "brand",
        "currency", "valid_from_date", F.col("price").cast("decimal(15,4)").alias("price"),
    ).orderBy(F.col("valid_from_date").desc(), "price_list_seq", "source_row_number")


def publish_price_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every reconciled list as a standard CSV and return the manifest.

    ``out`` (by default a new folder beside the session's checkpoints) gets the
    manifest, the CSV files under ``exports`` and the list ledger with their locations under ``ledger``.
    """
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/price-exports-{uuid.uuid4().hex}"
    items = materialize(reconciled_items(spark, root))
    lists = _lists(spark, root)
    named = X.export_manifest(items, lists, read_table(spark, root, "brand_rules"))
    named.write.parquet(f"{out}/manifest")
    # Read back, its size is known: the rows need no shuffle to meet it while it is small.
    manifest = spark.read.schema(named.schema).parquet(f"{out}/manifest")
    X.write_exports(X.export_rows(items, lists, manifest), f"{out}/exports")
    lists.join(X.export_locations(spark, f"{out}/exports"), "price_list_id", "left").write.parquet(f"{out}/ledger")
    return manifest


def retract_failed_lists(spark: SparkSession, root: str, purge: bool = False, out: str | None = None) -> DataFrame:
    """Lists whose latest processing attempt failed, after marking them on a new copy of the ledger.

    Writes to ``out``, by default a fresh folder in the shared checkpoint
    folder: the ledger with each list's status, or with ``purge`` the ledger
    and the price lines without the failed lists. The tables in ``root`` stay.
    """
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/retracted-{uuid.uuid4().hex}"
    lists, lines = _lists(spark, root), _lines(spark, root)
    failed = materialize(C.failed_lists(read_table(spark, root, "list_attempts"), lists, lines))
    if purge:
        for name, table in (("price_lists", lists), ("price_lines", lines)):
            table.join(failed.select("price_list_id"), "price_list_id", "left_anti").select(table.columns).write.parquet(table_path(out, name))
    else:
        lists.join(failed.select("price_list_id", "status"), "price_list_id", "left").write.parquet(table_path(out, "price_lists"))
    return failed


def price_list_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each list changes against the supplier's previous one for the brand and currency."""
    staged = _lists(spark, root).join(_lines(spark, root).select("price_list_id").distinct(), "price_list_id", "left_semi")
    return C.list_changes(reconciled_items(spark, root), staged)


def master_supersessions(spark: SparkSession, root: str) -> DataFrame:
    """Every part known to be replaced, per brand, with its successor and the last part of its chain."""
    return C.master_supersessions(R.deduplicate_parts(_lines(spark, root)), _lists(spark, root))
