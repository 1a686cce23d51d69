"""Readers for the warehouse tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "supplier_rules",
    "brand_rules",
    "currency_rules",
    "header_variants",
    "mail_messages",
    "landed_files",
    "web_listings",
    "seen_files",
    "price_lists",
    "price_lines",
    "run_logs",
    "quote_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
