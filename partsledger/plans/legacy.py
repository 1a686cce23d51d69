"""The conversion of legacy price files over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.operators import exports as X
from partsledger.operators import legacy as G
from partsledger.session import checkpoint_dir, materialize
from partsledger.sources.files import read_csv_records
from partsledger.sources.tables import read_table


def _read(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The files, their records and their layouts."""
    files = read_table(spark, root, "legacy_files")
    rows = materialize(read_csv_records(files.select("file_id", F.col("content").cast("binary").alias("content"))).drop("delimiter"))
    return files, rows, materialize(G.fixed_layouts(files, rows, read_table(spark, root, "legacy_layouts")))


def fixed_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Every legacy file with the column positions and heading row it is read by, or the reason it is not."""
    return _read(spark, root)[2]


def convert_legacy_price_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Standard rows of all legacy files, without tax and discount.

    Writes to ``out`` (by default a new folder beside the session's
    checkpoints): ``exports``, one standard CSV per file; ``rejected``, the
    files left out with the reason; ``doubtful_rows``, rows to look at.
    """
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/legacy-{uuid.uuid4().hex}"
    files, rows, placed = _read(spark, root)
    data = materialize(G.data_rows(rows, placed))
    converted, bad_tax = G.convert_rows(data, read_table(spark, root, "brand_rules"), read_table(spark, root, "currency_rules"))
    converted = materialize(converted)
    placed.where("reason IS NOT NULL").select("file_id", "reason").unionByName(bad_tax).join(
        files.select("file_id", "supplier", "brand", "filename"), "file_id"
    ).write.parquet(f"{out}/rejected")
    G.doubtful_rows(data).write.parquet(f"{out}/doubtful_rows")

    # Each file is exported as a list of its own, valid from the day it came.
    lists = placed.select("file_id", "location", "currency").join(files, "file_id").select(
        F.col("file_id").alias("price_list_id"), F.struct("received_at", "file_id").alias("price_list_seq"), "supplier", "brand", "location",
        "currency", F.to_date("received_at").alias("valid_from_date"),
    )
    rows = converted.withColumnsRenamed({"file_id": "price_list_id", "row_idx": "source_row_number"})
    X.write_price_files(rows, lists, read_table(spark, root, "brand_rules"), f"{out}/exports")
    return converted
