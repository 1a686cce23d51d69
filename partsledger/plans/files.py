"""File reading and layout queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.operators import layout as L
from partsledger.session import materialize
from partsledger.sources import files as S
from partsledger.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def route_files(spark: SparkSession, root: str) -> DataFrame:
    return S.route_files(_files(spark, root))


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_delimited(_files(spark, root))


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_workbooks(_files(spark, root))


def scan_json_records(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_json_records(_files(spark, root))


def scan_json_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_json_grid(_files(spark, root))


def _rules(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "header_variants"),
        read_table(spark, root, "brand_rules"),
        read_table(spark, root, "currency_rules"),
    )


def raw_rows(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    """Raw rows of every readable file of ``landed`` (by default all), materialized once for the layout steps."""
    return materialize(S.raw_rows(_files(spark, root) if landed is None else landed))


def raw_cells(spark: SparkSession, root: str) -> DataFrame:
    return raw_rows(spark, root).select("file_id", "row_idx", "cells")


def _layout(spark: SparkSession, root: str, landed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Raw rows, header matches, header rows and price columns of every file of ``landed`` (by default all)."""
    raw = raw_rows(spark, root, landed)
    variants, brands, currencies = _rules(spark, root)
    matches = materialize(L.match_headers(raw, variants, brands, currencies))
    headers = materialize(L.choose_header_row(raw, matches, variants))
    prices = materialize(L.choose_price_column(raw, matches, headers))
    return {"raw": raw, "matches": matches, "headers": headers, "prices": prices, "variants": variants,
            "currencies": currencies, "brands": brands}


def match_headers(spark: SparkSession, root: str) -> DataFrame:
    return _layout(spark, root)["matches"]


def choose_header_row(spark: SparkSession, root: str) -> DataFrame:
    return _layout(spark, root)["headers"]


def choose_price_column(spark: SparkSession, root: str) -> DataFrame:
    return _layout(spark, root)["prices"]


def match_json_fields(spark: SparkSession, root: str) -> DataFrame:
    variants, brands, currencies = _rules(spark, root)
    return L.match_json_fields(scan_json_records(spark, root), variants, brands, currencies)


def trim_blank_tail(spark: SparkSession, root: str) -> DataFrame:
    lay = _layout(spark, root)
    return L.trim_blank_tail(lay["raw"], lay["headers"])


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    lay = _layout(spark, root)
    return L.clean_prices(L.trim_blank_tail(lay["raw"], lay["headers"]), lay["prices"], lay["currencies"])


def parse_quality(spark: SparkSession, root: str) -> DataFrame:
    lay = _layout(spark, root)
    return L.parse_quality(lay["raw"], lay["headers"], lay["matches"])


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    lay = _layout(spark, root)
    kept = L.trim_blank_tail(lay["raw"], lay["headers"])
    return L.reject_report(kept, lay["matches"], lay["headers"], lay["prices"])


def currency_evidence_of(spark: SparkSession, root: str, lay: dict[str, DataFrame]) -> DataFrame:
    """Currency evidence of every laid-out file, reusing an already computed layout."""
    formats = lay["raw"].where(F.col("number_formats").isNotNull()).select("file_id", "row_idx", "number_formats")
    return L.currency_evidence(lay["raw"], formats, lay["matches"], lay["headers"], lay["prices"], lay["currencies"])


def currency_evidence(spark: SparkSession, root: str) -> DataFrame:
    return currency_evidence_of(spark, root, _layout(spark, root))


def layout_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    lay = _layout(spark, root)
    return L.layout_diagnostics(lay["raw"], lay["matches"], lay["headers"], lay["prices"], lay["variants"])


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per file and reason."""
    return L.reject_counts(reject_report(spark, root))
