"""Price files without usable headings, read by configured column positions.

A layout gives the positions of a supplier's brand and, where title rows come
first, the text that starts the heading row. Headings repeated further down, on
each printed page, are no data. Prices may include tax, which comes off before
the discount; one unusable rate makes all prices of its file doubtful, so the
whole file is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.operators import layout as L
from partsledger.operators.standardize import MONEY, clean_part

POSITIONS = ("part_col", "description_col", "former_col", "supersession_col", "price_col", "tax_col")
TERMS = ("decimal_format", "splice", "discount_percent", "location", "currency")


def _first_cell() -> Column:
    return L._trim(F.get("cells", F.lit(0)))


def fixed_layouts(files: DataFrame, rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per file, its configured positions and terms, its heading row, and the reason if it cannot be read."""
    configured = layouts.groupBy("supplier", "brand").agg(F.min_by(F.struct("ord", "marker", *POSITIONS, *TERMS), "ord").alias("l"))
    chosen = files.select("file_id", "supplier", "brand").join(configured, ["supplier", "brand"], "left")
    starts = rows.join(chosen.where("l IS NOT NULL").select("file_id", "l.marker"), "file_id").where(
        F.when(F.col("marker").isNull(), F.col("row_idx") == 0).otherwise(_first_cell() == L._trim("marker"))
    )
    headings = starts.groupBy("file_id").agg(F.min("row_idx").alias("header_row"), F.min_by("cells", "row_idx").alias("heading"))
    reason = F.when(F.col("l").isNull(), "no layout").when(F.col("header_row").isNull(), "header not found")
    return chosen.join(headings, "file_id", "left").select(
        "file_id", "supplier", "brand", F.col("l.ord").alias("layout_ord"), "header_row", "heading", "l.marker",
        *[f"l.{c}" for c in (*POSITIONS, *TERMS)], reason.alias("reason"),
    )


def data_rows(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows below each readable file's heading, other than repeated headings, with a trimmed cell per field."""
    below = rows.join(placed.where("reason IS NULL").drop("reason"), "file_id").where("row_idx > header_row")
    repeated = F.when(F.col("marker").isNull(), F.col("cells") == F.col("heading")).otherwise(_first_cell() == L._trim("marker"))
    cells = [F.coalesce(L._trim(F.get("cells", F.col(c) - 1)), F.lit("")).alias(c.replace("_col", "_cell")) for c in POSITIONS]
    return below.where(~F.coalesce(repeated, F.lit(False))).select(
        "file_id", "row_idx", "supplier", "brand", F.col("tax_col").isNotNull().alias("taxed"), *TERMS, *cells
    )


def _cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("decimal(18,2)")


def remove_tax(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``items`` with ``price`` before tax, without the files that have a priced row of no usable tax rate; and those files."""
    number = F.regexp_replace("tax_cell", "[^0-9.]", "")
    rate = F.when(~F.col("tax_cell").rlike(r"\p{L}") & number.rlike(r"^(\d+\.?\d*|\.\d+)$"), number.try_cast("decimal(12,6)"))
    rated = items.withColumn("rate", rate)
    bad = rated.where("taxed AND price != 0 AND rate IS NULL").select("file_id").distinct()
    before_tax = F.when(F.col("taxed") & (F.col("price") != 0), _cents(F.col("price") * 100 / (100 + F.col("rate")))).otherwise(F.col("price"))
    return rated.join(bad, "file_id", "left_anti").withColumn("price", before_tax).drop("rate"), bad.withColumn("reason", F.lit("bad tax rate"))


def convert_rows(data: DataFrame, brands: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standard rows of the files without a bad tax rate, and the files with one."""
    bare = L.strip_price_prefix(data.withColumn("_text", L.unwrap_cell(F.col("price_cell"))), currencies)
    priced = bare.withColumn("price", _cents(L.parse_price(F.col("_text"), F.col("decimal_format"))["price"]))
    untaxed, rejected = remove_tax(priced)
    discount = F.col("discount_percent")
    price = F.when(discount > 0, _cents(F.col("price") * (100 - discount) / 100)).otherwise(F.col("price"))
    lengths = brands.groupBy("brand").agg(F.min_by("min_part_length", "ord").alias("least"))

    def part(cell: str) -> Column:
        return clean_part(F.col(cell), F.col("splice"), F.col("least"))

    same = F.upper("supersession_cell") == F.upper("part_cell")
    return untaxed.where("part_cell != ''").join(lengths, "brand", "left").select(
        "file_id", "row_idx", "brand", F.col("supplier").alias("supplier_name"), "location", "currency", part("part_cell").alias("part_number"),
        F.col("description_cell").alias("description"), F.nullif(part("former_cell"), F.lit("")).alias("former_part_number"),
        F.when(~same, F.nullif(part("supersession_cell"), F.lit(""))).alias("supersession"), price.cast(MONEY).alias("price"),
    ), rejected


def doubtful_rows(data: DataFrame) -> DataFrame:
    """Rows with an empty part number, an empty price or letters in the price, once for each fault."""
    faults = F.array_compact(
        F.array(
            F.when(F.col("part_cell") == "", "EMPTY_PART"), F.when(F.col("price_cell") == "", "EMPTY_PRICE"),
            F.when(F.col("price_cell").rlike(r"\p{L}"), "ALPHA_PRICE"),
        )
    )
    return data.select("file_id", "row_idx", F.explode(faults).alias("fault"), "part_cell", "price_cell")
