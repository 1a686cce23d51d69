"""Landed price files: route each file to a reader and read it into raw rows.

Every reader produces ``raw_rows(file_id, row_idx, cells)``: the sheet as
ordered rows of text cells, with no assumption yet about where the header
is. Layout inference (:mod:`partsledger.operators.layout`) works on that one
shape whatever the file type.

A file's bytes are one cell of the landed-files table, so each file is read
by one task and files spread over tasks. Two decoders need byte-level work
that has no column expression: splitting delimited text into records with
quote rules, and unzipping a workbook package. Both run as Arrow-batched
helpers over whole partitions; the workbook helper only unzips, and Spark
parses the sheet XML and joins shared strings and styles itself.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.session import materialize

# The decoders below run in Python workers; shipping this module by value lets
# them run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reader per lower-cased extension; workbooks holding JSON text go to the JSON reader.
DELIMITED_EXTENSIONS = ("csv", "txt")
WORKBOOK_EXTENSIONS = ("xlsx", "xls", "xlsb")

# Delimiters tried, in tie-break order, and how much of a file is sampled for the vote.
DELIMITERS = (",", ";", "\t", "|")
DELIMITER_SAMPLE_BYTES = 8192

# Rows, and characters of text, that a reader hands on at once. They bound a
# worker's memory, however many files a task reads and however long they are.
CHUNK_ROWS = 2_000
CHUNK_CHARACTERS = 4_000_000

# Cells of raw rows, with their position in the sheet.
RAW_ROW_SCHEMA = "file_id string, row_idx int, cells array<string>"
RAW_ROW_FIELDS = [("file_id", pa.string()), ("row_idx", pa.int32()), ("cells", pa.list_(pa.string()))]


def _extension(filename: Column) -> Column:
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1))).otherwise(F.lit(""))


def _reader() -> Column:
    ext = _extension(F.col("filename"))
    looks_json = F.col("content").cast("string").rlike(r"^\x{FEFF}?[ \t\r\n]*+[\[{]")
    return (
        F.when(ext.isin(*DELIMITED_EXTENSIONS), F.lit("delimited"))
        .when(ext == "json", F.lit("json"))
        .when(ext.isin(*WORKBOOK_EXTENSIONS) & looks_json, F.lit("json"))
        .when(ext == "xlsx", F.lit("workbook"))
        .otherwise(F.lit("rejected"))
    )


def route_files(files: DataFrame) -> DataFrame:
    """Reader per landed file by extension and leading bytes; unsupported types are rejected."""
    ext, reader = _extension(F.col("filename")), _reader()
    return files.select(
        "file_id",
        "filename",
        ext.alias("extension"),
        reader.alias("reader"),
        F.when(reader == "rejected", F.concat(F.lit("unsupported file type: "), ext)).alias("reason"),
    )


def _routed(files: DataFrame, reader: str) -> DataFrame:
    """Files of one reader, spread over tasks by file id.

    A Parquet row group of the landed-files table can hold many files, so
    the files are hash-partitioned by id with an explicit partition count
    (one per core): decoding then runs file-parallel instead of one task per
    row group, and the explicit count keeps adaptive execution from merging
    the partitions back because the table is small in rows.
    """
    parallelism = max(files.sparkSession.sparkContext.defaultParallelism, 1)
    return files.where(_reader() == reader).select("file_id", "content").repartition(parallelism, "file_id")


# ---------------------------------------------------------------------------
# Delimited text


def _decode_text(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


def _count_outside_quotes(line: str, delimiter: str) -> int:
    count, quoted = 0, False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == delimiter and not quoted:
            count += 1
    return count


def choose_delimiter(text: str, sample_bytes: int = DELIMITER_SAMPLE_BYTES) -> str:
    """The delimiter whose most common non-zero per-line count covers the most sample lines."""
    start = text[: sample_bytes + 1].encode("utf-8")
    lines = start[:sample_bytes].decode("utf-8", errors="ignore").splitlines()
    if len(start) > sample_bytes and lines:
        lines = lines[:-1]
    lines = [ln for ln in lines if ln.strip()]
    best, best_score = ",", 0
    for d in DELIMITERS:
        counts = Counter(c for c in (_count_outside_quotes(ln, d) for ln in lines) if c > 0)
        score = max(counts.values()) if counts else 0
        if score > best_score:
            best, best_score = d, score
    return best


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Id and bytes of one file after the other."""
    for batch in batches:
        for file_id, content in zip(batch.column("file_id"), batch.column("content")):
            yield file_id.as_py(), content.as_py() or b""


def _in_chunks(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches that end after CHUNK_ROWS rows or CHUNK_CHARACTERS characters."""

    def size(value: object) -> int:
        return sum(map(size, value)) if isinstance(value, list) else len(value) if isinstance(value, str) else 1

    chunk, characters = [], 0
    for row in rows:
        chunk.append(row)
        characters += sum(map(size, row))
        if len(chunk) >= CHUNK_ROWS or characters >= CHUNK_CHARACTERS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)
            chunk, characters = [], 0
    if chunk:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def _delimited_records(batches: Iterator[pa.RecordBatch], fixed: str | None = None) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)  # after a stray quote, one field may hold the rest of a large file

    def records() -> Iterator[tuple]:
        for file_id, content in _contents(batches):
            text = _decode_text(content)
            delimiter = fixed or choose_delimiter(text)
            reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True)
            for i, record in enumerate(reader):
                yield file_id, i, record, delimiter

    return _in_chunks(records(), pa.schema([*RAW_ROW_FIELDS, ("delimiter", pa.string())]))


def scan_delimited(files: DataFrame) -> DataFrame:
    """Records of every delimited file, in file order, with the file's delimiter."""
    return _routed(files, "delimited").mapInArrow(
        _delimited_records, "file_id string, row_idx int, cells array<string>, delimiter string"
    )


def read_csv_records(files: DataFrame, delimiter: str = ",") -> DataFrame:
    """Records of files known to use ``delimiter``, such as standard price files."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _delimited_records(batches, delimiter)

    return files.select("file_id", "content").mapInArrow(
        records, "file_id string, row_idx int, cells array<string>, delimiter string"
    )


# ---------------------------------------------------------------------------
# JSON


def _json_text(value: object) -> str | None:
    """A cell's text: strings as they are, anything else as JSON writes it."""
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _json_rows(of_objects: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of JSON files that hold an array of objects, or an array of arrays. Numbers keep their text."""

    def rows(content: bytes) -> Iterable[list]:
        try:
            found = json.loads(content.decode("utf-8-sig"), parse_float=str, parse_int=str)
        except (ValueError, RecursionError):
            return []
        if of_objects and isinstance(found, dict):
            found = found.get("Data")
        if not isinstance(found, list) or not found or not all(isinstance(r, dict if of_objects else list) for r in found):
            return []
        if of_objects:
            keys = list(found[0])
            return chain([keys], ([record.get(k) for k in keys] for record in found))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = ((file_id, i, [_json_text(c) for c in row]) for file_id, content in _contents(batches) for i, row in enumerate(rows(content)))
        return _in_chunks(cells, pa.schema(RAW_ROW_FIELDS))

    return run


def scan_json_records(files: DataFrame) -> DataFrame:
    """Arrays of objects, bare or under ``Data``: row 0 is the first object's keys, then values."""
    return _routed(files, "json").mapInArrow(_json_rows(of_objects=True), "file_id string, row_idx int, cells array<string>")


def strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, r"<[^>]*>", "")


def scan_json_grid(files: DataFrame) -> DataFrame:
    """Arrays of arrays: one row per inner array, tags removed, the header row marked."""
    rows = _routed(files, "json").mapInArrow(_json_rows(of_objects=False), "file_id string, row_idx int, cells array<string>")
    cells = rows.withColumn("cells", F.transform("cells", lambda c: strip_tags(c)))
    filled = F.exists("cells", lambda c: c.isNotNull() & (c != ""))
    first = cells.where((F.col("row_idx") < 10) & filled).groupBy("file_id").agg(F.min("row_idx").alias("_header"))
    return cells.join(first, "file_id", "left").select(
        "file_id", "row_idx", "cells", F.coalesce(F.col("row_idx") == F.col("_header"), F.lit(False)).alias("is_header")
    )


# ---------------------------------------------------------------------------
# Workbooks


def _first_sheet_name(names: list[str], package: zipfile.ZipFile) -> str | None:
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
    return sheets[0] if sheets else None


def _character_references(xml: str) -> str:
    """Numeric references as the characters they stand for, but for those that XML itself uses."""

    def character(match: re.Match) -> str:
        number = int(match[2], 16 if match[1] else 10)
        return match[0] if number > 0x10FFFF or 0xD800 <= number < 0xE000 or chr(number) in "<>&\"'" else chr(number)

    return re.sub(r"&#(x?)([0-9a-fA-F]+);", character, xml)


def _unzip_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sheet, shared-strings and styles XML text of each workbook package."""

    def packages() -> Iterator[tuple]:
        for file_id, content in _contents(batches):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as package:
                    names = package.namelist()
                    sheet = _first_sheet_name(names, package)
                    if sheet is None:
                        continue

                    def read(name: str) -> str | None:
                        return _character_references(package.read(name).decode("utf-8")) if name in names else None

                    found = [read(sheet), read("xl/sharedStrings.xml"), read("xl/styles.xml")]
            except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ValueError, RuntimeError, NotImplementedError):
                continue  # damaged, encrypted or packed in an unknown way: no rows
            yield file_id, *found

    return _in_chunks(packages(), pa.schema([(name, pa.string()) for name in ("file_id", "sheet", "strings", "styles")]))


# Number formats every workbook knows without declaring them (ECMA-376 built-in ids).
BUILTIN_NUMBER_FORMATS = {
    0: "General", 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%", 11: "0.00E+00",
    12: "# ?/?", 13: "# ??/??", 14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss", 22: "m/d/yy h:mm", 37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)", 39: "#,##0.00;(#,##0.00)", 40: "#,##0.00;[Red](#,##0.00)", 45: "mm:ss",
    46: "[h]:mm:ss", 47: "mmss.0", 48: "##0.0E+0", 49: "@",
}


def _unescape_xml(text: Column) -> Column:
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def _attr(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""\b{name}\s*=\s*["']([^"']*)["']""", 1)
    return F.when(value != "", value)


def _column_index(ref: Column) -> Column:
    """Zero-based column of a cell reference such as 'AB12'."""
    letters = F.regexp_extract(ref, r"^([A-Z]+)", 1)
    digits = F.transform(
        F.split(letters, ""), lambda ch: F.ascii(ch) - F.lit(64)
    )
    return (F.aggregate(digits, F.lit(0), lambda acc, d: acc * 26 + d) - 1).cast("int")


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Cached cell values and number formats of the first sheet of every workbook.

    Packages are unzipped once; strings, formats and rows are read from the result.
    """
    spark = files.sparkSession
    parts = materialize(
        _routed(files, "workbook").mapInArrow(_unzip_workbooks, "file_id string, sheet string, strings string, styles string")
    )
    shared = parts.select(
        "file_id",
        F.posexplode(F.regexp_extract_all(F.coalesce("strings", F.lit("")), F.lit(r"(?s)<si>(.*?)</si>"), 1))
        .alias("s_idx", "si"),
    ).select(
        "file_id", "s_idx",
        _unescape_xml(F.array_join(F.regexp_extract_all("si", F.lit(r"(?s)<t[^>]*>(.*?)</t>"), 1), "")).alias("s_text"),
    )
    xfs = parts.select(
        "file_id",
        F.posexplode(
            F.regexp_extract_all(
                F.regexp_extract(F.coalesce("styles", F.lit("")), r"(?s)<cellXfs[^>]*>(.*?)</cellXfs>", 1),
                F.lit(r"(<xf\b[^>]*>)"), 1,
            )
        ).alias("style", "xf"),
    ).select("file_id", "style", _attr(F.col("xf"), "numFmtId").cast("int").alias("fmt_id"))
    custom = parts.select(
        "file_id", F.explode(F.regexp_extract_all(F.coalesce("styles", F.lit("")), F.lit(r"(<numFmt\b[^>]*>)"), 1)).alias("nf")
    ).select("file_id", _attr(F.col("nf"), "numFmtId").cast("int").alias("fmt_id"),
             _unescape_xml(_attr(F.col("nf"), "formatCode")).alias("code"))
    builtin = spark.createDataFrame(list(BUILTIN_NUMBER_FORMATS.items()), "fmt_id int, builtin string")
    formats = xfs.join(custom, ["file_id", "fmt_id"], "left").join(F.broadcast(builtin), "fmt_id", "left").select(
        "file_id", "style", F.coalesce("code", "builtin", F.lit("General")).alias("format")
    )
    rows = parts.select(
        "file_id", F.explode(F.regexp_extract_all("sheet", F.lit(r"(?s)(<row\b[^>]*?(?:/>|>.*?</row>))"), 1)).alias("row")
    ).select(
        "file_id",
        (_attr(F.regexp_extract("row", r"^(<row\b[^>]*>)", 1), "r").cast("int") - 1).alias("row_idx"),
        "row",
    )
    cells = rows.select(
        "file_id", "row_idx",
        F.posexplode(F.regexp_extract_all("row", F.lit(r"(?s)(<c\b[^>]*?(?:/>|>.*?</c>))"), 1)).alias("pos", "c"),
    ).select(
        "file_id", "row_idx", "pos",
        F.regexp_extract("c", r"^(<c\b[^>]*>)", 1).alias("tag"),
        F.regexp_extract("c", r"(?s)<v>(.*?)</v>", 1).alias("v"),
        F.regexp_extract("c", r"(?s)<is>(.*?)</is>", 1).alias("inline"),
    ).select(
        "file_id", "row_idx",
        F.coalesce(_column_index(_attr(F.col("tag"), "r")), F.col("pos").cast("int")).alias("col_idx"),
        _attr(F.col("tag"), "t").alias("t"),
        F.coalesce(_attr(F.col("tag"), "s").cast("int"), F.lit(0)).alias("style"),
        "v", "inline",
    )
    strings = shared.withColumnRenamed("file_id", "_sf")
    valued = cells.join(
        strings,
        (F.col("file_id") == F.col("_sf")) & (F.col("t") == "s") & (F.col("v").try_cast("int") == F.col("s_idx")),
        "left",
    ).drop("_sf", "s_idx")
    valued = valued.join(formats, ["file_id", "style"], "left")
    text = (
        F.when(F.col("t") == "s", F.col("s_text"))
        .when(F.col("t") == "inlineStr",
              _unescape_xml(F.array_join(F.regexp_extract_all("inline", F.lit(r"(?s)<t[^>]*>(.*?)</t>"), 1), "")))
        .otherwise(_unescape_xml(F.col("v")))
    )
    per_row = valued.groupBy("file_id", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", F.struct(
            F.coalesce(text, F.lit("")).alias("v"), F.coalesce("format", F.lit("General")).alias("f")
        )))).alias("_m"),
        F.max("col_idx").alias("_last"),
    )
    slots = F.sequence(F.lit(0), F.col("_last"))
    # Rows present in the sheet without any cell still count, with no cells.
    empty_rows = rows.join(per_row.select("file_id", "row_idx"), ["file_id", "row_idx"], "left_anti").select(
        "file_id", "row_idx", F.array().cast("array<string>").alias("cells"),
        F.array().cast("array<string>").alias("number_formats"),
    )
    full = per_row.select(
        "file_id", "row_idx",
        F.transform(slots, lambda i: F.coalesce(F.col("_m")[i]["v"], F.lit(""))).alias("cells"),
        F.transform(slots, lambda i: F.coalesce(F.col("_m")[i]["f"], F.lit("General"))).alias("number_formats"),
    )
    return full.unionByName(empty_rows)


def raw_rows(files: DataFrame) -> DataFrame:
    """Raw rows of every readable file, whatever its reader, in one shape.

    Workbook rows keep their number formats (NULL for other readers), so
    currency evidence needs no second pass over the workbook packages.
    """
    no_formats = F.lit(None).cast("array<string>").alias("number_formats")
    delimited = scan_delimited(files).select("file_id", "row_idx", "cells", no_formats)
    workbooks = scan_workbooks(files).select("file_id", "row_idx", "cells", "number_formats")
    records = scan_json_records(files).select("file_id", "row_idx", "cells", no_formats)
    grids = scan_json_grid(files).select("file_id", "row_idx", "cells", no_formats)
    return delimited.unionByName(workbooks).unionByName(records).unionByName(grids)
