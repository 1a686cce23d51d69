"""Ingestion jobs: mail attachments and web files to standard price rows, archives to lists."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.operators import archive as R
from partsledger.operators import backfill as B
from partsledger.operators import catalog as C
from partsledger.operators import exports as X
from partsledger.operators import layout as L
from partsledger.operators import ledger as G
from partsledger.operators import standardize as N
from partsledger.operators import validity as V
from partsledger.plans import files as files
from partsledger.plans import mail as mail
from partsledger.session import checkpoint_dir, materialize, run_together
from partsledger.sources import web as W
from partsledger.sources.logs import scan_logs
from partsledger.sources.tables import read_table


# What a file's rows need to know about it.
TERMS = ("file_id", "brand", "supplier_name", "location", "currency", "decimal_format", "discount_percent", "splice")


def landed_files(spark: SparkSession, root: str, channel: str) -> DataFrame:
    return read_table(spark, root, "landed_files").where(F.col("channel") == channel)


def judge_mail_files(att: dict[str, DataFrame]) -> DataFrame:
    """Supplier, brand and terms of each supported attachment, and why it is left out, if it is."""
    key = ["message_id", "attachment_id"]
    suppliers = att["suppliers"].select(F.col("ord").alias("supplier_ord"), F.col("supplier").alias("supplier_name"), "ignore_brands")
    found = (
        att["attachments"].where("supported").select(*key)
        .join(att["attributed"].select("message_id", "supplier_ord"), "message_id", "left")
        .join(att["brands"].select(*key, "brand"), key, "left")
        .join(att["terms"], key, "left")
        .join(suppliers, "supplier_ord", "left")
    )
    ignored = F.exists(F.coalesce("ignore_brands", F.array()), lambda b: F.upper(b) == F.upper("brand"))
    why = (
        F.when(F.col("supplier_name").isNull(), "unknown supplier")
        .when(F.col("brand").isNull(), "unknown brand")
        .when(ignored, "brand ignored for this supplier")
        .when(F.coalesce("rejected", F.lit(True)), F.coalesce("reason", F.lit("no terms")))
    )
    judged = found.withColumn("file_id", F.col("attachment_id")).withColumn("reason", why)
    # A file attached to several messages follows the first that admits it.
    best = F.min_by(F.struct(*TERMS[1:], "message_id", "reason"), F.struct(F.col("reason").isNotNull(), F.col("message_id")))
    return judged.groupBy("file_id").agg(best.alias("f")).select("file_id", "f.*")


def standard_items(lay: dict[str, DataFrame], admitted: DataFrame) -> DataFrame:
    """Standard rows of the admitted files among those laid out."""
    kept = L.trim_blank_tail(lay["raw"], lay["headers"])
    prices = L.clean_prices(kept, lay["prices"], lay["currencies"])
    columns = N.field_columns(lay["matches"], lay["headers"]).join(lay["prices"].select("file_id", "price_col"), "file_id")
    return N.standard_rows(kept, columns, prices, materialize(admitted.select(*TERMS)), lay["brands"])


# Columns of a price line after its list and row number.
LINE_COLUMNS = ("brand", "supplier_name", "location", "currency", "part_number", "description", "former_part_number", "supersession", "price")


def _squashed(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"\s", ""))


def _laid_out_rows(spark: SparkSession, root: str, landed: DataFrame, seen: DataFrame, channels: tuple[str, ...]) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Standard rows of mail and web files, the facts on each file, and the layout of all."""
    lay = files._layout(spark, root, landed.where(F.col("channel").isin(*channels)))
    judged, facts = [], []
    if "mail" in channels:
        attached = landed.where("channel = 'mail'").select("message_id").distinct()
        att = mail._attribution(spark, root, lay, read_table(spark, root, "mail_messages").join(attached, "message_id", "left_semi"))
        by_mail = materialize(judge_mail_files(att))
        dates = V.assign_validity(att["messages"], att["attributed"], att["suppliers"], mail.DEFAULT_VALIDITY_AS_OF).select(
            "message_id", F.col("valid_from").alias("valid_from_date"), F.col("expiry").alias("valid_to_date")
        )
        sent = att["messages"].select("message_id", F.col("subject").alias("source_email_subject"), F.col("ts").alias("source_email_date"))
        judged.append(by_mail)
        facts.append(by_mail.join(dates, "message_id", "left").join(sent, "message_id", "left").drop(*TERMS[1:], "message_id"))
    if "web" in channels:
        by_web = materialize(judge_web_files(spark, root, landed.where("channel = 'web'"), seen))
        judged.append(by_web)
        facts.append(by_web.select("file_id", F.to_date("version").alias("valid_from_date"), "version", "reason"))
    admitted = [j.where("reason IS NULL").select(*TERMS) for j in judged]
    rows = standard_items(lay, reduce(DataFrame.unionByName, admitted)).withColumn("source_row_number", F.col("row_idx").cast("bigint"))
    return rows.select("file_id", "source_row_number", *LINE_COLUMNS), reduce(_union, facts), lay


def _archived_rows(spark: SparkSession, root: str, landed: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the archived files whose list is not loaded yet, and the facts on every archived file."""
    admitted = materialize(admitted_archive_files(spark, root, landed))
    missing = R.unloaded_lists(admitted, lists).select("file_id", F.lit(True).alias("missing"))
    loaded = F.when(F.col("missing").isNull(), "list already loaded")
    judged = materialize(admitted.join(missing, "file_id", "left").withColumn("reason", F.coalesce("reason", loaded)))
    names = read_table(spark, root, "supplier_rules").groupBy(_squashed("supplier").alias("squashed")).agg(F.min_by("supplier", "ord").alias("known"))
    rows = R.load_price_archive(landed, judged).where("part_number IS NOT NULL").join(names, _squashed("supplier") == F.col("squashed"), "left")
    rows = rows.withColumn("supplier_name", F.coalesce("known", "supplier")).withColumn("former_part_number", F.lit(None).cast("string"))
    return rows.select("file_id", F.col("line_no").alias("source_row_number"), *LINE_COLUMNS), judged.select("file_id", F.col("valid_from").alias("valid_from_date"), "reason")


def _union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b, allowMissingColumns=True)


def read_new_files(spark: SparkSession, root: str, landed: DataFrame, lists: DataFrame, seen: DataFrame,
                   channels: tuple[str, ...] = ("mail", "web", "archive")) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Standard rows of landed files; per file its dates, its mail and why it would give no rows; and the layout of all."""
    rows, facts, lay = [], [], {}
    if channels != ("archive",):
        read, known, lay = _laid_out_rows(spark, root, landed, seen, tuple(c for c in channels if c != "archive"))
        headed = lay["headers"].select("file_id", F.col("header_row").isNotNull().alias("has_header"))
        rows.append(read)
        facts.append(known.join(headed, "file_id", "left"))
    if "archive" in channels:
        read, known = _archived_rows(spark, root, landed.where("channel = 'archive'"), lists)
        rows.append(read)
        facts.append(known.withColumn("has_header", F.lit(True)))
    known = reduce(_union, facts)
    for name, kind in (("version", "timestamp"), ("valid_to_date", "date"), ("source_email_subject", "string"), ("source_email_date", "timestamp")):
        if name not in known.columns:
            known = known.withColumn(name, F.lit(None).cast(kind))
    why = F.coalesce("reason", F.when(F.col("has_header"), "no rows").otherwise("no header row"))
    about = landed.select("file_id", "channel", "supplier_code", "filename", "landed_at").where(F.col("channel").isin(*channels))
    verdicts = about.join(known, "file_id", "left").withColumn("reason_without_rows", why).drop("reason", "has_header")
    return reduce(DataFrame.unionByName, rows), verdicts, lay


def judge_files(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``verdicts`` with ``has_rows`` and, where it is true, the list that the file's rows make up."""
    owner = F.min(F.struct(F.col("supplier_name").alias("supplier"), "brand", "currency", "location")).alias("o")
    found = rows.groupBy("file_id").agg(owner).select("file_id", "o.*", F.lit(True).alias("has_rows"))
    day = F.when(F.col("has_rows"), F.coalesce("valid_from_date", F.to_date("landed_at")))
    return materialize(verdicts.join(found, "file_id", "left").withColumn("valid_from_date", day))


def _store_files(spark: SparkSession, root: str, out: str, rows: DataFrame, verdicts: DataFrame) -> None:
    """Register the files as PENDING lists, write their standard CSVs, and set aside those without rows."""
    judged = judge_files(rows, verdicts)
    lists = read_table(spark, root, "price_lists")
    registered = materialize(G.register_lists(judged.where("has_rows"), lists))
    refused = judged.where("has_rows IS NULL").select("file_id", "channel", "filename", F.col("reason_without_rows").alias("reason"))
    lines = rows.withColumn("price_list_id", G.list_id(F.col("file_id")))
    run_together(
        lambda: registered.write.parquet(f"{out}/price_lists"),
        lambda: refused.write.parquet(f"{out}/quarantine"),
        lambda: X.write_price_files(lines, registered, read_table(spark, root, "brand_rules"), f"{out}/exports"),
    )


def _folder(spark: SparkSession, out: str | None, name: str) -> str:
    """``out``, or a new folder beside the session's checkpoints."""
    return out or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _as_items(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", F.col("source_row_number").cast("int").alias("row_idx"), *LINE_COLUMNS)


def ingest_mail_price_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Standard rows of every mail attachment that passes attribution and layout.

    Writes to ``out`` (by default a new folder beside the session's
    checkpoints): ``exports``, ``price_lists`` with the new PENDING lists,
    ``quarantine``, ``quality`` of each file, ``rejects``, ``price_errors``,
    and ``items`` as JSON lines by supplier, brand and date.
    """
    out = _folder(spark, out, "mail-intake")
    landed = landed_files(spark, root, "mail")
    rows, verdicts, lay = read_new_files(spark, root, landed, read_table(spark, root, "price_lists"), read_table(spark, root, "seen_files"), ("mail",))
    rows = materialize(rows)
    kept = L.trim_blank_tail(lay["raw"], lay["headers"])
    dated = _as_items(rows).join(verdicts.select("file_id", F.to_date("source_email_date").alias("date")), "file_id")
    run_together(
        lambda: _store_files(spark, root, out, rows, verdicts),
        lambda: L.parse_quality(lay["raw"], lay["headers"], lay["matches"]).write.parquet(f"{out}/quality"),
        lambda: L.reject_report(kept, lay["matches"], lay["headers"], lay["prices"]).write.parquet(f"{out}/rejects"),
        lambda: L.clean_prices(kept, lay["prices"], lay["currencies"]).where("error IS NOT NULL").write.parquet(f"{out}/price_errors"),
        lambda: dated.withColumnRenamed("supplier_name", "supplier").write.partitionBy("supplier", "brand", "date").json(f"{out}/items"),
    )
    return _as_items(rows)


def admitted_archive_files(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    """Every archive file with its parsed list metadata and the reason it is refused, if any."""
    landed = landed_files(spark, root, "archive") if landed is None else landed
    named = R.parse_archive_names(landed.select("file_id", "filename"))
    return R.admit_archive_files(named, read_table(spark, root, "supplier_rules"), read_table(spark, root, "brand_rules"))


def load_price_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lines of every archived file whose name gives a known list.

    Writes to ``out`` (by default a new folder beside the session's
    checkpoints) what is new in them: ``price_lists`` with a PENDING list for
    each file that is not loaded yet, ``exports``, and ``quarantine`` with the
    reason for every other file.
    """
    landed = landed_files(spark, root, "archive")
    rows, verdicts, _ = read_new_files(spark, root, landed, read_table(spark, root, "price_lists"), read_table(spark, root, "seen_files"), ("archive",))
    _store_files(spark, root, _folder(spark, out, "archive-intake"), materialize(rows), verdicts)
    return R.load_price_archive(landed, admitted_archive_files(spark, root))


def unloaded_lists(spark: SparkSession, root: str, by: str = "key") -> DataFrame:
    return R.unloaded_lists(admitted_archive_files(spark, root), read_table(spark, root, "price_lists"), by)


def web_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files to fetch next: enabled brand, unseen, newest version per supplier and brand."""
    entries = W.catalog_entries(read_table(spark, root, "web_listings"))
    brands = read_table(spark, root, "brand_rules")
    dated = C.date_catalog(entries)
    decided = C.filter_catalog(
        entries, C.resolve_brand_families(entries, brands), dated, read_table(spark, root, "supplier_rules"), brands
    )
    unseen = C.unseen_files(dated, read_table(spark, root, "seen_files")).select("listing_id", "supplier_filename")
    kept = decided.where("kept").join(unseen, ["listing_id", "supplier_filename"], "left_semi")
    return kept.groupBy("supplier_code", "brand").agg(
        F.max_by(F.struct("supplier_filename", "version", "listing_id"), F.struct(F.col("version"), F.col("supplier_filename")))
        .alias("f")
    ).select("supplier_code", "brand", "f.supplier_filename", "f.version", "f.listing_id")


def judge_web_files(spark: SparkSession, root: str, landed: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Terms, version and reason to leave out of each landed web file, by the portals' listings."""
    entries = W.catalog_entries(read_table(spark, root, "web_listings"))
    families = C.resolve_brand_families(entries, read_table(spark, root, "brand_rules"))
    seen = read_table(spark, root, "seen_files") if seen is None else seen
    return C.judge_web_files(landed, C.date_catalog(entries), families, seen, read_table(spark, root, "supplier_rules"))


def ingest_web_price_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Standard rows of every landed web file that is listed, was unseen and belongs to an enabled brand.

    Writes to ``out`` (by default a new folder beside the session's
    checkpoints): ``exports``, ``price_lists`` with the new PENDING lists,
    ``quarantine``, ``skipped`` with files by supplier and reason, and
    ``seen_files`` with a record of each file handled.
    """
    out = _folder(spark, out, "web-intake")
    rows, verdicts, _ = read_new_files(spark, root, landed_files(spark, root, "web"), read_table(spark, root, "price_lists"), read_table(spark, root, "seen_files"), ("web",))
    rows = materialize(rows)
    _store_files(spark, root, out, rows, verdicts)
    judged = judge_files(rows, verdicts)
    judged.where("has_rows IS NULL").groupBy("supplier_code", F.col("reason_without_rows").alias("reason")).agg(F.count("*").alias("files")).write.parquet(f"{out}/skipped")
    seen_records(judged).write.parquet(f"{out}/seen_files")
    return _as_items(rows)


def seen_records(judged: DataFrame) -> DataFrame:
    """What the seen-file ledger keeps of the web files that gave rows."""
    return judged.where("channel = 'web' AND has_rows").select(
        "supplier_code", F.col("filename").alias("supplier_filename"), F.date_format("version", "dd/MM/yyyy HH:mm").alias("valid_from_text"),
        G.list_id(F.col("file_id")).alias("output_id"), F.col("landed_at").alias("recorded_at"),
    )


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid names by folder, failures by file and the last value of each counter, for every backfill run."""
    return B.backfill_report(scan_logs(read_table(spark, root, "backfill_logs")))


def backfill_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every archive file, landed or named in the runs' logs, and whether the next run should take it.

    A landed file is 'invalid_name' if its name does not parse, 'rejected' if
    its supplier or brand is unknown, and 'completed' if the ledger has its
    list. Any other file is in the state its last run left it in, and
    'pending' before its first. Only pending files resume.
    """
    admitted = admitted_archive_files(spark, root)
    todo = R.unloaded_lists(admitted, read_table(spark, root, "price_lists")).select("file_id", F.lit(True).alias("todo"))
    parse_reasons = ("fewer than six name parts", "currency is not three letters", "no valid date in name")
    settled = (
        F.when(F.col("reason").isin(*parse_reasons), "invalid_name")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("todo").isNull(), "completed")
    )
    landed = admitted.join(todo, "file_id", "left").select("file_id", "filename", "supplier", "brand", "valid_from", settled.alias("settled"), "reason")
    told = B.file_states(scan_logs(read_table(spark, root, "backfill_logs"))).withColumnRenamed("reason", "told_reason")
    state = F.coalesce("settled", "state", F.lit("pending"))
    return landed.join(told, "filename", "full").select(
        "file_id", "filename", "supplier", "brand", "valid_from", state.alias("state"),
        F.coalesce("reason", F.when(F.col("settled").isNull(), F.col("told_reason"))).alias("reason"), "changed_at",
        F.coalesce("runs", F.lit(0)).alias("runs"), (state == "pending").alias("resume"),
    )


def write_item_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write parsed mail items and per-message summaries as JSON lines, and return the summaries.

    They go to ``items`` and ``summaries`` in ``out`` (by default a new folder
    beside the session's checkpoints), laid out by supplier, brand and the
    message's date.
    """
    out = _folder(spark, out, "item-snapshots")
    att = mail.explode_attachments(spark, root).select(F.col("attachment_id").alias("file_id"), "message_id")
    dates = mail.scan_messages(spark, root).select("message_id", F.to_date("ts").alias("date"))
    items = ingest_mail_price_lists(spark, root).join(att, "file_id").join(dates, "message_id", "left")
    placed = materialize(items.withColumnRenamed("supplier_name", "supplier"))
    summary = placed.groupBy("message_id", "supplier", "brand", "date").agg(
        F.count_distinct("file_id").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(F.col("price") > 0).cast("bigint").alias("priced_items"),
        F.min("currency").alias("currency"),
    )
    for name, rows in (("items", placed), ("summaries", summary)):
        rows.write.partitionBy("supplier", "brand", "date").json(f"{out}/{name}")
    return summary
