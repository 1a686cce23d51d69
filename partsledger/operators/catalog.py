"""Web catalog decisions: brand families, version times, and which files are new.

The catalog is every price file listed by a supplier portal (see
:mod:`partsledger.sources.web`). These jobs pick a brand for each file, stamp
it with a version time, compare it with the ledger of files already handled,
and keep only what is worth downloading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Formats tried, in order, for a listed modified-time text.
MODIFIED_TEXT_FORMATS = ("dd/MM/yyyy HH:mm", "MM/dd/yyyy hh:mm a", "yyyy-MM-dd")

# Formats tried, in order, for the ledger's recorded valid-from text.
LEDGER_DATE_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd")

# English month names for "Prices <Month> <yyyy>" descriptions.
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")

# How long a seen-file record is kept, in days.
LEDGER_RETENTION_DAYS = 90


def first_parse(text: Column, formats: tuple[str, ...]) -> Column:
    """The first format that reads ``text`` as a timestamp; NULL if none does."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def family_text(entries: DataFrame) -> Column:
    """Text a catalog entry's brand is read from: the API brand code, else the file name stem."""
    stem = F.regexp_replace(F.col("supplier_filename"), r"\.[^.]*$", "")
    return F.when(F.col("kind") == "api", F.col("raw_brand")).otherwise(stem)


def resolve_brand_families(entries: DataFrame, brands: DataFrame) -> DataFrame:
    """Configured brand of each catalog entry by longest prefix.

    Candidates are the upper-cased text and each shorter form left by cutting
    its last '_' or '-' segment. Every candidate is probed by an equi-join
    against the small name table, and ``max_by`` keeps the longest hit.
    """
    text = family_text(entries)
    base = entries.select("listing_id", "supplier_filename", text.alias("text"))
    upper = F.upper(F.trim(F.col("text")))
    cuts = F.filter(
        F.sequence(F.lit(1), F.greatest(F.length(upper), F.lit(1))),
        lambda i: F.substring(upper, i, 1).isin("_", "-"),
    )
    candidates = F.concat(F.array(upper), F.transform(cuts, lambda i: F.substring(upper, 1, i - 1)))
    probes = base.select(
        "listing_id", "supplier_filename", F.explode(F.array_distinct(candidates)).alias("candidate")
    ).where(F.col("candidate") != "")
    names = brands.select(F.upper(F.trim("brand")).alias("candidate"), F.lit(0).alias("tier"), "ord", "brand")
    aliases = brands.select(F.explode("aliases").alias("a"), "ord", "brand").select(
        F.upper(F.trim("a")).alias("candidate"), F.lit(1).alias("tier"), "ord", "brand"
    )
    lookup = names.unionByName(aliases).groupBy("candidate").agg(
        F.min_by("brand", F.struct("tier", "ord")).alias("brand")
    )
    hits = probes.join(F.broadcast(lookup), "candidate").groupBy("listing_id", "supplier_filename").agg(
        F.max_by(F.struct("brand", "candidate"), F.length("candidate")).alias("hit")
    )
    return base.join(hits, ["listing_id", "supplier_filename"], "left").select(
        "listing_id", "supplier_filename", "text", F.col("hit.brand").alias("brand"),
        F.col("hit.candidate").alias("matched_prefix"),
    )


def _name_date() -> Column:
    runs = F.regexp_extract_all(F.col("supplier_filename"), F.lit(r"(?<!\d)(\d{8})(?!\d)"), 1)
    dates = F.filter(F.transform(runs, lambda r: F.try_to_timestamp(r, F.lit("yyyyMMdd"))), lambda d: d.isNotNull())
    return F.get(dates, 0)


def _description_date() -> Column:
    pattern = r"(?i)\b(" + "|".join(MONTHS) + r")\s+(\d{4})\b"
    month = F.regexp_extract(F.col("description"), pattern, 1)
    year = F.regexp_extract(F.col("description"), pattern, 2)
    text = F.concat(F.initcap(month), F.lit(" "), year)
    return F.when(month != "", F.try_to_timestamp(text, F.lit("MMMM yyyy")))


def date_catalog(entries: DataFrame) -> DataFrame:
    """Version time per catalog entry from its name, its listing metadata, then its description."""
    metadata = F.coalesce("modified_at", "updated_at", first_parse(F.trim("modified_text"), MODIFIED_TEXT_FORMATS))
    name, desc = _name_date(), _description_date()
    return entries.select(
        "listing_id",
        "supplier_filename",
        F.coalesce(name, metadata, desc).alias("version"),
        F.when(name.isNotNull(), F.lit("name"))
        .when(metadata.isNotNull(), F.lit("metadata"))
        .when(desc.isNotNull(), F.lit("description"))
        .alias("source"),
        "supplier_code",
    )


def ledger_dates(seen: DataFrame) -> DataFrame:
    return seen.withColumn("stored", first_parse(F.trim("valid_from_text"), LEDGER_DATE_FORMATS))


def latest_versions(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """Newest version per supplier and whether it beats the newest one already seen."""
    newest = dated.where(F.col("version").isNotNull()).groupBy("supplier_code").agg(
        F.max("version").alias("newest"),
        F.min_by("supplier_filename", F.struct((-F.unix_micros("version")).alias("v"), F.col("supplier_filename")))
        .alias("supplier_filename"),
    )
    last = ledger_dates(seen).groupBy("supplier_code").agg(F.max("stored").alias("last_seen"))
    joined = newest.join(last, "supplier_code", "left")
    return joined.select(
        "supplier_code", "newest", "supplier_filename", "last_seen",
        (F.col("last_seen").isNull() | (F.col("newest") > F.col("last_seen"))).alias("is_new"),
    )


def unseen_files(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """Catalog entries not yet in the ledger for the same supplier and name, or with a new date.

    An anti join on (supplier, name) with the residual test "stored date is
    missing or equal", so the ledger is never collected.
    """
    ledger = ledger_dates(seen).select(
        F.col("supplier_code").alias("_s"), F.col("supplier_filename").alias("_f"), "stored"
    )
    cond = (
        (F.col("supplier_code") == F.col("_s"))
        & (F.col("supplier_filename") == F.col("_f"))
        & (F.col("stored").isNull() | (F.col("stored") == F.col("version")))
    )
    return dated.join(ledger, cond, "left_anti").select("listing_id", "supplier_code", "supplier_filename", "version")


def expire_ledger(seen: DataFrame, as_of: str, days: int = LEDGER_RETENTION_DAYS) -> DataFrame:
    """Ledger rows recorded within ``days`` before ``as_of`` or without a timestamp; copies once."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))
    kept = seen.where(F.col("recorded_at").isNull() | (F.col("recorded_at") >= cutoff))
    return kept.select("supplier_code", "supplier_filename", "valid_from_text", "output_id", "recorded_at").distinct()


def judge_web_files(landed: DataFrame, dated: DataFrame, families: DataFrame, seen: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier, brand and terms of each landed web file by its catalog entries, and why it is left out, if it is.

    The newest version among a file's entries counts. A file was seen when the
    ledger had recorded that version, or an undated one, before it landed.
    """
    entry = ["supplier_code", "supplier_filename"]
    listed = dated.join(families.select("listing_id", "supplier_filename", "brand"), ["listing_id", "supplier_filename"], "left").groupBy(*entry).agg(
        F.max("version").alias("version"), F.min("brand").alias("listed_brand"), F.lit(True).alias("is_listed")
    )
    files = landed.select("file_id", "supplier_code", F.col("filename").alias("supplier_filename"), "landed_at").join(listed, entry, "left")
    recorded = ledger_dates(seen).select(*entry, "stored", "recorded_at").distinct()
    known = files.join(recorded, entry).where("recorded_at < landed_at AND (stored IS NULL OR stored = version)").select("file_id").distinct()
    owners = suppliers.where("web_code IS NOT NULL").groupBy(F.col("web_code").alias("supplier_code")).agg(
        F.min_by(F.struct("supplier", "default_brand", "brand_terms", "location", "currency", "decimal_format", "discount_percent"), "ord").alias("s")
    )
    found = files.join(known.withColumn("is_seen", F.lit(True)), "file_id", "left").join(owners, "supplier_code", "left")
    found = found.withColumn("brand", F.coalesce("listed_brand", "s.default_brand"))
    found = found.withColumn("term", F.get(F.filter("s.brand_terms", lambda t: F.upper(t["brand"]) == F.upper("brand")), 0))
    currency = F.coalesce("term.currency", "s.currency")
    reason = (
        F.when(F.col("is_listed").isNull(), "not in any listing")
        .when(F.col("is_seen"), "version seen before")
        .when(F.col("s").isNull(), "unknown supplier")
        .when(F.col("term").isNull(), "brand without terms")
        .when(~F.col("term.enabled"), "brand disabled")
        .when(currency.isNull(), "missing currency")
    )
    return found.select(
        "file_id", "brand", F.col("s.supplier").alias("supplier_name"), F.coalesce("term.location", "s.location").alias("location"),
        currency.alias("currency"), F.coalesce("term.decimal_format", "s.decimal_format").alias("decimal_format"),
        F.coalesce("term.discount_percent", "s.discount_percent").cast("decimal(7,4)").alias("discount_percent"),
        F.col("term.splice").cast("int").alias("splice"), "version", reason.alias("reason"),
    )


def filter_catalog(entries: DataFrame, families: DataFrame, dated: DataFrame, suppliers: DataFrame,
                   brands: DataFrame, file_limit: int | None = None) -> DataFrame:
    """Each catalog entry with the decision to keep it or the reason it is skipped.

    Reasons, first match: 'unknown_supplier' (no supplier has that web code),
    'no_brand' (no configured brand family), 'ignored_brand' (the supplier
    ignores it), 'disabled_brand' (the page's option is disabled or the
    supplier's term for it is disabled), 'over_limit' (beyond the newest
    ``file_limit`` files of that supplier).
    """
    sup = suppliers.where(F.col("web_code").isNotNull()).select(
        F.col("web_code").alias("supplier_code"),
        F.col("ord").alias("supplier_ord"),
        F.transform("ignore_brands", lambda b: F.upper(b)).alias("_ignored"),
        F.transform(
            F.filter("brand_terms", lambda t: t["enabled"] == F.lit(False)), lambda t: F.upper(t["brand"])
        ).alias("_disabled"),
    )
    sup = sup.groupBy("supplier_code").agg(F.min_by(F.struct("supplier_ord", "_ignored", "_disabled"), "supplier_ord").alias("s"))
    joined = (
        entries.select("listing_id", "supplier_code", "supplier_filename", "enabled_brands", "kind")
        .join(families.select("listing_id", "supplier_filename", "brand"), ["listing_id", "supplier_filename"], "left")
        .join(dated.select("listing_id", "supplier_filename", "version"), ["listing_id", "supplier_filename"], "left")
        .join(F.broadcast(sup), "supplier_code", "left")
    )
    brand_u = F.upper(F.col("brand"))
    page_disabled = F.col("enabled_brands").isNotNull() & ~F.exists(
        "enabled_brands", lambda b: F.upper(b) == brand_u
    )
    reason = (
        F.when(F.col("s").isNull(), F.lit("unknown_supplier"))
        .when(F.col("brand").isNull(), F.lit("no_brand"))
        .when(F.array_contains(F.col("s._ignored"), brand_u), F.lit("ignored_brand"))
        .when(page_disabled | F.array_contains(F.col("s._disabled"), brand_u), F.lit("disabled_brand"))
    )
    decided = joined.withColumn("skip_reason", reason)
    if file_limit is not None:
        order = Window.partitionBy("supplier_code").orderBy(F.col("version").desc_nulls_last(), "supplier_filename")
        eligible = decided.where(F.col("skip_reason").isNull()).withColumn("_rank", F.row_number().over(order))
        limited = eligible.withColumn(
            "skip_reason", F.when(F.col("_rank") > file_limit, F.lit("over_limit"))
        ).drop("_rank")
        decided = decided.where(F.col("skip_reason").isNotNull()).unionByName(limited)
    return decided.select(
        "listing_id", "supplier_code", "supplier_filename", "brand", "version",
        F.col("skip_reason").isNull().alias("kept"), "skip_reason",
    )


def catalog_skip_counts(decided: DataFrame) -> DataFrame:
    return decided.where(~F.col("kept")).groupBy("supplier_code", "skip_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("files")
    )
