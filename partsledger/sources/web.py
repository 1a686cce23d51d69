"""Stored supplier-portal responses read into one catalog of price files.

Three response kinds: HTML download pages, WebDAV multistatus XML and JSON
file listings. Each reader is a per-row map over the stored bodies (regular
expressions, ``from_json``), so listings spread over tasks like any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File types linked from download pages that count as price files.
LINKED_EXTENSIONS = ("xlsx", "xls", "csv", "txt")

API_SCHEMA = (
    "struct<result:struct<items:array<struct<brandCode:string,brandName:string,"
    "fileName:string,updatedAt:string,description:string>>>>"
)

CATALOG_COLUMNS = (
    "listing_id", "supplier_code", "supplier_filename", "raw_brand", "modified_text", "modified_at",
    "updated_at", "description", "enabled_brands", "kind",
)

_HREF = r"""(?is)<a\b[^>]*?\bhref\s*=\s*["']([^"']*)["']"""


def percent_decode(text: Column) -> Column:
    """Percent-decoding that keeps '+' as it is; undecodable text stays as given."""
    guarded = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(guarded), text)


def _strip_tags(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?s)<[^>]*>", ""))


def _resolve(href: Column, base: Column) -> Column:
    """An href made absolute against the listing URL."""
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    folder = F.regexp_extract(base, r"^(.*/)", 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(F.concat(F.when(folder != "", folder).otherwise(F.concat(origin, F.lit("/"))), href))
    )


def _last_segment(href: Column) -> Column:
    path = F.regexp_replace(href, r"[?#].*$", "")
    return F.substring_index(path, "/", -1)


def catalog_from_html(listings: DataFrame) -> DataFrame:
    """Price-file links of stored HTML pages with listed times and enabled brand options."""
    pages = listings.where(F.col("kind") == "html")
    options = F.regexp_extract_all(F.col("body"), F.lit(r"(?is)(<option\b[^>]*>)"), 1)
    enabled = F.transform(
        F.filter(options, lambda o: ~o.rlike(r"(?i)\sdisabled(\s|=|>|/)")),
        lambda o: F.regexp_extract(o, r"""(?i)\bvalue\s*=\s*["']([^"']*)["']""", 1),
    )
    rows = F.regexp_extract_all(F.col("body"), F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)
    row_info = F.transform(
        rows,
        lambda r: F.named_struct(
            F.lit("hrefs"), F.regexp_extract_all(r, F.lit(_HREF), 1),
            F.lit("cell"), F.get(F.regexp_extract_all(r, F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1), 1),
        ),
    )
    anchors = pages.select(
        "listing_id", "supplier_code", "url", enabled.alias("enabled_brands"), row_info.alias("_rows"),
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(_HREF), 1)).alias("_pos", "href_raw"),
    )
    path = F.regexp_replace(F.col("href_raw"), r"[?#].*$", "")
    links = anchors.where(F.lower(path).rlike(r"\.(" + "|".join(LINKED_EXTENSIONS) + r")$"))
    cell = F.get(F.filter("_rows", lambda r: F.array_contains(r["hrefs"], F.col("href_raw"))), 0)["cell"]
    text = _strip_tags(cell)
    return links.select(
        "listing_id",
        "supplier_code",
        percent_decode(_last_segment(F.col("href_raw"))).alias("supplier_filename"),
        _resolve(F.col("href_raw"), F.col("url")).alias("href"),
        F.when(text != "", text).alias("modified_text"),
        "enabled_brands",
    ).dropDuplicates(["listing_id", "supplier_filename"])


def read_http_date(text: Column) -> Column:
    """An RFC 1123 time such as 'Sat, 18 Jan 2025 00:00:00 GMT', read as UTC; NULL if unreadable."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(text), r"^[A-Za-z]{3},\s*", ""), r"\s*(GMT|UTC|Z)$", "")
    return F.try_to_timestamp(bare, F.lit("d MMM yyyy HH:mm:ss"))


def _xml_value(block: Column, tag: str) -> Column:
    value = F.regexp_extract(block, rf"(?is)<(?:\w+:)?{tag}\b[^>]*>(.*?)</(?:\w+:)?{tag}>", 1)
    return F.when(value != "", F.trim(value))


def catalog_from_webdav(listings: DataFrame) -> DataFrame:
    """Workbook files of stored WebDAV listings, folders skipped."""
    dav = listings.where(F.col("kind") == "webdav")
    responses = dav.select(
        "listing_id",
        "supplier_code",
        F.explode(
            F.regexp_extract_all(
                F.col("body"), F.lit(r"(?is)<(?:\w+:)?response\b[^>]*>(.*?)</(?:\w+:)?response>"), 1
            )
        ).alias("r"),
    )
    decoded = percent_decode(_xml_value(F.col("r"), "href"))
    files = responses.select(
        "listing_id",
        "supplier_code",
        decoded.alias("_href"),
        F.col("r").rlike(r"(?is)<(?:\w+:)?collection\b").alias("_folder"),
        read_http_date(_xml_value(F.col("r"), "getlastmodified")).alias("modified_at"),
        _xml_value(F.col("r"), "getcontentlength").try_cast("bigint").alias("size"),
    ).where(~F.col("_folder") & F.lower(F.col("_href")).endswith(".xlsx"))
    return files.select(
        "listing_id",
        "supplier_code",
        _last_segment(F.col("_href")).alias("supplier_filename"),
        "modified_at",
        "size",
    )


def catalog_from_api(listings: DataFrame) -> DataFrame:
    """Items of stored JSON file listings, in array order, values as given."""
    api = listings.where(F.col("kind") == "api").select(
        "listing_id", "supplier_code", F.from_json("body", API_SCHEMA).alias("j")
    )
    items = api.select(
        "listing_id", "supplier_code", F.posexplode(F.col("j.result.items")).alias("item_idx", "it")
    )
    return items.select(
        "listing_id",
        F.col("item_idx").cast("int").alias("item_idx"),
        "supplier_code",
        F.col("it.brandCode").alias("raw_brand"),
        F.col("it.brandName").alias("brand_name"),
        F.col("it.fileName").alias("supplier_filename"),
        F.try_to_timestamp(F.col("it.updatedAt")).alias("updated_at"),
        F.col("it.description").alias("description"),
    )


def catalog_entries(listings: DataFrame) -> DataFrame:
    """All three listing kinds as one catalog with the columns each kind provides."""
    html = catalog_from_html(listings).select(
        "listing_id", "supplier_code", "supplier_filename",
        F.lit(None).cast("string").alias("raw_brand"),
        "modified_text",
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("string").alias("description"),
        "enabled_brands",
        F.lit("html").alias("kind"),
    )
    dav = catalog_from_webdav(listings).select(
        "listing_id", "supplier_code", "supplier_filename",
        F.lit(None).cast("string").alias("raw_brand"),
        F.lit(None).cast("string").alias("modified_text"),
        "modified_at",
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("array<string>").alias("enabled_brands"),
        F.lit("webdav").alias("kind"),
    )
    api = catalog_from_api(listings).select(
        "listing_id", "supplier_code", "supplier_filename", "raw_brand",
        F.lit(None).cast("string").alias("modified_text"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        "updated_at",
        "description",
        F.lit(None).cast("array<string>").alias("enabled_brands"),
        F.lit("api").alias("kind"),
    )
    return html.unionByName(dav).unionByName(api)
