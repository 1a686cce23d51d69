"""Exported mail: flatten messages and list their attachments.

Messages arrive as nested MIME trees. Everything here is column expressions
over one message at a time (higher-order array functions, ``unbase64``), so a
scan is a narrow map over the table with no shuffle beyond de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attachment extensions read as price files, and those only reported.
SUPPORTED_EXTENSIONS = ("csv", "xlsx", "xlsb", "xls")
WARNED_EXTENSIONS = ("pdf",)

MESSAGE_COLUMNS = ("message_id", "from_address", "from_domain", "subject", "ts", "body")


def header(name: str) -> Column:
    """First value of a payload header, matching the name ignoring case."""
    hits = F.filter(F.col("payload.headers"), lambda h: F.lower(h["name"]) == name.lower())
    return F.get(hits, 0)["value"]


def decode_base64url(col: Column) -> Column:
    """Text of a base64url value with or without padding, read as UTF-8; bytes that are none become U+FFFD."""
    std = F.translate(col, "-_", "+/")
    padded = F.rpad(std, (F.ceil(F.length(std) / 4) * 4).cast("int"), "=")
    return F.make_valid_utf8(F.unbase64(padded).cast("string"))


def address_of(value: Column) -> Column:
    """The address inside the last <...> of a header value, else the value; trimmed, lower-cased."""
    inside = F.regexp_extract(value, r".*<([^<>]*)>", 1)
    return F.lower(F.trim(F.when(inside != "", inside).otherwise(value)))


def domain_of(address: Column) -> Column:
    return F.when(address.contains("@"), F.substring_index(address, "@", -1))


def _plain_text_body() -> Column:
    """Body of the first text/plain node: the payload, its parts, then their parts."""

    def node(mime: Column, data: Column) -> Column:
        return F.struct(F.lower(mime).alias("mime"), data.alias("data"))

    top = F.array(node(F.col("payload.mime_type"), F.col("payload.body_data")))
    parts = F.coalesce(F.col("payload.parts"), F.array())
    level1 = F.transform(parts, lambda p: node(p["mime_type"], p["body_data"]))
    level2 = F.flatten(
        F.transform(
            parts,
            lambda p: F.transform(F.coalesce(p["parts"], F.array()), lambda q: node(q["mime_type"], q["body_data"])),
        )
    )
    nodes = F.concat(top, level1, level2)
    plain = F.filter(nodes, lambda n: (n["mime"] == "text/plain") & n["data"].isNotNull())
    return decode_base64url(F.get(plain, 0)["data"])


def distinct_messages(mail: DataFrame) -> DataFrame:
    """One row per message_id; exported copies of a message are identical."""
    return mail.dropDuplicates(["message_id"])


def scan_messages(mail: DataFrame) -> DataFrame:
    """Sender, domain, subject, UTC time and first plain-text body of each message."""
    sender = address_of(header("From"))
    flat = distinct_messages(mail).select(
        "message_id",
        sender.alias("from_address"),
        header("Subject").alias("subject"),
        F.timestamp_millis(F.col("internal_date").try_cast("bigint")).alias("ts"),
        _plain_text_body().alias("body"),
    )
    return flat.select(
        "message_id", "from_address", domain_of(F.col("from_address")).alias("from_domain"), "subject", "ts", "body"
    )


def explode_attachments(mail: DataFrame) -> DataFrame:
    """One row per named attachment (two MIME levels deep) of a kept type.

    csv, xlsx, xlsb and xls are supported; pdf is kept as a warning with
    ``supported`` false; other types are dropped.
    """

    def part(p: Column) -> Column:
        return F.struct(
            p["part_id"].alias("part_id"),
            p["attachment_id"].alias("attachment_id"),
            p["filename"].alias("filename"),
            p["size"].alias("size"),
        )

    parts = F.coalesce(F.col("payload.parts"), F.array())
    nodes = F.concat(
        F.transform(parts, part),
        F.flatten(F.transform(parts, lambda p: F.transform(F.coalesce(p["parts"], F.array()), part))),
    )
    exploded = distinct_messages(mail).select("message_id", F.explode(nodes).alias("p")).select("message_id", "p.*")
    named = exploded.where(
        F.col("filename").isNotNull() & (F.col("filename") != "") & F.col("attachment_id").isNotNull()
    )
    ext = F.lower(F.substring_index(F.col("filename"), ".", -1))
    return named.select(
        "message_id", "part_id", "attachment_id", "filename", ext.alias("extension"),
        F.col("size").cast("bigint").alias("size"),
    ).where(F.col("extension").isin(*SUPPORTED_EXTENSIONS, *WARNED_EXTENSIONS)).withColumn(
        "supported", F.col("extension").isin(*SUPPORTED_EXTENSIONS)
    )
