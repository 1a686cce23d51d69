"""Mail intake and attribution queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.operators import attribution as A
from partsledger.operators import quotes as Q
from partsledger.operators import validity as V
from partsledger.operators.rules import validate_rule_data as check_rules
from partsledger.plans import files as files
from partsledger.plans import history as hist
from partsledger.session import materialize
from partsledger.sources import mail as M
from partsledger.sources.tables import read_table


def _mail(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mail_messages")


def _suppliers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "supplier_rules")


def _brands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_rules")


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.scan_messages(_mail(spark, root))


def explode_attachments(spark: SparkSession, root: str) -> DataFrame:
    return M.explode_attachments(_mail(spark, root))


def resolve_forwards(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_forwards(scan_messages(spark, root))


def attribute_suppliers(spark: SparkSession, root: str) -> DataFrame:
    messages = scan_messages(spark, root)
    return A.attribute_suppliers(messages, A.resolve_forwards(messages), _suppliers(spark, root))


def triage_messages(spark: SparkSession, root: str) -> DataFrame:
    messages = scan_messages(spark, root)
    attributed = A.attribute_suppliers(messages, A.resolve_forwards(messages), _suppliers(spark, root))
    return A.triage_messages(messages, attributed)


def triage_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.triage_counts(triage_messages(spark, root))


def attribute_brands(spark: SparkSession, root: str) -> DataFrame:
    messages = scan_messages(spark, root)
    suppliers = _suppliers(spark, root)
    attributed = A.attribute_suppliers(messages, A.resolve_forwards(messages), suppliers)
    return A.attribute_brands(explode_attachments(spark, root), messages, attributed, suppliers, _brands(spark, root))


def brand_mentions(spark: SparkSession, root: str) -> DataFrame:
    return A.brand_mentions(explode_attachments(spark, root), scan_messages(spark, root), _brands(spark, root))


def currency_options(spark: SparkSession, root: str) -> DataFrame:
    return A.currency_options(_suppliers(spark, root))


def validate_rule_data(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(_suppliers(spark, root), _brands(spark, root))


def normalize_quote_parts(spark: SparkSession, root: str) -> DataFrame:
    return Q.normalize_quote_parts(read_table(spark, root, "quote_requests"), _brands(spark, root))


def quote_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return Q.quote_price_lookup(normalize_quote_parts(spark, root), hist.current_prices(spark, root))


def _attribution(spark: SparkSession, root: str, layout: dict[str, DataFrame] | None = None, exported: DataFrame | None = None) -> dict[str, DataFrame]:
    """Messages, attachments, supplier, brand, currency and terms of every attachment of ``exported`` mail (by default all).

    Per-message attribution feeds brands, currencies and terms, so it is
    checkpointed once instead of being recomputed by each of them.
    """
    exported = _mail(spark, root) if exported is None else exported
    messages = materialize(M.scan_messages(exported))
    suppliers = _suppliers(spark, root)
    attachments = M.explode_attachments(exported)
    attributed = materialize(A.attribute_suppliers(messages, A.resolve_forwards(messages), suppliers))
    brands = materialize(A.attribute_brands(attachments, messages, attributed, suppliers, _brands(spark, root)))
    lay = layout if layout is not None else files._layout(spark, root)
    evidence = files.currency_evidence_of(spark, root, lay)
    currencies = A.attribute_currencies(
        attachments, messages, attributed, brands, A.currency_options(suppliers),
        evidence, read_table(spark, root, "currency_rules"),
    )
    terms = A.resolve_terms(attributed, brands, currencies, suppliers)
    return {"messages": messages, "attachments": attachments, "attributed": attributed, "brands": brands,
            "currencies": currencies, "terms": terms, "suppliers": suppliers}


def attribute_currencies(spark: SparkSession, root: str) -> DataFrame:
    return _attribution(spark, root)["currencies"]


def resolve_terms(spark: SparkSession, root: str) -> DataFrame:
    return _attribution(spark, root)["terms"]


# Day the past-expiry flag is judged against unless the caller gives one.
DEFAULT_VALIDITY_AS_OF = "2027-01-01"


def assign_validity(spark: SparkSession, root: str, as_of: str = DEFAULT_VALIDITY_AS_OF) -> DataFrame:
    messages = scan_messages(spark, root)
    suppliers = _suppliers(spark, root)
    attributed = A.attribute_suppliers(messages, A.resolve_forwards(messages), suppliers)
    return V.assign_validity(messages, attributed, suppliers, as_of)
