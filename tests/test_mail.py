"""Mail, rule-table and quote queries against plain SQL, plus cases built in the test."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F
from partsledger.plans import mail as plans
from partsledger.plans import mail_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (plans.scan_messages, sql.FLATTENED_MESSAGES),
    (plans.explode_attachments, sql.PRICE_FILE_ATTACHMENTS),
    (plans.currency_options, sql.TERM_CURRENCIES),
    (plans.validate_rule_data, sql.RULE_VIOLATIONS),
    (plans.normalize_quote_parts, sql.STANDARD_QUOTE_PARTS),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, statement):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, statement)


def _body(spark, rows):
    return spark.createDataFrame(rows, "message_id string, body string")


def test_base64url_without_padding(spark):
    text = "Prices valid from 04/01/2023 — ok?"
    encoded = base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    from partsledger.sources.mail import decode_base64url

    row = spark.createDataFrame([(encoded,)], "b string").select(decode_base64url(F.col("b")).alias("t")).first()
    assert row.t == text


def _suppliers(spark):
    # Supplier rules made up for the test.
    return spark.createDataFrame(
        [
            (1, "ACME", ["acme.example"], ["boss@other.example"], ["Acme"], 14),
            (2, "BOLTCO", ["boltco.example"], [], ["BOLTCO"], None),
            (3, "LATER", ["acme.example"], [], [], 60),
        ],
        "ord int, supplier string, domains array<string>, addresses array<string>, hint_words array<string>, "
        "default_expiry_days int",
    )
