"""Plain-SQL statements of mail, rule and quote queries, for checking the Spark plans."""

_MESSAGES = """
msgs AS (
    SELECT DISTINCT ON (message_id) * FROM mail_messages
),
flat AS (
    SELECT message_id,
           (SELECT h.value FROM (SELECT unnest(payload.headers) AS h) WHERE lower(h.name) = 'from' LIMIT 1) AS from_raw,
           (SELECT h.value FROM (SELECT unnest(payload.headers) AS h) WHERE lower(h.name) = 'subject' LIMIT 1)
               AS subject,
           epoch_ms(TRY_CAST(internal_date AS BIGINT)) AS ts,
           list_filter(
               [{'mime': lower(payload.mime_type), 'data': payload.body_data}]
               || list_transform(COALESCE(payload.parts, []),
                                 lambda p: {'mime': lower(p.mime_type), 'data': p.body_data})
               || flatten(list_transform(COALESCE(payload.parts, []),
                                         lambda p: list_transform(COALESCE(p.parts, []),
                                                             lambda q: {'mime': lower(q.mime_type), 'data': q.body_data}))),
               lambda n: n.mime = 'text/plain' AND n.data IS NOT NULL)[1].data AS body64
    FROM msgs
),
scanned AS (
    SELECT message_id,
           lower(trim(CASE WHEN regexp_matches(from_raw, '<[^<>]*>')
                           THEN regexp_extract(from_raw, '.*<([^<>]*)>', 1) ELSE from_raw END)) AS from_address,
           subject, ts,
           CASE WHEN body64 IS NOT NULL THEN decode(from_base64(
               rpad(translate(body64, '-_', '+/'), CAST(ceil(length(body64) / 4) * 4 AS INTEGER), '=')))
           END AS body
    FROM flat
)"""

FLATTENED_MESSAGES = "WITH " + _MESSAGES + """
SELECT message_id, from_address,
       CASE WHEN contains(from_address, '@') THEN string_split(from_address, '@')[-1] END AS from_domain,
       subject, ts, body
FROM scanned
"""

PRICE_FILE_ATTACHMENTS = """
WITH msgs AS (SELECT DISTINCT ON (message_id) * FROM mail_messages),
nodes AS (
    SELECT message_id, unnest(
        list_transform(COALESCE(payload.parts, []),
                       lambda p: {'part_id': p.part_id, 'attachment_id': p.attachment_id, 'filename': p.filename,
                             'size': p.size})
        || flatten(list_transform(COALESCE(payload.parts, []),
                                  lambda p: list_transform(COALESCE(p.parts, []),
                                                      lambda q: {'part_id': q.part_id, 'attachment_id': q.attachment_id,
                                                            'filename': q.filename, 'size': q.size})))
    ) AS n
    FROM msgs
),
named AS (
    SELECT message_id, n.part_id, n.attachment_id, n.filename,
           lower(string_split(n.filename, '.')[-1]) AS extension, CAST(n.size AS BIGINT) AS size
    FROM nodes
    WHERE n.filename IS NOT NULL AND n.filename <> '' AND n.attachment_id IS NOT NULL
)
SELECT *, extension IN ('csv', 'xlsx', 'xlsb', 'xls') AS supported
FROM named WHERE extension IN ('csv', 'xlsx', 'xlsb', 'xls', 'pdf')
"""

TERM_CURRENCIES = """
WITH terms AS (
    SELECT ord, supplier, unnest(brand_terms) AS t, generate_subscripts(brand_terms, 1) AS pos
    FROM supplier_rules
),
keyed AS (
    SELECT ord, supplier, upper(t.brand) AS brand, pos,
           CASE WHEN trim(t.currency) <> '' THEN t.currency END AS currency
    FROM terms WHERE t.brand IS NOT NULL
),
firsts AS (
    SELECT ord, supplier, brand, currency, min(pos) AS pos FROM keyed WHERE currency IS NOT NULL
    GROUP BY ord, supplier, brand, currency
),
groups AS (SELECT DISTINCT ord, supplier, brand FROM keyed)
SELECT CAST(g.ord AS INTEGER) AS ord, g.supplier, g.brand,
       COALESCE((SELECT list(f.currency ORDER BY f.pos) FROM firsts f
                 WHERE f.ord = g.ord AND f.brand = g.brand), []) AS currencies,
       COALESCE((SELECT count(*) FROM firsts f WHERE f.ord = g.ord AND f.brand = g.brand), 0) > 1 AS ambiguous
FROM groups g
"""

RULE_VIOLATIONS = """
SELECT 'DUPLICATE_SUPPLIER' AS rule, supplier AS subject, CAST(count(*) AS BIGINT) AS count
FROM supplier_rules GROUP BY supplier HAVING count(*) > 1
UNION ALL
SELECT 'DUPLICATE_BRAND', brand, count(*) FROM brand_rules GROUP BY brand HAVING count(*) > 1
UNION ALL
SELECT 'DUPLICATE_ALIAS', alias, count(*) FROM (
    SELECT DISTINCT ord, lower(unnest(aliases)) AS alias FROM brand_rules
) GROUP BY alias HAVING count(*) > 1
UNION ALL
SELECT 'DUPLICATE_DOMAIN', domain, count(*) FROM (
    SELECT DISTINCT ord, lower(unnest(domains)) AS domain FROM supplier_rules
) GROUP BY domain HAVING count(*) > 1
UNION ALL
SELECT 'MISSING_SENDER', supplier, 1 FROM supplier_rules WHERE len(domains) = 0 AND len(addresses) = 0
UNION ALL
SELECT 'DISCOUNT_RANGE', supplier, 1 FROM supplier_rules WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL
SELECT 'BAD_LENGTH', brand, 1 FROM brand_rules WHERE min_part_length IS NULL OR min_part_length <= 0
"""

_RESOLVED_QUOTES = """
names AS (
    SELECT key, arg_min({'brand': brand, 'len': min_part_length}, tier * 1000000 + ord) AS r FROM (
        SELECT lower(trim(brand)) AS key, 0 AS tier, ord, brand, min_part_length FROM brand_rules
        UNION ALL
        SELECT lower(trim(unnest(aliases))), 1, ord, brand, min_part_length FROM brand_rules
    ) GROUP BY key
),
quotes AS (
    SELECT q.rfq_id, q.brand, n.r.brand AS resolved_brand, q.original_part_number,
           upper(regexp_replace(q.original_part_number, '[^A-Za-z0-9]', '', 'g')) AS cleaned,
           COALESCE(n.r.len, 10) AS width, CAST(q.quantity AS INTEGER) AS quantity
    FROM quote_requests q LEFT JOIN names n ON n.key = lower(trim(q.brand))
),
keyed AS (
    SELECT rfq_id, brand, resolved_brand, original_part_number,
           CASE WHEN cleaned = '' THEN '' ELSE lpad(cleaned, CAST(greatest(width, length(cleaned)) AS INTEGER), '0') END AS part_key,
           quantity
    FROM quotes
)"""

STANDARD_QUOTE_PARTS = "WITH " + _RESOLVED_QUOTES + "\nSELECT * FROM keyed"
