"""Plain-SQL statements of the reconciliation queries, for checking the Spark plans.

Each constant is a standalone DuckDB query over the tables registered as
views under their own names. They state the results the straightforward way
(windows over whole groups, a recursive walk), which is fine for test-sized
tables and independent of how the Spark plans get there.
"""

# Price lines with empty supersessions read as NULL and prices at rest precision.
_LINES = """
lines AS (
    SELECT price_list_id, source_row_number, part_number, description,
           CAST(price AS DECIMAL(15,4)) AS price,
           NULLIF(supersession, '') AS supersession
    FROM price_lines
)"""

# One row per (list, part): the dearest line with the group's lowest supersession.
_PARTS = _LINES + """,
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY price_list_id, part_number
                              ORDER BY price DESC NULLS LAST,
                                       COALESCE(supersession, 'ZZZZZZ'),
                                       source_row_number) AS rn,
           min(supersession) OVER (PARTITION BY price_list_id, part_number) AS min_sup,
           count(*) OVER (PARTITION BY price_list_id, part_number) AS group_size
    FROM lines
),
parts AS (
    SELECT price_list_id, part_number, source_row_number, price AS original_price,
           min_sup AS supersession, description, CAST(group_size AS BIGINT) AS group_size
    FROM ranked WHERE rn = 1
)"""

# Every replacement walk, step by step, and the finished walks.
_WALKS = _PARTS + """,
walk(price_list_id, origin_part, path, next_part, price, circ) AS (
    SELECT price_list_id, part_number, [part_number], supersession, original_price, false
    FROM parts
    WHERE supersession IS NOT NULL AND supersession <> part_number
    UNION ALL
    SELECT w.price_list_id, w.origin_part, list_append(w.path, w.next_part), p.supersession,
           COALESCE(p.original_price, w.price), list_contains(w.path, w.next_part)
    FROM walk w
    LEFT JOIN parts p ON p.price_list_id = w.price_list_id AND p.part_number = w.next_part
    WHERE w.next_part IS NOT NULL AND NOT w.circ AND len(w.path) < 10
),
walks AS (
    SELECT price_list_id, origin_part, path[len(path)] AS terminal_part,
           CAST(len(path) AS BIGINT) AS chain_length, path AS chain_path,
           price AS effective_price, circ AS is_circular, next_part AS unresolved_supersession
    FROM walk
    WHERE next_part IS NULL OR circ OR len(path) >= 10
),
orphan_walks AS (
    SELECT w.* FROM walks w
    WHERE NOT w.is_circular
      AND NOT EXISTS (SELECT 1 FROM parts p
                      WHERE p.price_list_id = w.price_list_id AND p.part_number = w.terminal_part)
),
synth AS (
    SELECT price_list_id, terminal_part AS part_number,
           count(*) AS parent_count,
           max(effective_price) AS max_price,
           min(effective_price) AS min_price,
           first(origin_part ORDER BY effective_price DESC NULLS LAST, origin_part) AS price_source
    FROM orphan_walks
    GROUP BY price_list_id, terminal_part
)"""

# Reconciled rows: own rows with walk results, plus one synthetic row per missing terminal.
_RECONCILED = _WALKS + """,
own AS (
    SELECT p.price_list_id, p.part_number, p.source_row_number, p.original_price,
           CASE WHEN p.supersession IS NULL THEN p.original_price
                WHEN p.supersession = p.part_number THEN NULL
                WHEN w.is_circular THEN p.original_price
                ELSE COALESCE(s.max_price, w.effective_price) END AS effective_price,
           p.supersession,
           CAST(NULL AS VARCHAR) AS former_part_number,
           CASE WHEN p.supersession IS NOT NULL AND p.supersession <> p.part_number AND NOT w.is_circular
                THEN w.terminal_part END AS terminal_part_number,
           CASE WHEN p.supersession IS NOT NULL AND p.supersession <> p.part_number
                THEN w.chain_length ELSE 0 END AS supersession_chain_length,
           CASE WHEN p.supersession IS NOT NULL AND p.supersession <> p.part_number AND NOT w.is_circular
                     AND w.effective_price <> p.original_price
                THEN w.terminal_part END AS price_inherited_from,
           CASE WHEN p.supersession IS NULL THEN 'NO_SUPERSESSION'
                WHEN p.supersession = p.part_number THEN 'PENDING'
                WHEN w.is_circular THEN 'CIRCULAR_REF'
                ELSE 'OK' END AS reconciliation_status,
           false AS is_synthetic,
           p.description,
           w.chain_path
    FROM parts p
    LEFT JOIN walks w ON w.price_list_id = p.price_list_id AND w.origin_part = p.part_number
    LEFT JOIN synth s ON s.price_list_id = w.price_list_id AND s.part_number = w.terminal_part
),
reconciled AS (
    SELECT * FROM own
    UNION ALL
    SELECT price_list_id, part_number, CAST(NULL AS BIGINT), max_price, max_price, NULL,
           price_source, part_number, 0, price_source, 'OK', true, NULL, NULL
    FROM synth
)"""

_ERRORS = _RECONCILED + """,
dup_errors AS (
    SELECT price_list_id, part_number FROM lines
    GROUP BY price_list_id, part_number
    HAVING count(*) > 1
       AND (count(DISTINCT price) > 1
            OR count(DISTINCT supersession) + max(CASE WHEN supersession IS NULL THEN 1 ELSE 0 END) > 1)
),
errors AS (
    SELECT price_list_id, 'DUPLICATE_PART_NUMBER' AS error_type, part_number FROM dup_errors
    UNION ALL
    SELECT price_list_id, 'CIRCULAR_SUPERSESSION', origin_part FROM walks WHERE is_circular
    UNION ALL
    SELECT price_list_id, 'AMBIGUOUS_SYNTHETIC_PRICE', part_number FROM synth WHERE max_price <> min_price
)"""

STAGED_PRICE_LINES = """
SELECT price_list_id, source_row_number,
       sha256(concat_ws('|', price_list_id, CAST(source_row_number AS VARCHAR))) AS item_id,
       supplier_name, brand, location, currency, part_number,
       NULLIF(description, '') AS description,
       NULLIF(former_part_number, '') AS former_part_number,
       NULLIF(supersession, '') AS supersession,
       CAST(price AS DECIMAL(15,4)) AS original_price,
       CAST(NULL AS DECIMAL(15,4)) AS effective_price,
       CAST(0 AS BIGINT) AS supersession_chain_length,
       'PENDING' AS reconciliation_status,
       false AS is_synthetic
FROM price_lines
"""

DEDUPLICATED_PARTS = "WITH " + _PARTS + "\nSELECT * FROM parts"

DUPLICATE_PART_ERRORS = "WITH " + _LINES + """
SELECT price_list_id, part_number, 'DUPLICATE_PART_NUMBER' AS error_type,
       CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
       CAST(count(DISTINCT supersession) + max(CASE WHEN supersession IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_supersessions,
       max(price) AS resolved_price,
       min(supersession) AS resolved_supersession,
       list({'price': price, 'supersession': supersession}
            ORDER BY price DESC NULLS LAST, supersession ASC NULLS LAST) AS variants
FROM lines
GROUP BY price_list_id, part_number
HAVING count(*) > 1
   AND (count(DISTINCT price) > 1
        OR count(DISTINCT supersession) + max(CASE WHEN supersession IS NULL THEN 1 ELSE 0 END) > 1)
"""

REPLACEMENT_WALKS = "WITH RECURSIVE " + _WALKS + "\nSELECT * FROM walks"

CIRCULAR_WALK_ERRORS = "WITH RECURSIVE " + _WALKS + """
SELECT price_list_id, origin_part AS part_number, 'CIRCULAR_SUPERSESSION' AS error_type,
       'Circular chain: ' || array_to_string(chain_path, ' → ') AS error_message,
       chain_path AS path, chain_length AS depth
FROM walks WHERE is_circular
"""

AMBIGUOUS_SYNTHETIC_PRICES = "WITH RECURSIVE " + _WALKS + """,
top_parents AS (
    SELECT price_list_id, terminal_part AS part_number,
           list({'origin_part': origin_part, 'effective_price': effective_price}
                ORDER BY effective_price DESC NULLS LAST, origin_part) AS parents
    FROM orphan_walks
    GROUP BY price_list_id, terminal_part
)
SELECT s.price_list_id, s.part_number, 'AMBIGUOUS_SYNTHETIC_PRICE' AS error_type,
       CAST(s.parent_count AS BIGINT) AS parent_count, s.min_price, s.max_price, s.price_source,
       t.parents[1:10] AS parent_parts
FROM synth s JOIN top_parents t USING (price_list_id, part_number)
WHERE s.max_price <> s.min_price
"""

RECONCILED_PRICE_LISTS = "WITH RECURSIVE " + _RECONCILED + """
SELECT price_list_id, part_number, original_price, effective_price, supersession, former_part_number,
       terminal_part_number, CAST(supersession_chain_length AS BIGINT) AS supersession_chain_length,
       price_inherited_from, reconciliation_status, is_synthetic, description
FROM reconciled
"""

LIST_COUNTERS = "WITH RECURSIVE " + _RECONCILED + """,
counts AS (
    SELECT price_list_id,
           count(*) AS total_items,
           count(*) FILTER (WHERE reconciliation_status IN ('OK', 'NO_SUPERSESSION')) AS reconciled_items,
           count(*) FILTER (WHERE reconciliation_status = 'CIRCULAR_REF') AS items_with_errors,
           count(*) FILTER (WHERE is_synthetic) AS synthetic_items_added
    FROM reconciled GROUP BY price_list_id
),
dups AS (
    SELECT price_list_id,
           count(*) FILTER (WHERE group_size > 1) AS duplicates_found,
           sum(group_size - 1) AS duplicates_removed
    FROM parts GROUP BY price_list_id
)
SELECT c.price_list_id, l.supplier, l.brand,
       CAST(total_items AS BIGINT) AS total_items, CAST(reconciled_items AS BIGINT) AS reconciled_items,
       CAST(items_with_errors AS BIGINT) AS items_with_errors,
       CAST(synthetic_items_added AS BIGINT) AS synthetic_items_added,
       CAST(COALESCE(duplicates_found, 0) AS BIGINT) AS duplicates_found,
       CAST(COALESCE(duplicates_removed, 0) AS BIGINT) AS duplicates_removed,
       'COMPLETED' AS reconciliation_status
FROM counts c
LEFT JOIN dups d USING (price_list_id)
LEFT JOIN price_lists l USING (price_list_id)
"""

INHERITED_PRICE_AUDIT = "WITH RECURSIVE " + _RECONCILED + """
SELECT price_list_id, part_number, original_price, effective_price, price_inherited_from,
       chain_path AS supersession_chain, CAST(len(chain_path) AS BIGINT) AS chain_length
FROM reconciled
WHERE NOT is_synthetic AND reconciliation_status = 'OK'
  AND effective_price IS DISTINCT FROM original_price
"""

CIRCULAR_PARTS_BY_UPLOAD = "WITH RECURSIVE " + _RECONCILED + """
SELECT r.price_list_id, l.supplier, l.brand, l.valid_from_date, l.upload_timestamp,
       r.part_number, r.supersession, r.original_price,
       CAST(r.supersession_chain_length AS BIGINT) AS supersession_chain_length
FROM reconciled r JOIN price_lists l USING (price_list_id)
WHERE r.reconciliation_status = 'CIRCULAR_REF'
ORDER BY l.upload_timestamp DESC, r.price_list_id, r.part_number
"""

LIST_ITEMS_IN_EXPORT_ORDER = "WITH RECURSIVE " + _RECONCILED + """
SELECT price_list_id, source_row_number, part_number, original_price, effective_price, supersession,
       reconciliation_status, is_synthetic
FROM reconciled
ORDER BY price_list_id, source_row_number ASC NULLS FIRST, part_number
"""

UNRECONCILED_ITEMS = "WITH RECURSIVE " + _RECONCILED + """
SELECT r.price_list_id, r.part_number, r.reconciliation_status, r.supersession, r.original_price,
       CASE WHEN w.is_circular THEN 'Circular chain: ' || array_to_string(w.chain_path, ' → ') END
           AS error_message
FROM reconciled r
LEFT JOIN walks w ON w.price_list_id = r.price_list_id AND w.origin_part = r.part_number
WHERE r.reconciliation_status NOT IN ('OK', 'NO_SUPERSESSION')
"""

ERRORS_WITH_LIST_CONTEXT = "WITH RECURSIVE " + _ERRORS + """
SELECT e.price_list_id, l.price_list_seq, l.supplier, l.brand, l.source_filename, l.valid_from_date,
       e.error_type, e.part_number, false AS is_resolved
FROM errors e JOIN price_lists l USING (price_list_id)
ORDER BY l.price_list_seq, e.error_type, e.part_number
"""

RECENT_ERROR_DIGEST = "WITH RECURSIVE " + _ERRORS + """,
recent AS (
    SELECT e.* FROM errors e JOIN price_lists l USING (price_list_id)
    WHERE l.upload_timestamp > (SELECT max(upload_timestamp) FROM price_lists) - INTERVAL 24 HOURS
)
SELECT error_type, CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT price_list_id) AS BIGINT) AS lists,
       (list_sort(list_distinct(list(part_number))))[1:10] AS examples
FROM recent GROUP BY error_type
"""

MOST_QUOTED_PART_HISTORY = """
WITH top AS (
    SELECT part_number FROM price_lines GROUP BY part_number
    ORDER BY count(*) DESC, part_number LIMIT 1
)
SELECT p.part_number, p.price_list_id, p.source_row_number, l.price_list_seq, l.supplier, l.brand,
       l.currency, l.valid_from_date, CAST(p.price AS DECIMAL(15,4)) AS price
FROM price_lines p JOIN top USING (part_number) JOIN price_lists l USING (price_list_id)
ORDER BY l.valid_from_date DESC, l.price_list_seq, p.source_row_number
"""

EXPORT_MANIFEST = "WITH RECURSIVE " + _RECONCILED + """,
counts AS (SELECT price_list_id, CAST(count(*) AS BIGINT) AS rows FROM reconciled GROUP BY price_list_id),
dest AS (SELECT brand, arg_min(destination, ord) AS destination FROM brand_rules GROUP BY brand),
named AS (
    SELECT l.price_list_id, l.price_list_seq,
           regexp_replace(upper(l.brand), '[^A-Z0-9_]', '', 'g') || '_'
           || regexp_replace(upper(l.supplier), '[^A-Z0-9]', '', 'g') || '_'
           || regexp_replace(upper(l.currency), '[^A-Z0-9]', '', 'g') || '_'
           || regexp_replace(upper(l.location), '[^A-Z0-9]', '', 'g') || '_'
           || upper(strftime(l.valid_from_date, '%b')) || strftime(l.valid_from_date, '%d') || '_'
           || strftime(l.valid_from_date, '%Y') || '.csv' AS export_name,
           d.destination, c.rows
    FROM price_lists l JOIN counts c USING (price_list_id) LEFT JOIN dest d ON d.brand = l.brand
)
SELECT price_list_id, export_name, destination, rows,
       CAST(row_number() OVER (PARTITION BY destination, export_name ORDER BY price_list_seq) AS BIGINT) AS version,
       lead(price_list_seq) OVER (PARTITION BY destination, export_name ORDER BY price_list_seq) IS NOT NULL
           AS archived
FROM named
"""
