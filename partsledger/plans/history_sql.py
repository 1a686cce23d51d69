"""Plain-SQL statements of the price-history queries, for checking the Spark plans.

The merge is stated as a recursive walk over each key's events in ledger
order: row ``i`` of the walk is the key's state after its ``i``-th list. It is
the literal reading of "lists merge one at a time", independent of the
per-key fold the Spark plan uses.
"""

from partsledger.plans.reconciliation_sql import _RECONCILED

_FOLD = _RECONCILED + """,
events AS (
    SELECT l.supplier, l.brand, l.currency, r.part_number, r.price_list_id, l.price_list_seq,
           l.valid_from_date, l.location, r.description, r.original_price, r.effective_price, r.supersession,
           (r.effective_price IS NULL OR r.effective_price = 0) AS unpriced,
           row_number() OVER (PARTITION BY l.supplier, l.brand, l.currency, r.part_number
                              ORDER BY l.price_list_seq) AS i
    FROM reconciled r JOIN price_lists l USING (price_list_id)
),
fold(supplier, brand, currency, part_number, i, price_list_id, price_list_seq, valid_from_date, action,
     s_versions, s_has, s_date, s_avail, s_orig, s_eff, s_sup, s_seq,
     s_seen_date, s_seen_seq, s_seen_loc, s_seen_desc, e_orig, e_eff, unpriced) AS (
    SELECT supplier, brand, currency, part_number, i, price_list_id, price_list_seq, valid_from_date,
           CASE WHEN unpriced THEN 'INSERT_UNAVAILABLE' ELSE 'INSERT_ACTIVE' END,
           [valid_from_date], true, valid_from_date, NOT unpriced,
           CASE WHEN NOT unpriced THEN original_price END,
           CASE WHEN NOT unpriced THEN effective_price END,
           supersession, price_list_seq,
           valid_from_date, price_list_seq, location, description, original_price, effective_price, unpriced
    FROM events WHERE i = 1
    UNION ALL
    SELECT supplier, brand, currency, part_number, i, price_list_id, price_list_seq, valid_from_date, act,
           CASE WHEN act IN ('SKIP_DUPLICATE', 'UPDATE_LAST_SEEN') THEN s_versions
                ELSE list_append(s_versions, valid_from_date) END,
           true,
           CASE WHEN makes THEN valid_from_date ELSE s_date END,
           CASE WHEN makes THEN NOT unpriced ELSE s_avail END,
           CASE WHEN makes THEN (CASE WHEN NOT unpriced THEN original_price END) ELSE s_orig END,
           CASE WHEN makes THEN (CASE WHEN NOT unpriced THEN effective_price END) ELSE s_eff END,
           CASE WHEN makes THEN COALESCE(supersession, s_sup) ELSE s_sup END,
           CASE WHEN makes THEN price_list_seq ELSE s_seq END,
           CASE WHEN makes THEN valid_from_date
                WHEN act = 'UPDATE_LAST_SEEN' THEN greatest(s_seen_date, valid_from_date)
                ELSE s_seen_date END,
           CASE WHEN makes OR act = 'UPDATE_LAST_SEEN' THEN price_list_seq ELSE s_seen_seq END,
           CASE WHEN makes OR act = 'UPDATE_LAST_SEEN' THEN location ELSE s_seen_loc END,
           CASE WHEN makes THEN description
                WHEN act = 'UPDATE_LAST_SEEN' THEN COALESCE(description, s_seen_desc)
                ELSE s_seen_desc END,
           original_price, effective_price, unpriced
    FROM (
        SELECT x.*, act IN ('INSERT_ACTIVE', 'INSERT_UNAVAILABLE',
                            'CLOSE_AND_INSERT_ACTIVE', 'CLOSE_AND_INSERT_UNAVAILABLE') AS makes
        FROM (
            SELECT e.supplier, e.brand, e.currency, e.part_number, e.i, e.price_list_id, e.price_list_seq,
                   e.valid_from_date, e.location, e.description, e.original_price, e.effective_price,
                   e.supersession, e.unpriced,
                   f.s_versions, f.s_has, f.s_date, f.s_avail, f.s_orig, f.s_eff, f.s_sup, f.s_seq,
                   f.s_seen_date, f.s_seen_seq, f.s_seen_loc, f.s_seen_desc,
                   CASE WHEN list_contains(f.s_versions, e.valid_from_date) THEN 'SKIP_DUPLICATE'
                        WHEN e.valid_from_date < f.s_date THEN
                             CASE WHEN e.unpriced THEN 'INSERT_HISTORICAL_UNAVAILABLE' ELSE 'INSERT_HISTORICAL' END
                        WHEN e.unpriced THEN
                             CASE WHEN NOT f.s_avail THEN 'UPDATE_LAST_SEEN' ELSE 'CLOSE_AND_INSERT_UNAVAILABLE' END
                        WHEN e.original_price IS DISTINCT FROM f.s_orig
                             OR e.effective_price IS DISTINCT FROM f.s_eff THEN 'CLOSE_AND_INSERT_ACTIVE'
                        WHEN e.supersession IS NOT NULL AND e.supersession IS DISTINCT FROM f.s_sup
                             THEN 'CLOSE_AND_INSERT_ACTIVE'
                        ELSE 'UPDATE_LAST_SEEN' END AS act
            FROM fold f
            JOIN events e ON e.supplier = f.supplier AND e.brand = f.brand AND e.currency = f.currency
                         AND e.part_number = f.part_number AND e.i = f.i + 1
        ) x
    ) y
),
final_state AS (
    SELECT * FROM fold
    QUALIFY row_number() OVER (PARTITION BY supplier, brand, currency, part_number ORDER BY i DESC) = 1
),
current AS (
    SELECT supplier, brand, part_number, currency,
           CASE WHEN s_avail THEN 'ACTIVE' ELSE 'UNAVAILABLE' END AS status,
           s_date AS valid_from, s_orig AS original_price, s_eff AS effective_price, s_sup AS supersession,
           s_seen_date AS last_seen_date, CAST(s_seen_seq AS BIGINT) AS last_seen_price_list_seq,
           s_seen_loc AS location, s_seen_desc AS description, s_seq AS current_seq
    FROM final_state
),
versions AS (
    SELECT f.supplier, f.brand, f.currency, f.part_number, f.valid_from_date AS valid_from, f.price_list_seq,
           CASE WHEN f.unpriced THEN NULL ELSE f.e_orig END AS original_price,
           CASE WHEN f.unpriced THEN NULL ELSE f.e_eff END AS effective_price,
           NOT f.unpriced AS available,
           COALESCE(c.status, 'HISTORY') AS status
    FROM fold f
    LEFT JOIN current c ON c.supplier = f.supplier AND c.brand = f.brand AND c.currency = f.currency
                       AND c.part_number = f.part_number AND c.current_seq = f.price_list_seq
    WHERE f.action NOT IN ('SKIP_DUPLICATE', 'UPDATE_LAST_SEEN')
)"""

MERGE_ACTIONS_IN_LEDGER_ORDER = "WITH RECURSIVE " + _FOLD + """
SELECT price_list_id, CAST(price_list_seq AS BIGINT) AS price_list_seq, supplier, brand, currency,
       part_number, valid_from_date, action
FROM fold
"""

CURRENT_SNAPSHOT = "WITH RECURSIVE " + _FOLD + """
SELECT supplier, brand, part_number, currency, status, valid_from, original_price, effective_price,
       supersession, last_seen_date, last_seen_price_list_seq, location, description
FROM current
"""

ACTION_COUNTS_PER_LIST = "WITH RECURSIVE " + _FOLD + """
SELECT price_list_id, CAST(price_list_seq AS BIGINT) AS price_list_seq, action, CAST(count(*) AS BIGINT) AS rows
FROM fold GROUP BY price_list_id, price_list_seq, action
"""

PRICES_ON_2025_06_30 = "WITH RECURSIVE " + _FOLD + """
SELECT supplier, brand, part_number, currency, valid_from, original_price, effective_price, available
FROM versions
WHERE valid_from <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY supplier, brand, part_number, currency ORDER BY valid_from DESC) = 1
"""

NEWEST_INCOMING_PER_KEY = "WITH RECURSIVE " + _RECONCILED + """
SELECT l.supplier, l.brand, l.currency, r.part_number, r.price_list_id, l.valid_from_date,
       r.original_price, r.effective_price, r.supersession
FROM reconciled r JOIN price_lists l USING (price_list_id)
QUALIFY row_number() OVER (PARTITION BY l.supplier, l.brand, l.currency, r.part_number
                           ORDER BY l.valid_from_date DESC, l.price_list_seq DESC) = 1
"""

ACTIVE_PRICES_WITH_LISTS = "WITH RECURSIVE " + _FOLD + """
SELECT c.supplier, c.brand, c.part_number, c.currency, c.original_price, c.effective_price, c.valid_from,
       c.last_seen_date, f.source_filename AS first_source_filename,
       f.source_email_subject AS first_email_subject,
       s.source_filename AS last_source_filename, s.upload_timestamp AS last_upload_timestamp
FROM current c
LEFT JOIN price_lists f ON f.price_list_seq = c.current_seq
LEFT JOIN price_lists s ON s.price_list_seq = c.last_seen_price_list_seq
WHERE c.status = 'ACTIVE'
"""

SNAPSHOT_WITH_LAST_LIST = "WITH RECURSIVE " + _FOLD + """
SELECT c.supplier, c.brand, c.part_number, c.currency, c.status, c.original_price, c.effective_price,
       c.valid_from, c.last_seen_date, s.source_filename, s.source_email_date, s.upload_timestamp
FROM current c
LEFT JOIN price_lists s ON s.price_list_seq = c.last_seen_price_list_seq
"""

SUPPLIER_BRAND_CURRENCY_SUMMARY = "WITH RECURSIVE " + _FOLD + """,
by_group AS (
    SELECT v.supplier, v.brand, v.currency,
           count(*) AS total_versions,
           count(*) FILTER (WHERE v.status = 'ACTIVE') AS active_count,
           count(*) FILTER (WHERE v.status = 'UNAVAILABLE') AS unavailable_count,
           count(*) FILTER (WHERE v.status = 'HISTORY') AS history_count,
           count(DISTINCT v.part_number) AS distinct_parts,
           min(v.effective_price) FILTER (WHERE v.status = 'ACTIVE') AS min_active_price,
           max(v.effective_price) FILTER (WHERE v.status = 'ACTIVE') AS max_active_price,
           avg(CAST(v.effective_price AS DOUBLE)) FILTER (WHERE v.status = 'ACTIVE') AS avg_active_price,
           max(l.upload_timestamp) AS latest_upload,
           max(l.source_email_date) AS latest_email_date
    FROM versions v LEFT JOIN price_lists l ON l.price_list_seq = v.price_list_seq
    GROUP BY v.supplier, v.brand, v.currency
),
lists AS (
    SELECT supplier, brand, currency, count(DISTINCT last_seen_price_list_seq) AS distinct_lists
    FROM current GROUP BY supplier, brand, currency
)
SELECT g.supplier, g.brand, g.currency,
       CAST(total_versions AS BIGINT) AS total_versions, CAST(active_count AS BIGINT) AS active_count,
       CAST(unavailable_count AS BIGINT) AS unavailable_count, CAST(history_count AS BIGINT) AS history_count,
       CAST(distinct_parts AS BIGINT) AS distinct_parts,
       min_active_price, max_active_price, avg_active_price, latest_upload, latest_email_date,
       CAST(COALESCE(distinct_lists, 0) AS BIGINT) AS distinct_lists
FROM by_group g LEFT JOIN lists USING (supplier, brand, currency)
"""

ORBITA_VELTA_ACTIVE_PRICES = "WITH RECURSIVE " + _FOLD + """
SELECT part_number, currency, effective_price, original_price, valid_from, last_seen_date
FROM current
WHERE supplier = 'ORBITA MOTOR' AND brand = 'VELTA' AND status = 'ACTIVE'
ORDER BY part_number, currency
"""

CROSS_SUPPLIER_SPREAD = "WITH RECURSIVE " + _FOLD + """
SELECT brand, part_number, currency, CAST(count(DISTINCT supplier) AS BIGINT) AS suppliers,
       min(effective_price) AS min_price, max(effective_price) AS max_price,
       first(supplier ORDER BY effective_price, supplier) AS cheapest_supplier
FROM current WHERE status = 'ACTIVE'
GROUP BY brand, part_number, currency
HAVING count(DISTINCT supplier) >= 2
"""
