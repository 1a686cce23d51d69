"""Plain-SQL statements of the run-log reports, for checking the Spark plans."""

# Distinct lines, each parsed once: JSON objects give their members, other lines stay text.
_PARSED = """
raw AS (
    SELECT DISTINCT ON (log_id, line_no) log_id, CAST(line_no AS BIGINT) AS line_no, line
    FROM run_logs
),
parsed AS (
    SELECT log_id, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
                ELSE false END AS is_json
    FROM raw
),
parsed_json AS (
    SELECT log_id, line_no, line, is_json, CASE WHEN is_json THEN line END AS j FROM parsed
),
logs AS (
    SELECT log_id, line_no, line, j, is_json,
           timezone('UTC', TRY_CAST(j ->> '$.timestamp' AS TIMESTAMPTZ)) AS timestamp,
           CASE WHEN is_json THEN upper(j ->> '$.severity') ELSE 'UNKNOWN' END AS severity,
           CASE WHEN is_json THEN j ->> '$.message' ELSE line END AS message
    FROM parsed_json
)"""

PARSED_LOG_LINES = "WITH " + _PARSED + """,
members AS (
    SELECT log_id, line_no, unnest(json_keys(j)) AS k, j AS line
    FROM parsed_json WHERE is_json
),
kept AS (
    SELECT log_id, line_no, k,
           CASE WHEN json_type(line, '$."' || k || '"') = 'VARCHAR' THEN line ->> ('$."' || k || '"')
                ELSE CAST(line -> ('$."' || k || '"') AS VARCHAR) END AS v,
           json_type(line, '$."' || k || '"') AS t
    FROM members
    WHERE k NOT IN ('timestamp', 'severity', 'message')
),
field_maps AS (
    SELECT log_id, line_no, map_from_entries(list({'key': k, 'value': v})) AS fields
    FROM kept WHERE t <> 'NULL'
    GROUP BY log_id, line_no
)
SELECT l.log_id, l.line_no, l.timestamp, l.severity, l.message,
       COALESCE(f.fields, MAP {}::MAP(VARCHAR, VARCHAR)) AS fields, l.is_json
FROM logs l LEFT JOIN field_maps f USING (log_id, line_no)
"""

_CHANNELS = """,
channels AS (
    SELECT log_id, arg_min(j ->> '$.channel', line_no) AS channel
    FROM logs WHERE message = 'Run started'
    GROUP BY log_id
)"""

FILE_OUTCOMES = "WITH " + _PARSED + _CHANNELS + """
SELECT l.log_id, l.line_no, c.channel,
       l.j ->> '$.supplier' AS supplier, l.j ->> '$.brand' AS brand, l.j ->> '$.file' AS file,
       CASE WHEN l.is_json AND l.message = 'file_result' THEN
                CASE WHEN lower(l.j ->> '$.status') IN ('success', 'warning', 'failed')
                     THEN lower(l.j ->> '$.status') ELSE 'unknown' END
            ELSE 'undetected_supplier' END AS outcome
FROM logs l LEFT JOIN channels c USING (log_id)
WHERE (l.is_json AND l.message = 'file_result')
   OR (l.severity = 'WARNING' AND starts_with(l.message, 'Could not detect supplier'))
"""

RUN_FILE_TOTALS = "WITH " + _PARSED + _CHANNELS + """,
results AS (
    SELECT l.log_id, c.channel, lower(l.j ->> '$.status') AS status,
           COALESCE(TRY_CAST(l.j ->> '$.total_rows' AS BIGINT), 0) AS total_rows,
           COALESCE(TRY_CAST(l.j ->> '$.valid_rows' AS BIGINT), 0) AS valid_rows
    FROM logs l LEFT JOIN channels c USING (log_id)
    WHERE l.is_json AND l.message = 'file_result'
),
per_group AS (
    SELECT log_id, channel, false AS is_total, count(*) AS files,
           count(*) FILTER (WHERE status = 'success') AS success,
           count(*) FILTER (WHERE status = 'warning') AS warning,
           count(*) FILTER (WHERE status = 'failed') AS failed,
           sum(total_rows) AS total_rows, sum(valid_rows) AS valid_rows
    FROM results GROUP BY log_id, channel
    UNION ALL
    SELECT log_id, NULL, true, count(*),
           count(*) FILTER (WHERE status = 'success'),
           count(*) FILTER (WHERE status = 'warning'),
           count(*) FILTER (WHERE status = 'failed'),
           sum(total_rows), sum(valid_rows)
    FROM results GROUP BY log_id
)
SELECT log_id, channel, is_total, CAST(files AS BIGINT) AS files, CAST(success AS BIGINT) AS success,
       CAST(warning AS BIGINT) AS warning, CAST(failed AS BIGINT) AS failed,
       CAST(total_rows AS BIGINT) AS total_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       CASE WHEN failed > 0 THEN 'failed' WHEN warning > 0 THEN 'warning' ELSE 'success' END AS status
FROM per_group
"""

ISSUE_CONTEXT_BLOCKS = "WITH RECURSIVE " + _PARSED + """,
issues AS (
    SELECT log_id, line_no FROM logs
    WHERE severity IN ('ERROR', 'WARNING', 'CRITICAL') OR (NOT is_json AND starts_with(message, 'Traceback'))
),
next_open AS (
    SELECT a.log_id, a.line_no, min(b.line_no) AS nxt
    FROM issues a LEFT JOIN issues b ON b.log_id = a.log_id AND b.line_no > a.line_no + 10
    GROUP BY a.log_id, a.line_no
),
opens(log_id, block_start) AS (
    SELECT log_id, min(line_no) FROM issues GROUP BY log_id
    UNION ALL
    SELECT n.log_id, n.nxt FROM opens o
    JOIN next_open n ON n.log_id = o.log_id AND n.line_no = o.block_start
    WHERE n.nxt IS NOT NULL
)
SELECT o.log_id, o.block_start, l.line_no, l.line,
       (i.line_no IS NOT NULL) AS is_issue
FROM opens o
JOIN logs l ON l.log_id = o.log_id AND l.line_no BETWEEN o.block_start - 10 AND o.block_start + 10
LEFT JOIN issues i ON i.log_id = l.log_id AND i.line_no = l.line_no
"""

PUBLISHED_LINKS = "WITH " + _PARSED + """,
uploads AS (
    SELECT u.log_id, u.line_no, trim(substr(u.message, 13)) AS link,
           COALESCE(u.j ->> '$.file',
                    (SELECT p.j ->> '$.file' FROM logs p
                     WHERE p.log_id = u.log_id AND p.line_no BETWEEN u.line_no - 5 AND u.line_no - 1
                       AND p.j ->> '$.file' IS NOT NULL
                     ORDER BY p.line_no DESC LIMIT 1)) AS file,
           (SELECT p.j ->> '$.supplier' FROM logs p
            WHERE p.log_id = u.log_id AND p.line_no < u.line_no AND p.j ->> '$.supplier' IS NOT NULL
            ORDER BY p.line_no DESC LIMIT 1) AS supplier
    FROM logs u
    WHERE starts_with(u.message, 'Uploaded to ')
),
names AS (
    SELECT name, arg_min(brand, ord) AS brand FROM (
        SELECT ord, brand, translate(upper(brand), '- ', '__') AS name FROM brand_rules
        UNION ALL
        SELECT ord, brand, translate(upper(unnest(aliases)), '- ', '__') FROM brand_rules
    ) GROUP BY name
),
matched AS (
    SELECT u.log_id, u.line_no,
           arg_max(n.brand, length(n.name)) AS brand
    FROM uploads u JOIN names n ON starts_with(translate(upper(u.file), '- ', '__'), n.name)
    GROUP BY u.log_id, u.line_no
)
SELECT DISTINCT u.supplier, m.brand, u.link
FROM uploads u LEFT JOIN matched m USING (log_id, line_no)
"""

DAILY_RUN_SUMMARY = "WITH " + _PARSED + """,
outcomes AS (
    SELECT log_id, line_no, timestamp,
           CASE WHEN is_json AND message = 'file_result' THEN
                    CASE WHEN lower(j ->> '$.status') IN ('success', 'warning', 'failed')
                         THEN lower(j ->> '$.status') ELSE 'unknown' END
                ELSE 'undetected_supplier' END AS outcome,
           CASE WHEN is_json AND message = 'file_result'
                THEN COALESCE(TRY_CAST(j ->> '$.total_rows' AS BIGINT), 0) ELSE 0 END AS total_rows,
           CASE WHEN is_json AND message = 'file_result'
                THEN COALESCE(TRY_CAST(j ->> '$.valid_rows' AS BIGINT), 0) ELSE 0 END AS valid_rows
    FROM logs
    WHERE timestamp IS NOT NULL
      AND ((is_json AND message = 'file_result')
           OR (severity = 'WARNING' AND starts_with(message, 'Could not detect supplier')))
)
SELECT CAST(timestamp AS DATE) AS day, CAST(count(DISTINCT log_id) AS BIGINT) AS runs,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE outcome = 'success') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE outcome = 'warning') AS BIGINT) AS warning,
       CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'undetected_supplier') AS BIGINT) AS undetected,
       CAST(sum(total_rows) AS BIGINT) AS total_rows, CAST(sum(valid_rows) AS BIGINT) AS valid_rows
FROM outcomes GROUP BY CAST(timestamp AS DATE)
"""
