"""DuckDB reference queries that produce the expected results of the data quality audits."""

from tillstream.schema import FIELDS, SPACED, UNDERSCORE
from tillstream.sql_terms import (
    EXPORT_VALUES,
    MESSAGES,
    REPORT_DOLLARS,
    REPORT_ROWS,
    TRANSACTIONS,
    json_value,
    select_payloads,
    total,
    csv_trim,
)

EXPORT_CHECKS_SQL = f"""
WITH files AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
        coalesce(list(len(fields)) FILTER (line_no > 1 AND line_text <> ''), []) AS widths
    FROM (SELECT *, {EXPORT_VALUES} AS fields FROM export_lines) GROUP BY 1
)
SELECT file_id,
    CASE WHEN list_has_all(names, {list(UNDERSCORE.keys.values())}) THEN 'underscore'
         WHEN list_has_all(names, {list(SPACED.keys.values())}) THEN 'spaced' ELSE 'unknown' END AS dialect,
    len(names)::INT AS header_fields, len(widths) AS records,
    len([width FOR width IN widths IF width < len(names)]) AS short_records,
    len([width FOR width IN widths IF width > len(names)]) AS long_records,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM files
"""

KEY_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, json_key, count(*) AS messages,
        count(*) FILTER (json_type(record, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) = 'NULL')
            AS null_values,
        min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, json_key IN {tuple(dialect.keys.values())} AS is_expected
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS json_key FROM ({select_payloads(topic)}))
    GROUP BY json_key"""
    for topic, dialect in (("txn_messages", UNDERSCORE), ("spaced_messages", SPACED))
)

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} = '') AS empty_count,
        count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded_count,
        count(DISTINCT nullif({name}, '')) AS distinct_count, max(length({name}))::INT AS max_length,
        first({name} ORDER BY uses DESC, {name}) FILTER ({name} <> '') AS top_value,
        coalesce(max(uses) FILTER ({name} <> ''), 0) AS top_count
    FROM (SELECT {name}, count(*) OVER (PARTITION BY {name}) AS uses FROM card_transactions)"""
    for name in FIELDS
)

AMOUNT_FORMATS_SQL = f"""
SELECT regexp_replace(coalesce(amount, ''), '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
    count(usd) FILTER (dollars IS NULL) AS lost_rows, {total("usd", "dollars IS NULL")} AS lost_usd,
    count(dollars) FILTER (usd IS NULL) AS doubtful_rows
FROM (SELECT *, {REPORT_DOLLARS} AS dollars FROM ({TRANSACTIONS}) WHERE is_fraud = 'No')
GROUP BY 1
"""

FOLDER_AUDIT_SQL = """
WITH sizes AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines FROM report_lines GROUP BY 1
)
SELECT folder, count(*) AS file_count, count(*) FILTER (NOT is_committed) AS uncommitted_files,
    count(*) FILTER (is_committed AND data_lines IS NULL) AS lost_files,
    count(*) FILTER (is_committed AND data_lines < 10) AS small_files,
    coalesce(sum(data_lines) FILTER (is_committed), 0)::BIGINT AS committed_rows,
    coalesce(sum(data_lines) FILTER (NOT is_committed), 0)::BIGINT AS leftover_rows,
    make_timestamp(epoch_us(max(written_at) FILTER (is_committed))) AS last_commit
FROM report_files LEFT JOIN sizes USING (file_id) GROUP BY 1
"""

MESSAGE_FATES_SQL = f"""
SELECT CASE WHEN record IS NULL THEN 'unreadable'
            WHEN is_fraud IS NULL AND {json_value("Is Fraud?")} IS NOT NULL THEN 'spaced_keys'
            WHEN is_fraud = 'Yes' THEN 'fraud'
            WHEN is_fraud IS DISTINCT FROM 'No' THEN 'unlabelled'
            WHEN coalesce({csv_trim("txn_year")}, '-1') = '-1' THEN 'undated'
            WHEN {REPORT_DOLLARS} IS NULL THEN 'reported_without_amount'
            ELSE 'reported' END AS fate,
    count(*) AS messages, {total("usd")} AS total_usd
FROM ({MESSAGES}) GROUP BY 1
"""

TABLE_AGAINST_REPORT_SQL = f"""
SELECT txn_year, txn_month, count(*) AS report_rows, count(*) FILTER (year(written_at) < 2023) AS table_rows,
    report_rows - table_rows AS missing_rows, 0::BIGINT AS surplus_rows
FROM ({REPORT_ROWS}) WHERE txn_year <> '-1' GROUP BY 1, 2
"""
