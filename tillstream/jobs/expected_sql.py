"""DuckDB SQL queries that define the expected output of each job."""

from tillstream.schema import FIELDS, MERCHANT_FIELDS, REPORT_FIELDS, SPACED, UNDERSCORE
from tillstream.sql_terms import (
    DELIMITED_MESSAGES,
    EXPORT_RECORDS,
    EXPORTED_TRANSACTIONS,
    FEED_ROWS,
    HAS_CARD,
    MESSAGES,
    REPORT_AMOUNT,
    REPORT_COLUMNS,
    REPORT_ROWS,
    SPACED_MESSAGES,
    TRANSACTIONS,
    WRITTEN_REPORT_COLUMNS,
    decode_messages,
    select_list,
    trimmed_select_list,
    json_value,
    try_cast_number,
    select_payloads,
    csv_trim,
    try_cast_integer,
)

_FIELDS = select_list("{0}", FIELDS)
_REPORT_FIELDS = select_list("{0}", REPORT_FIELDS)

PUBLISHED_EXPORTS_SQL = f"""
SELECT *, '{{' || array_to_string([
    to_json(name) || ':' || coalesce(to_json(field_values[index]), 'null')
    FOR name, index IN field_names IF list_position(field_names, name) = index
], ',') || '}}' AS payload
FROM ({EXPORT_RECORDS})
"""

PUBLISHED_TABLE_SQL = " UNION ALL ".join(f"""SELECT '{dialect.name}' AS dialect,
        json_object({", ".join(f"'{key}', {field}" for field, key in dialect.keys.items())})::VARCHAR AS payload,
        {_FIELDS}
    FROM card_transactions""" for dialect in (UNDERSCORE, SPACED))

STREAMED_REPORT_SQL = (
    f"SELECT {WRITTEN_REPORT_COLUMNS} FROM ({MESSAGES}) WHERE is_fraud = 'No'"
)

REPORT_BY_RUN_SQL = f"""
SELECT {WRITTEN_REPORT_COLUMNS}, CASE WHEN msg_ts < TIMESTAMP '2022-07-01' THEN 1 ELSE 2 END AS run_no
FROM ({MESSAGES}) WHERE is_fraud = 'No'
"""

REBUILT_REPORT_SQL = f"""
SELECT {WRITTEN_REPORT_COLUMNS} FROM ({MESSAGES})
WHERE is_fraud = 'No' OR (is_fraud IS NULL AND {csv_trim("txn_year")} = '2022')
"""

REPORT_WITH_UNLABELLED_SQL = f"""
SELECT {REPORT_COLUMNS} FROM card_transactions WHERE is_fraud = 'No' OR is_fraud IS NULL
"""

EXACT_AMOUNTS_SQL = f"""
SELECT user_id, card, amount, substr(amount, 2) AS stripped, {REPORT_AMOUNT} AS local_float,
    TRY_CAST({try_cast_number("stripped", "DECIMAL(30,18)")} * 24000::DECIMAL(5,0) AS DECIMAL(18,2)) AS local_exact
FROM card_transactions
"""

LOADED_REPORT_SQL = (
    f"SELECT {_REPORT_FIELDS} FROM ({REPORT_ROWS}) WHERE txn_year <> '-1'"
)

LOADED_PERIODS_SQL = f"""
WITH report AS ({REPORT_ROWS})
SELECT 1 AS load_no, {_REPORT_FIELDS} FROM report WHERE {try_cast_integer("txn_year")} = 2021
UNION ALL
SELECT 2, {_REPORT_FIELDS} FROM report WHERE {try_cast_integer("txn_year")} = 2023 AND {try_cast_integer("txn_month")} = 3
"""

LOADED_INCREMENTS_SQL = f"""
SELECT file_id, line_no,
    CASE WHEN year(written_at) < 2022 THEN 1 WHEN year(written_at) < 2023 THEN 2 ELSE 3 END AS load_no,
    {_REPORT_FIELDS}
FROM ({REPORT_ROWS}) WHERE txn_year <> '-1'
"""

SEPTEMBERS_SQL = f"""
SELECT {_REPORT_FIELDS}, txn_month = '9' AS matches_as_text
FROM ({REPORT_ROWS}) WHERE txn_year <> '-1' AND {try_cast_integer("txn_month")} = 9
"""

REPORT_PREVIEW_SQL = f"""
SELECT file_id, line_no, {_REPORT_FIELDS} FROM ({REPORT_ROWS})
WHERE txn_year <> '-1' ORDER BY file_id, line_no LIMIT 20
"""

LOADED_EXPORTS_SQL = f"""
SELECT * FROM (SELECT {WRITTEN_REPORT_COLUMNS} FROM ({EXPORTED_TRANSACTIONS}) WHERE is_fraud = 'No')
WHERE txn_year <> '-1'
"""

MERCHANT_EXTRACT_SQL = (
    f"SELECT {trimmed_select_list(MERCHANT_FIELDS)} FROM ({SPACED_MESSAGES})"
)

ARCHIVE_LINES_SQL = rf"""
SELECT unnest(regexp_split_to_array(payload || chr(10), '\r\n|\r|\n')[:-2]) AS line_text
FROM ({select_payloads("txn_messages")})
"""

NON_FRAUD_RECORDS_SQL = f"""
SELECT {select_list("nullif({0}, '') AS {0}", FIELDS[:6])}, {try_cast_number("amount", "DOUBLE")} AS amount,
    {select_list("nullif({0}, '') AS {0}", FIELDS[7:14])}
FROM ({DELIMITED_MESSAGES}) WHERE is_fraud <> 'Yes'
"""

FRAUD_FEED_SQL = (
    f"SELECT {trimmed_select_list(FIELDS)} FROM ({MESSAGES}) WHERE is_fraud = 'Yes'"
)

COMPACT_FEED_SQL = f"""
SELECT {trimmed_select_list(["is_fraud", "txn_year", "txn_month", "transaction_date", "txn_time"])},
    {trimmed_select_list(["merchant_name", "merchant_city"])}, amount
FROM ({FEED_ROWS})
"""

COMPACT_REPORT_SQL = f"SELECT {trimmed_select_list(REPORT_FIELDS)} FROM ({REPORT_ROWS})"

STAMPED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, user_id, card, amount, TIMESTAMP '2024-02-01' AS created_date
FROM ({MESSAGES})
"""

MESSAGES_AFTER_BACKLOG_SQL = f"""
SELECT msg_partition, msg_offset, user_id, card, amount, is_fraud FROM ({MESSAGES})
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (msg_ts < TIMESTAMP '2023-01-01') OVER (PARTITION BY msg_partition), true
)
"""

ROUTES_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN record IS NULL THEN 'unreadable' WHEN is_fraud = 'No' THEN 'legitimate'
         WHEN is_fraud = 'Yes' THEN 'fraud' ELSE 'unlabelled' END AS route,
    user_id, amount, is_fraud
FROM ({MESSAGES})
"""

QUARANTINE_SQL = f"""
SELECT msg_partition, msg_offset, msg_ts,
    CASE WHEN payload_bytes IS NULL THEN 'null_payload'
         WHEN record IS NULL THEN 'not_json'
         WHEN NOT list_has_all(json_keys(record), {list(UNDERSCORE.keys.values())}) THEN 'missing_key'
         WHEN ({HAS_CARD}) IS NOT TRUE THEN 'bad_card'
         WHEN moment IS NULL THEN 'bad_moment'
         WHEN usd IS NULL THEN 'bad_amount'
         WHEN (is_fraud IN ('Yes', 'No')) IS NOT TRUE THEN 'bad_flag' END AS reason,
    payload_bytes
FROM ({MESSAGES}) WHERE reason IS NOT NULL
"""

_COALESCED_DIALECT_FIELDS = ", ".join(
    f"coalesce({json_value(UNDERSCORE.keys[field])}, {json_value(SPACED.keys[field])}, "
    f"{json_value('IsFraud') if field == 'is_fraud' else 'NULL'}) AS {field}"
    for field in FIELDS
)
UNIFIED_MESSAGES_SQL = f"""
SELECT topic, msg_partition, msg_offset, {_COALESCED_DIALECT_FIELDS}
FROM (
    SELECT 'txn_messages' AS topic, * FROM ({select_payloads("txn_messages")})
    UNION ALL SELECT 'spaced_messages', * FROM ({select_payloads("spaced_messages")})
)
WHERE record IS NOT NULL
UNION ALL
SELECT 'delimited_messages', msg_partition, msg_offset, {_FIELDS} FROM ({DELIMITED_MESSAGES}) WHERE len(pieces) = 15
"""

DISTINCT_TRANSACTIONS_SQL = (
    f"SELECT DISTINCT {_FIELDS} FROM ({MESSAGES}) WHERE record IS NOT NULL"
)

TYPED_TRANSACTIONS_SQL = f"""
SELECT nullif(user_id, '') AS user_id, nullif(card, '') AS card, moment, usd,
    (usd * 24000)::DECIMAL(18,2) AS local_amount, {select_list("nullif({0}, '') AS {0}", FIELDS[7:14])},
    CASE is_fraud WHEN 'Yes' THEN true WHEN 'No' THEN false END AS is_fraud
FROM ({TRANSACTIONS})
"""

REPORT_ACROSS_RESET_SQL = " UNION ALL ".join(
    f"SELECT {WRITTEN_REPORT_COLUMNS}, {generation} AS topic_life FROM ({decode_messages(topic, UNDERSCORE)}) WHERE is_fraud = 'No'"
    for generation, topic in enumerate(["txn_messages", "recreated_messages"], start=1)
)

DELIVERIES_SQL = f"""
SELECT file_id, count(line_no) AS records, count(*) FILTER (strlen(payload) <= 1000) AS delivered,
    records - delivered AS failed,
    coalesce(list(line_no ORDER BY line_no) FILTER (strlen(payload) > 1000), []) AS failed_lines
FROM (SELECT file_id FROM export_lines WHERE line_no = 1) LEFT JOIN ({PUBLISHED_EXPORTS_SQL}) USING (file_id)
GROUP BY file_id
"""

CONSUMER_LAGS_SQL = f"""
WITH messages AS (
    SELECT *, max(msg_offset) FILTER (msg_ts < TIMESTAMP '2023-01-01') OVER (PARTITION BY msg_partition) AS stop
    FROM ({MESSAGES})
), seen AS (
    SELECT *, snapshot_no = 2 OR consumer <> 'report' OR coalesce(msg_offset <= stop, false) AS is_read,
        CASE consumer WHEN 'archive' THEN payload_bytes IS NOT NULL
            WHEN 'report' THEN is_fraud = 'No' ELSE is_fraud = 'Yes' END AS is_kept
    FROM messages, (VALUES (1), (2)) s(snapshot_no), (VALUES ('archive'), ('report'), ('fraud_feed')) c(consumer)
)
SELECT snapshot_no, consumer, msg_partition, max(msg_offset) FILTER (is_read) AS last_offset,
    count(*) FILTER (is_read) AS consumed, count(*) FILTER (is_read AND is_kept) AS written,
    count(*) FILTER (NOT is_read) AS lag_messages
FROM seen GROUP BY ALL
"""

_PERIOD = "[coalesce(txn_year, ''), coalesce(txn_month, '')]"
REPAIRED_TABLE_SQL = f"""
WITH expected AS ({LOADED_REPORT_SQL}), loaded AS (SELECT {_REPORT_FIELDS} FROM loaded_report),
different AS ((FROM expected EXCEPT ALL FROM loaded) UNION ALL (FROM loaded EXCEPT ALL FROM expected))
SELECT *, {_PERIOD} IN (SELECT {_PERIOD} FROM different) AS reloaded FROM expected
"""

DAILY_CONVERSIONS_SQL = f"""
SELECT msg_partition, msg_offset, txn_date, usd, rate_date, coalesce(quote.rate, 24000) AS rate,
    usd::DECIMAL(38,2) * coalesce(quote.rate, 24000) AS local_amount
FROM ({MESSAGES}) LEFT JOIN LATERAL (
    SELECT rate_date, rate FROM exchange_rates WHERE rate > 0 AND rate_date <= txn_date
    ORDER BY rate_date DESC, published_at DESC, rate_id DESC LIMIT 1
) quote ON true
WHERE is_fraud = 'No'
"""

_DIMENSION_ATTRIBUTES = [
    "user_id",
    "card",
    "merchant_name",
    "mcc",
    "merchant_city",
    "merchant_state",
]
FACTS_WITHOUT_KEYS_SQL = f"""
SELECT CASE WHEN moment < TIMESTAMP '2023-01-01' THEN 1 ELSE 2 END AS load_no,
    {select_list("nullif({0}, '') AS {0}", _DIMENSION_ATTRIBUTES)}, moment, usd, (usd * 24000)::DECIMAL(18,2) AS local_amount
FROM ({TRANSACTIONS}) WHERE is_fraud = 'No'
"""
