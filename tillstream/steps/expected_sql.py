"""DuckDB SQL queries that define the expected output of each pipeline step."""

from tillstream.schema import FIELDS, MERCHANT_FIELDS, UNDERSCORE
from tillstream.sql_terms import (
    DELIMITED_MESSAGES,
    MESSAGES,
    REPORT_AMOUNT,
    REPORT_COLUMNS,
    REPORT_DATE,
    REPORT_DOLLARS,
    REPORT_TIME,
    SPACED_MESSAGES,
    select_list,
    trimmed_select_list,
    try_cast_number,
    try_cast_integer,
)

_FIELDS = select_list("{0}", FIELDS)
_POSITION = "msg_partition, msg_offset"
_KEYS_AND_VALUES = ", ".join(
    f"'{key}', {field}" for field, key in UNDERSCORE.keys.items()
)

JSON_PAYLOADS_SQL = (
    f"SELECT json_object({_KEYS_AND_VALUES})::VARCHAR AS payload FROM card_transactions"
)
PAYLOAD_TEXTS_SQL = f"SELECT {_POSITION}, payload FROM ({MESSAGES})"
MESSAGES_WITH_PAYLOAD_SQL = f"""
SELECT {_POSITION}, payload_bytes::INT AS payload_bytes FROM ({MESSAGES}) WHERE payload_bytes IS NOT NULL
"""
_FIELDS_AS_KEYS = ", ".join(
    f'{field} AS "{key}"' for field, key in UNDERSCORE.keys.items()
)
FLATTENED_PAYLOADS_SQL = f"SELECT {_POSITION}, {_FIELDS_AS_KEYS} FROM ({MESSAGES})"
UNDERSCORE_FIELDS_SQL = f"SELECT {_POSITION}, {_FIELDS} FROM ({MESSAGES})"
SPACED_FIELDS_SQL = f"SELECT {_POSITION}, {_FIELDS} FROM ({SPACED_MESSAGES})"
DELIMITED_FIELDS_SQL = f"SELECT {_POSITION}, {_FIELDS} FROM ({DELIMITED_MESSAGES})"
DELIMITED_AMOUNTS_SQL = f"""
SELECT {_POSITION}, amount, {try_cast_number("amount", "DOUBLE")} AS dollars FROM ({DELIMITED_MESSAGES})
"""

REPORT_DATES_SQL = f"SELECT txn_year, txn_month, txn_day, {REPORT_DATE} AS transaction_date FROM card_transactions"
REPORT_TIMES_SQL = (
    f"SELECT txn_time, {REPORT_TIME} AS report_time FROM card_transactions"
)
STRIPPED_AMOUNTS_SQL = (
    "SELECT amount, substr(amount, 2) AS stripped FROM card_transactions"
)
FLOAT_AMOUNTS_SQL = f"SELECT amount, {REPORT_DOLLARS} AS dollars FROM card_transactions"
LOCAL_AMOUNTS_SQL = (
    f"SELECT amount, {REPORT_AMOUNT} AS local_amount FROM card_transactions"
)
TIMESTAMPED_TRANSACTIONS_SQL = (
    "SELECT *, TIMESTAMP '2024-02-01' AS created_date FROM card_transactions"
)

ALL_TRANSACTIONS_SQL = f"SELECT {_FIELDS} FROM card_transactions"
LEGITIMATE_SQL = f"{ALL_TRANSACTIONS_SQL} WHERE is_fraud = 'No'"
NON_FRAUD_SQL = f"{ALL_TRANSACTIONS_SQL} WHERE is_fraud IS DISTINCT FROM 'Yes'"
FRAUDULENT_SQL = f"{ALL_TRANSACTIONS_SQL} WHERE is_fraud = 'Yes'"
ONE_YEAR_SQL = f"{ALL_TRANSACTIONS_SQL} WHERE {try_cast_integer('txn_year')} = 2022"
ONE_MONTH_SQL = f"{ALL_TRANSACTIONS_SQL} WHERE {try_cast_integer('txn_year')} = 2023 AND {try_cast_integer('txn_month')} = 3"
FIRST_TRANSACTIONS_SQL = (
    f"{ALL_TRANSACTIONS_SQL} ORDER BY {select_list('{0} NULLS FIRST', FIELDS)} LIMIT 20"
)

REPORT_COLUMNS_SQL = f"SELECT {REPORT_COLUMNS} FROM card_transactions"
MERCHANT_COLUMNS_SQL = (
    f"SELECT {select_list('{0}', MERCHANT_FIELDS)} FROM card_transactions"
)
COLUMNS_WITHOUT_FLAG_SQL = "SELECT * EXCLUDE (is_fraud) FROM card_transactions"

STREAMED_MESSAGES_SQL = f"SELECT {_POSITION}, msg_ts, payload FROM ({MESSAGES})"
TRIMMED_FIELDS_SQL = f"SELECT {trimmed_select_list(FIELDS)} FROM ({MESSAGES})"
UNTRIMMED_FIELDS_SQL = (
    f"""SELECT {select_list("nullif({0}, '') AS {0}", FIELDS)} FROM ({MESSAGES})"""
)
APPENDED_TRANSACTIONS_SQL = (
    f"""SELECT {select_list("nullif({0}, '') AS {0}", FIELDS)} FROM card_transactions"""
)
