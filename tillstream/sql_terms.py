"""DuckDB SQL equivalents of the library's expressions, shared by each package's `expected_sql` module.

Those modules define the expected output of the Spark jobs using plain joins and window functions.
The tests run them against the same tables, registered as views with the same names.
"""

from collections.abc import Iterable

from tillstream.schema import SPACED, UNDERSCORE, Dialect


def select_list(template: str, columns: Iterable[str]) -> str:
    """Build a select list by substituting each column name for `{0}` in the template."""
    return ", ".join(template.replace("{0}", column) for column in columns)


def csv_trim(expr: str) -> str:
    """Return SQL that mimics a Spark CSV round trip: trim the string and convert empty to null."""
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def trimmed_select_list(columns: Iterable[str]) -> str:
    """Build a select list that applies `csv_trim` to each column."""
    return select_list(csv_trim("{0}") + " AS {0}", columns)


def try_cast_number(expr: str, data_type: str) -> str:
    """Return SQL that casts a string to the given numeric type, or null if invalid."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def try_cast_integer(expr: str) -> str:
    """Return SQL that casts a string to an integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({expr} AS INT) END"


def try_make_date(year: str, month: str, day: str) -> str:
    """Return SQL that builds a date from year, month and day strings, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({year}, '[0-9]{{4}}') AND {year} >= '1900'
        AND regexp_full_match({month}, '[0-9]{{1,2}}') AND regexp_full_match({day}, '[0-9]{{1,2}}')
        THEN TRY_CAST({year} || '-' || {month} || '-' || {day} AS DATE) END"""


def with_parsed_columns(query: str) -> str:
    """Wrap a query to add the parsed `usd`, `txn_date` and `moment` columns."""
    amount_pattern = r"([0-9]{1,9}|[0-9]{1,3}(,[0-9]{3}){1,2})\.[0-9]{2}"
    unsigned_amount = (
        "TRY_CAST(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(18,2))"
    )
    return rf"""
    SELECT *,
        CASE WHEN regexp_full_match(amount, ' *\${amount_pattern} *') THEN {unsigned_amount}
             WHEN regexp_full_match(amount, ' *(\$-{amount_pattern}|-\${amount_pattern}|\(\${amount_pattern}\)) *')
             THEN -{unsigned_amount} END AS usd,
        {try_make_date("txn_year", "txn_month", "txn_day")} AS txn_date,
        CASE WHEN regexp_full_match(txn_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
             THEN txn_date + TRY_CAST(txn_time || ':00' AS TIME) END AS moment
    FROM ({query})"""


# Patterns for one well-formed, hex-encoded UTF-8 character.
_UTF8_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_UTF8_CHARACTER = f"[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_BYTE}|E[0-9A-F]{_UTF8_CONTINUATION_BYTE * 2}|F[0-4]{_UTF8_CONTINUATION_BYTE * 3}"


def select_payloads(table: str) -> str:
    """Return a query for each message's `payload` text and `record` (null unless it is a single JSON object)."""
    return f"""
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS record
    FROM (
        SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts,
            octet_length(msg_value) AS payload_bytes,
            coalesce(valid_text, array_to_string([
                coalesce(try(decode(unhex(piece))), chr(65533))
                FOR piece IN regexp_extract_all(hex(if(valid_text IS NULL, msg_value, NULL)), '{_UTF8_CHARACTER}|..')
            ], '')) AS payload
        FROM (SELECT *, try(decode(msg_value)) AS valid_text FROM {table})
    )"""


def json_value(key: str) -> str:
    """Return SQL that extracts the value of `key` from `record` as a string."""
    return f"""json_extract_string(record, '$."{key}"')"""


def decode_messages(table: str, dialect: Dialect) -> str:
    """Return a query that decodes the 15 fields of each payload and adds the parsed columns."""
    fields = ", ".join(
        f"{json_value(key)} AS {field}" for field, key in dialect.keys.items()
    )
    return with_parsed_columns(f"SELECT *, {fields} FROM ({select_payloads(table)})")


def _split_csv_line(quoted_pattern: str, unescape_expr: str) -> str:
    """Return SQL that splits `line_text` into values, given how to match and unescape quoted ones."""
    return f"""[
        CASE WHEN piece LIKE '"%"' THEN {unescape_expr} ELSE piece END
        FOR piece IN regexp_extract_all(line_text || ',', '({quoted_pattern}|[^,]*),', 1)
        IF line_text <> ''
    ]"""


EXPORT_VALUES = _split_csv_line('"(?:[^"]|"")*"', """replace(piece[2:-2], '""', '"')""")
_REPORT_VALUES = _split_csv_line(
    r'"(?:[^"\\]|\\.)*"', r"""regexp_replace(piece[2:-2], '\\(["\\])', '\1', 'g')"""
)

TRANSACTIONS = with_parsed_columns("FROM card_transactions")
MESSAGES = decode_messages("txn_messages", UNDERSCORE)
SPACED_MESSAGES = decode_messages("spaced_messages", SPACED)
HAS_CARD = "user_id <> '' AND card <> ''"

DELIMITED_MESSAGES = f"""
SELECT *, {", ".join(f"pieces[{index}] AS {field}" for index, field in enumerate(UNDERSCORE.keys, start=1))}
FROM (SELECT *, string_split(payload, ',') AS pieces FROM ({select_payloads("delimited_messages")}))
WHERE len(pieces) >= 15"""

EXPORT_RECORDS = f"""
SELECT file_id, line_no, field_names,
    [line_values[len(field_names) + 1 - list_position(list_reverse(field_names), name)]
     FOR name IN field_names] AS field_values
FROM (SELECT *, {EXPORT_VALUES} AS line_values FROM export_lines WHERE line_no > 1 AND line_text <> '')
JOIN (SELECT file_id, {EXPORT_VALUES} AS field_names FROM export_lines WHERE line_no = 1) USING (file_id)"""

_EXPORTED_FIELDS = (
    f"field_values[list_position(field_names, '{key}')] AS {field}"
    for field, key in UNDERSCORE.keys.items()
)
EXPORTED_TRANSACTIONS = f"SELECT {', '.join(_EXPORTED_FIELDS)} FROM ({EXPORT_RECORDS})"

REPORT_ROWS = f"""
WITH located AS (
    SELECT file_id, line_no, make_timestamp(epoch_us(written_at)) AS written_at, {_REPORT_VALUES} AS stored,
        [nullif(level, '__HIVE_DEFAULT_PARTITION__')
         FOR level IN regexp_extract_all(folder, '(?:Year|Month)=([^/]*)', 1)] AS period
    FROM report_lines JOIN report_files USING (file_id)
    WHERE is_committed AND line_no > 1 AND line_text <> ''
)
SELECT file_id, line_no, written_at, f[1] AS transaction_date, f[2] AS txn_year, f[3] AS txn_month,
    f[4] AS txn_time, f[5] AS amount, f[6] AS merchant_city, f[7] AS merchant_state, f[8] AS is_fraud
FROM (SELECT *, [nullif(field, '') FOR field IN stored[:1] || period || stored[2:]] AS f FROM located)"""

FEED_ROWS = f"""
SELECT f[1] AS is_fraud, f[2] AS txn_year, f[3] AS txn_month, f[4] AS transaction_date, f[5] AS txn_time,
    f[6] AS merchant_name, f[7] AS merchant_city, {try_cast_number("f[8]", "DOUBLE")} AS amount
FROM (SELECT [nullif(field, '') FOR field IN {_REPORT_VALUES}] AS f FROM feed_lines WHERE line_text <> '')"""

REPORT_DATE = "concat_ws('/', txn_day, txn_month, txn_year)"
REPORT_TIME = "concat_ws(':', txn_time, '00')"
REPORT_DOLLARS = try_cast_number("substr(amount, 2)", "FLOAT")
REPORT_AMOUNT = f"{REPORT_DOLLARS} * 24000::FLOAT"
REPORT_COLUMNS = f"""{REPORT_DATE} AS transaction_date, txn_year, txn_month, {REPORT_TIME} AS txn_time,
    {REPORT_AMOUNT} AS amount, merchant_city, merchant_state, is_fraud"""
WRITTEN_REPORT_COLUMNS = f"""{csv_trim(REPORT_DATE)} AS transaction_date,
    {trimmed_select_list(["txn_year", "txn_month"])}, {csv_trim(REPORT_TIME)} AS txn_time,
    {REPORT_AMOUNT} AS amount, {trimmed_select_list(["merchant_city", "merchant_state", "is_fraud"])}"""


def total(amount: str, condition: str = "true") -> str:
    """Return SQL for an exact decimal sum over the rows matching `condition`, or 0 if there are none."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"
