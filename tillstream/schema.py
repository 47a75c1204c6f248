"""The transaction schema and its field name mappings for messages and files."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# The 15 fields in wire order: column name, underscore JSON key, spaced JSON key.
_FIELD_NAMES = (
    ("user_id", "User", "User"),
    ("card", "Card", "Card"),
    ("txn_year", "Year", "Year"),
    ("txn_month", "Month", "Month"),
    ("txn_day", "Day", "Day"),
    ("txn_time", "Time", "Time"),
    ("amount", "Amount", "Amount"),
    ("use_chip", "Use_Chip", "Use chip"),
    ("merchant_name", "Merchant_Name", "Merchant Name"),
    ("merchant_city", "Merchant_City", "Merchant City"),
    ("merchant_state", "Merchant_State", "Merchant State"),
    ("zip", "Zip", "Zip"),
    ("mcc", "MCC", "MCC"),
    ("errors", "Errors", "Errors?"),
    ("is_fraud", "Is_Fraud?", "Is Fraud?"),
)

# Maps each report column to its name in report files and in the database.
REPORT_TITLES = {
    "transaction_date": "Transaction_Date",
    "txn_year": "Year",
    "txn_month": "Month",
    "txn_time": "Time",
    "amount": "Amount",
    "merchant_city": "Merchant_City",
    "merchant_state": "Merchant_State",
    "is_fraud": "Is_Fraud?",
}

FIELDS = tuple(names[0] for names in _FIELD_NAMES)
REPORT_FIELDS = tuple(REPORT_TITLES)
MERCHANT_FIELDS = (
    "txn_year",
    "txn_month",
    "amount",
    "merchant_name",
    "merchant_city",
    "errors",
)
UNLABELLED_FIELDS = FIELDS[:-1]
DATE_FIELDS = ("txn_year", "txn_month", "txn_day")
MOMENT_FIELDS = (*DATE_FIELDS, "txn_time")
CARD_KEYS = ("user_id", "card")
POSITION_KEYS = ("msg_partition", "msg_offset")

# The two fraud flag values, and the sentinel city for online purchases.
FRAUD = "Yes"
LEGITIMATE = "No"
ONLINE_CITY = "ONLINE"

# Units of local currency per US dollar.
DEFAULT_RATE = 24000


@dataclass(frozen=True)
class Dialect:
    """A named mapping from transaction fields to JSON keys."""

    name: str
    keys: Mapping[str, str]


UNDERSCORE = Dialect("underscore", {field: key for field, key, _ in _FIELD_NAMES})
SPACED = Dialect("spaced", {field: key for field, _, key in _FIELD_NAMES})
DIALECTS = {dialect.name: dialect for dialect in (UNDERSCORE, SPACED)}

POSITION_COLUMNS = dict.fromkeys(POSITION_KEYS, "bigint")
MESSAGE_COLUMNS = POSITION_COLUMNS | {
    "msg_ts": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_headers": "array<struct<key: string, value: binary>>",
}


def text_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


def ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
