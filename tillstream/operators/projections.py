"""Output projections for transactions, and parsers that derive typed columns from their string fields."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillstream.functions import moments, money
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import (
    DEFAULT_RATE,
    MERCHANT_FIELDS,
    MOMENT_FIELDS,
    REPORT_FIELDS,
    UNLABELLED_FIELDS,
)

REPORT_INPUTS = (
    *MOMENT_FIELDS,
    "amount",
    "merchant_city",
    "merchant_state",
    "is_fraud",
)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select(
        *(
            f"{struct_col}.*" if column == struct_col else column
            for column in df.columns
        )
    )


def to_report(
    transactions: DataFrame, rate: float = DEFAULT_RATE, exact: bool = False
) -> DataFrame:
    """Select the eight report columns, converting the amount to local currency.

    The amount is a 32-bit float, or a decimal if `exact` is set.
    """
    convert_amount = money.exact_report_amount if exact else money.report_amount
    report_date = moments.format_report_date(
        col("txn_day"), col("txn_month"), col("txn_year")
    )
    derived_columns = {
        "transaction_date": report_date,
        "txn_time": moments.time_with_seconds(col("txn_time")),
        "amount": convert_amount(col("amount"), rate),
    }
    return transactions.withColumns(derived_columns).select(*REPORT_FIELDS)


def to_merchant_extract(transactions: DataFrame) -> DataFrame:
    """Select the six columns used for merchant metrics, without conversion."""
    return transactions.select(*MERCHANT_FIELDS)


def drop_fraud_flag(transactions: DataFrame) -> DataFrame:
    """Select the 14 fields other than the fraud flag."""
    return transactions.select(*UNLABELLED_FIELDS)


def with_created_date(df: DataFrame, started_at: datetime | None = None) -> DataFrame:
    """Add `created_date` as a literal fixed at call time; `current_timestamp` would change with each batch."""
    return df.withColumn("created_date", lit(started_at or datetime.now(timezone.utc)))


def _usd() -> Column:
    return money.usd(col("amount"))


def _date() -> Column:
    return moments.parse_date(col("txn_year"), col("txn_month"), col("txn_day"))


def _minute() -> Column:
    return moments.date_to_epoch_minute(_date()) + moments.minute_of_day(
        col("txn_time")
    )


def _moment() -> Column:
    return moments.epoch_minute_to_timestamp(_minute())


_FIELD_PARSERS = {"usd": _usd, "txn_date": _date, "minute": _minute, "moment": _moment}


def with_parsed(transactions: DataFrame, *names: str) -> DataFrame:
    """Add typed columns parsed from the string fields. Malformed input yields null.

    Supported names are `usd`, `txn_date`, `minute` (minutes since the Unix epoch) and `moment` (a timestamp).
    """
    return with_columns_evaluated_once(
        transactions, **{name: _FIELD_PARSERS[name]() for name in names}
    )
