"""Typed transaction table with parsed timestamps, exact signed amounts and a boolean fraud flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year

from tillstream.functions.moments import utc_date
from tillstream.functions.money import MONEY_TYPE, exact_local_currency
from tillstream.functions.text import empty_to_null
from tillstream.layouts import Layout
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import AUTO
from tillstream.schema import CARD_KEYS, DEFAULT_RATE, FRAUD, LEGITIMATE, text_columns
from tillstream.sinks.files import replace_rows
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_transactions

_DETAIL_COLUMNS = (
    "use_chip",
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)
TYPED_TABLE = Layout(
    text_columns(CARD_KEYS)
    | {"moment": "timestamp", "usd": MONEY_TYPE, "local_amount": MONEY_TYPE}
    | text_columns(_DETAIL_COLUMNS)
    | {"is_fraud": "boolean", "year": "int", "month": "int"},
    "parquet",
    folders=("year", "month"),
)


def cast_transactions(transactions: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Cast transactions to the typed schema. Invalid values become null; no rows are dropped."""
    fraud_flag = col("is_fraud")
    txn_date = utc_date(col("moment"))
    typed_columns = {
        **{name: empty_to_null(col(name)) for name in (*CARD_KEYS, *_DETAIL_COLUMNS)},
        "local_amount": exact_local_currency(col("usd"), rate).try_cast(MONEY_TYPE),
        "is_fraud": when(fraud_flag.isin(FRAUD, LEGITIMATE), fraud_flag == FRAUD),
        "year": year(txn_date),
        "month": month(txn_date),
    }
    return (
        with_parsed(transactions, "moment", "usd")
        .withColumns(typed_columns)
        .select(*TYPED_TABLE.columns)
    )


def build_typed_table(
    transactions: DataFrame, target: str, rate: float = DEFAULT_RATE
) -> None:
    """Replace the target by the typed rows, in Parquet files by year and month."""
    replace_rows(cast_transactions(transactions, rate), target, TYPED_TABLE, files=AUTO)


def typed_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the typed table from the source table and read it back."""
    target = scratch_path(spark, "typed")
    build_typed_table(load_transactions(spark, sf_dir), target)
    return read_folder(spark, target, TYPED_TABLE).drop(*TYPED_TABLE.folders)
