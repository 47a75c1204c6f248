"""Decoding, column derivation, filtering and projection steps, each run in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tillstream.functions import moments, money
from tillstream.functions.text import decode_utf8
from tillstream.operators import codec, filters, projections
from tillstream.operators.filters import Period
from tillstream.schema import DATE_FIELDS, FIELDS, POSITION_KEYS, SPACED, UNDERSCORE
from tillstream.sources.tables import (
    DELIMITED_TOPIC,
    SPACED_TOPIC,
    load_topic,
    load_transactions,
)


def json_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each transaction to its published JSON payload, with underscore-separated keys."""
    payloads = codec.encode_json(load_transactions(spark, sf_dir), UNDERSCORE)
    return payloads.select(col("msg_value").cast("string").alias("payload"))


def payload_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each message's payload as UTF-8."""
    return (
        load_topic(sf_dir)
        .read(spark)
        .select(*POSITION_KEYS, decode_utf8(col("msg_value")).alias("payload"))
    )


def messages_with_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payload size in bytes for each message with a non-null payload."""
    messages = filters.keep_payloads(load_topic(sf_dir).read(spark))
    return messages.select(
        *POSITION_KEYS, octet_length("msg_value").alias("payload_bytes")
    )


def flattened_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each parsed payload into 15 columns named after their JSON keys."""
    parsed = codec.with_json_record(
        load_topic(sf_dir).read(spark), list(UNDERSCORE.keys.values())
    )
    return projections.flatten_struct(parsed.select(*POSITION_KEYS, "record"), "record")


def decoded_underscore_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the 15 fields of each message in the topic with underscore-separated keys."""
    return codec.decode_json(load_topic(sf_dir).read(spark)).select(
        *POSITION_KEYS, *FIELDS
    )


def decoded_spaced_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the 15 fields of each message in the topic with space-separated keys."""
    messages = load_topic(sf_dir, SPACED_TOPIC).read(spark)
    return codec.decode_json(messages, dialect=SPACED).select(*POSITION_KEYS, *FIELDS)


def decoded_delimited_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the 15 fields of each comma-separated message, dropping messages with fewer fields."""
    return codec.decode_delimited(
        load_topic(sf_dir, DELIMITED_TOPIC).read(spark)
    ).select(*POSITION_KEYS, *FIELDS)


def delimited_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comma-separated message's raw amount (no currency symbol) and its value as a double."""
    dollars = money.parse_double(col("amount")).alias("dollars")
    return decoded_delimited_messages(spark, sf_dir).select(
        *POSITION_KEYS, "amount", dollars
    )


def report_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction's date parts and its formatted report date."""
    report_date = moments.format_report_date(
        col("txn_day"), col("txn_month"), col("txn_year")
    )
    return load_transactions(spark, sf_dir).select(
        *DATE_FIELDS, report_date.alias("transaction_date")
    )


def report_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction's raw time and its formatted report time."""
    report_time = moments.time_with_seconds(col("txn_time"))
    return load_transactions(spark, sf_dir).select(
        "txn_time", report_time.alias("report_time")
    )


def _select_with_amount(
    spark: SparkSession, sf_dir: str, derived_column: Column
) -> DataFrame:
    return load_transactions(spark, sf_dir).select("amount", derived_column)


def amounts_without_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw amount with and without its first character."""
    return _select_with_amount(
        spark, sf_dir, money.strip_symbol(col("amount")).alias("stripped")
    )


def amounts_as_floats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw amount and its dollar value, parsed as a float as in the report."""
    return _select_with_amount(
        spark,
        sf_dir,
        money.parse_float(money.strip_symbol(col("amount"))).alias("dollars"),
    )


def amounts_in_local_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw amount and its report value in local currency."""
    return _select_with_amount(
        spark, sf_dir, money.report_amount(col("amount")).alias("local_amount")
    )


def stamped_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions with `created_date` set to a fixed run start of 1 February 2024."""
    return projections.with_created_date(
        load_transactions(spark, sf_dir), moments.utc_midnight(2024, 2, 1)
    )


def legitimate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions flagged as legitimate."""
    return filters.keep_legitimate(load_transactions(spark, sf_dir))


def non_fraud_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions not flagged as fraud."""
    return filters.drop_fraud(load_transactions(spark, sf_dir))


def fraudulent_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions flagged as fraud."""
    return filters.keep_fraud(load_transactions(spark, sf_dir))


def transactions_of_year(
    spark: SparkSession, sf_dir: str, year: int = 2022
) -> DataFrame:
    """Return the transactions for the given year."""
    return filters.keep_period(load_transactions(spark, sf_dir), Period(year))


def transactions_of_month(
    spark: SparkSession, sf_dir: str, year: int = 2023, month: int = 3
) -> DataFrame:
    """Return the transactions for the given month, with or without zero padding (`3` or `03`)."""
    return filters.keep_period(load_transactions(spark, sf_dir), Period(year, month))


def report_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every transaction to the report schema, regardless of its fraud flag."""
    return projections.to_report(load_transactions(spark, sf_dir))


def merchant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every transaction to the merchant extract schema."""
    return projections.to_merchant_extract(load_transactions(spark, sf_dir))


def columns_without_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every transaction with the fraud flag column dropped."""
    return projections.drop_fraud_flag(load_transactions(spark, sf_dir))
