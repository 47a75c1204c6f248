"""Readers that load the stored Parquet tables from a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import FIELDS, REPORT_FIELDS, ddl, text_columns
from tillstream.sources.report import ReportTables
from tillstream.sources.topics import FolderTopic

UNDERSCORE_TOPIC = "txn_messages"
SPACED_TOPIC = "spaced_messages"
DELIMITED_TOPIC = "delimited_messages"
RECREATED_TOPIC = "recreated_messages"

TRANSACTION_SCHEMA = ddl(text_columns(FIELDS))
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
FILE_SCHEMA = (
    "file_id bigint, folder string, written_at timestamp, is_committed boolean"
)
RATE_SCHEMA = "rate_id bigint, rate_date date, rate bigint, published_at timestamp"


def _table_path(sf_dir: str, name: str) -> str:
    return f"{str(sf_dir).rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of transactions with all 15 fields as strings."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def load_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the `card_transactions` source table."""
    return read_transactions(spark, _table_path(sf_dir, "card_transactions"))


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of exchange rate quotes."""
    return spark.read.schema(RATE_SCHEMA).parquet(path)


def load_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the `exchange_rates` table."""
    return read_rates(spark, _table_path(sf_dir, "exchange_rates"))


def load_database_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load `loaded_report`, a snapshot of the database table after previous loads."""
    return spark.read.schema(ddl(text_columns(REPORT_FIELDS))).parquet(
        _table_path(sf_dir, "loaded_report")
    )


def load_topic(sf_dir: str, name: str = UNDERSCORE_TOPIC) -> FolderTopic:
    """Open a message table as a topic for streaming or batch reads."""
    return FolderTopic(_table_path(sf_dir, name))


def load_lines(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table that stores a directory of CSV files as one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(_table_path(sf_dir, name))


def stored_report(spark: SparkSession, sf_dir: str) -> ReportTables:
    """Load the report from the `report_files` and `report_lines` tables."""
    files = spark.read.schema(FILE_SCHEMA).parquet(_table_path(sf_dir, "report_files"))
    return ReportTables(files, load_lines(spark, sf_dir, "report_lines"))
