"""Data profiling for the source table: column statistics and amount formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillstream.functions import money
from tillstream.functions.text import null_to_empty
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.sources.tables import load_transactions


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and padded counts, exact cardinality and most frequent value.

    All columns are profiled in a single scan. Every metric is derived from the value counts, which
    are partially aggregated before the shuffle.
    """
    unpivoted = table.unpivot([], table.columns, "column_name", "value")
    # A zero-count null placeholder gives every column an output row, even if the table is empty.
    placeholders = table.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(table.columns)), lit(None), lit(0)
    )
    value_counts = unpivoted.groupBy("column_name", "value").count().union(placeholders)
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value != "", struct((-count).alias("negated_count"), value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        count_if(value != "").alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
    )


def audit_amount_formats(transactions: DataFrame) -> DataFrame:
    """Summarize, per amount format, what the report loses or misparses by stripping the first character.

    A row is lost if its amount has an exact value but the report parses it as null, and doubtful in the
    reverse case. Amounts repeat often, so they are aggregated first and each distinct string is parsed once.
    """
    amount = col("amount")
    count = col("count")
    usd = col("usd")
    amount_counts = with_parsed(
        keep_legitimate(transactions).groupBy("amount").count(), "usd"
    )
    is_parsed_by_report = money.parse_float(money.strip_symbol(amount)).isNotNull()
    is_lost = usd.isNotNull() & ~is_parsed_by_report
    amount_format = regexp_replace(null_to_empty(amount), "[0-9]+", "9")
    return amount_counts.groupBy(amount_format.alias("shape")).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_lost, count).otherwise(0)).alias("lost_rows"),
        money.total(when(is_lost, usd * count)).alias("lost_usd"),
        F.sum(when(usd.isNull() & is_parsed_by_report, count).otherwise(0)).alias(
            "doubtful_rows"
        ),
    )


def profile_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the 15 columns of the source table."""
    return profile_columns(load_transactions(spark, sf_dir))


def amount_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the amount formats of the source table's legitimate transactions."""
    return audit_amount_formats(load_transactions(spark, sf_dir))
