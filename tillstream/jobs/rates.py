"""Convert legitimate transactions at the exchange rate in effect on the transaction date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import MONEY_TYPE
from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.schema import DATE_FIELDS, DEFAULT_RATE, POSITION_COLUMNS
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_rates, load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import DEFAULT_TRIGGER, append_stream

_LOCAL_MONEY_TYPE = "decimal(38,2)"
CONVERTED_LAYOUT = Layout(
    POSITION_COLUMNS
    | {
        "txn_date": "date",
        "usd": MONEY_TYPE,
        "rate_date": "date",
        "rate": "bigint",
        "local_amount": _LOCAL_MONEY_TYPE,
    },
    "parquet",
)


def daily_rates(quotes: DataFrame) -> DataFrame:
    """Return the effective `rate_date` and `rate` for each `day` from the first valid quote to the last.

    The latest correction for each day is used, and days without a quote are forward-filled.
    """
    valid_quotes = quotes.filter(year("rate_date").between(1, 9999) & (col("rate") > 0))
    latest_quotes = valid_quotes.groupBy("rate_date").agg(
        max_by("rate", struct("published_at", "rate_id")).alias("rate")
    )
    end_date = coalesce(
        date_sub(lead("rate_date").over(Window.orderBy("rate_date")), 1), "rate_date"
    )
    return (
        latest_quotes.withColumn("until", end_date)
        .withColumn("day", explode(sequence("rate_date", "until")))
        .drop("until")
    )


def convert_at_daily_rates(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `txn_date`, `usd`, the effective quote and the exact `local_amount`; use `DEFAULT_RATE` if no quote applies.

    The rate table has one row per calendar day regardless of the number of quotes, so it is broadcast and the
    as-of join needs neither state nor a shuffle.
    """
    rates = materialize(daily_rates(quotes), "daily-rates")
    max_rate_date = lit(rates.agg(F.max("day")).first()[0]).cast("date")
    lookup_date = when(col("txn_date") > max_rate_date, max_rate_date).otherwise(
        col("txn_date")
    )
    joined = with_parsed(transactions, "txn_date", "usd").join(
        broadcast(rates), lookup_date == col("day"), "left"
    )
    rate = coalesce("rate", lit(DEFAULT_RATE))
    return joined.drop("day").withColumns(
        {"rate": rate, "local_amount": (col("usd") * rate).cast(_LOCAL_MONEY_TYPE)}
    )


def start_rate_conversion(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    quotes: DataFrame,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Append legitimate transactions converted at their daily rate. Quotes are read each time the query starts."""
    decoded = decode_json(
        source.stream(spark, checkpoint, start), [*DATE_FIELDS, "amount", "is_fraud"]
    )
    converted = convert_at_daily_rates(keep_legitimate(decoded), quotes)
    return append_stream(converted, output, CONVERTED_LAYOUT, checkpoint, trigger)


def stream_daily_rate_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the stored messages using the stored quotes and read the output back."""
    output = drain(
        start_rate_conversion,
        spark,
        load_topic(sf_dir),
        quotes=load_rates(spark, sf_dir),
    )
    return read_folder(spark, output, CONVERTED_LAYOUT)
