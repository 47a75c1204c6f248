"""Write non-fraud records from the comma-delimited feed to headerless CSV, without the fraud flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import parse_double
from tillstream.layouts import NON_FRAUD
from tillstream.operators.codec import decode_delimited
from tillstream.operators.filters import drop_fraud
from tillstream.operators.projections import drop_fraud_flag
from tillstream.sources.files import read_folder
from tillstream.sources.tables import DELIMITED_TOPIC, load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import append_stream_by_batch


def non_fraud_records(messages: DataFrame) -> DataFrame:
    """Return the first 14 fields of each message not flagged as fraud. Invalid amounts become null."""
    non_fraud = drop_fraud_flag(drop_fraud(decode_delimited(messages)))
    return non_fraud.withColumn("amount", parse_double(col("amount")))


def start_delimited_non_fraud(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = "1 second",
    start: str = EARLIEST,
    echo: bool = False,
) -> StreamingQuery:
    """Append non-fraud comma-delimited messages to CSV files, leaving string fields unchanged."""
    records = non_fraud_records(source.stream(spark, checkpoint, start))
    return append_stream_by_batch(
        records, output, NON_FRAUD, checkpoint, trigger, echo=echo
    )


def delimited_non_fraud_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job over the stored comma-delimited messages and read the output back."""
    output = drain(
        start_delimited_non_fraud, spark, load_topic(sf_dir, DELIMITED_TOPIC)
    )
    return read_folder(spark, output, NON_FRAUD)
