"""Build the merchant extract: six raw columns from each message in the spaced-key dialect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.layouts import MERCHANT_EXTRACT, MERCHANT_EXTRACT_BY_YEAR
from tillstream.operators.codec import decode_json
from tillstream.operators.projections import to_merchant_extract
from tillstream.plans.shaping import AUTO, FileCount
from tillstream.schema import MERCHANT_FIELDS, SPACED
from tillstream.sources.files import read_folder
from tillstream.sources.tables import SPACED_TOPIC, load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import DEFAULT_TRIGGER, append_stream


def extract_merchants(messages: DataFrame) -> DataFrame:
    """Return one extract row per message, including fraud. Malformed payloads produce six null columns."""
    return to_merchant_extract(decode_json(messages, MERCHANT_FIELDS, SPACED))


def start_merchant_extract(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
    files: FileCount = 1,
    by_year: bool = False,
) -> StreamingQuery:
    """Append the merchant extract to CSV files: unpartitioned with a header, or partitioned by year without one.

    `files` is the number of files per batch and output directory.
    """
    layout = MERCHANT_EXTRACT_BY_YEAR if by_year else MERCHANT_EXTRACT
    extract = extract_merchants(source.stream(spark, checkpoint, start))
    return append_stream(extract, output, layout, checkpoint, trigger, files)


def merchant_extract_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the extract over the stored spaced-key messages and read the output back."""
    output = drain(
        start_merchant_extract, spark, load_topic(sf_dir, SPACED_TOPIC), files=AUTO
    )
    return read_folder(spark, output, MERCHANT_EXTRACT)


def merchant_extract_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the extract over the stored spaced-key messages, partitioning by year, and read the output back."""
    output = drain(
        start_merchant_extract,
        spark,
        load_topic(sf_dir, SPACED_TOPIC),
        files=AUTO,
        by_year=True,
    )
    return read_folder(spark, output, MERCHANT_EXTRACT_BY_YEAR)
