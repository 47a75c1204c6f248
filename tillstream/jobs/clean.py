"""The main job: stream legitimate transactions from a topic into report files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import money
from tillstream.functions.moments import utc_midnight
from tillstream.layouts import REPORT, REPORT_BY_MONTH, Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import REPORT_INPUTS, to_report
from tillstream.plans.scratch import materialize, scratch_path
from tillstream.plans.shaping import AUTO, FileCount, join_lookup
from tillstream.schema import CARD_KEYS, DEFAULT_RATE
from tillstream.sources.files import read_folder
from tillstream.sources.report import ReportFolder
from tillstream.sources.tables import load_topic, load_transactions
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming import progress
from tillstream.streaming.replay import (
    drain,
    create_empty_topic,
    replay_and_stop,
    create_run_paths,
    split_by_time,
)
from tillstream.streaming.writers import (
    AVAILABLE_NOW,
    append_stream,
    append_stream_by_batch,
)

REPORT_INTERVAL = "5 seconds"


def clean_messages(
    messages: DataFrame,
    rate: float = DEFAULT_RATE,
    keep_unlabelled: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Transform JSON messages with underscore-separated keys into report rows, in one pass without a shuffle.

    Transactions have no unique key, so duplicate messages produce duplicate rows.
    """
    transactions = decode_json(messages, REPORT_INPUTS)
    return to_report(keep_legitimate(transactions, keep_unlabelled), rate, exact)


def start_clean_transactions(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = REPORT_INTERVAL,
    start: str = EARLIEST,
    rate: float = DEFAULT_RATE,
    keep_unlabelled: bool = False,
    exact: bool = False,
    layout: Layout = REPORT,
    files: FileCount | None = None,
    rebuildable: bool = False,
) -> StreamingQuery:
    """Append legitimate transactions to the report directory, with amounts in local currency.

    The job does not fail on data loss in the topic. A `rebuildable` report is written without
    Spark's manifest, so that `jobs.backfill` can overwrite individual year partitions.
    """
    messages = progress.observe_consumed(
        source.stream(spark, checkpoint, start, tolerate_loss=True)
    )
    report = progress.observe_written(
        clean_messages(messages, rate, keep_unlabelled, exact)
    )
    append = append_stream_by_batch if rebuildable else append_stream
    return append(report, output, layout, checkpoint, trigger, files)


def clean_transactions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job over the stored messages and read its report back."""
    return read_folder(
        spark, drain(start_clean_transactions, spark, load_topic(sf_dir)), REPORT
    )


def clean_transactions_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job with output partitioned by year and month, and read the report back."""
    output = drain(
        start_clean_transactions,
        spark,
        load_topic(sf_dir),
        layout=REPORT_BY_MONTH,
        files=AUTO,
    )
    return read_folder(spark, output, REPORT_BY_MONTH)


def clean_transactions_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job three times with the same checkpoint; `run_no` identifies the run that wrote each row.

    The first run processes messages sent before July 2022, the second processes the rest, and the third
    has no new input.
    """
    messages = load_topic(sf_dir).read(spark)
    before_cutoff = col("msg_ts") < lit(utc_midnight(2022, 7, 1))
    topic = create_empty_topic(spark)
    paths = create_run_paths(spark)

    file_snapshots = []
    for run_no, batch in enumerate(
        [messages.filter(before_cutoff), messages.filter(~before_cutoff), None], start=1
    ):
        if batch is not None:
            topic.append(batch)
        start_clean_transactions(
            spark, topic, *paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
        files = ReportFolder(spark, paths.output).committed_files()
        file_snapshots.append(
            materialize(files.withColumn("run_no", lit(run_no)), "files")
        )

    run_by_file = (
        reduce(DataFrame.union, file_snapshots)
        .groupBy("file_id")
        .agg(F.min("run_no").alias("run_no"))
    )
    report = read_folder(spark, paths.output, REPORT).withColumn(
        "file_id", col("_metadata.file_path")
    )
    return join_lookup(report, run_by_file, ["file_id"]).drop("file_id")


def stream_progress_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages through the main job on a processing-time trigger and return its progress log."""
    messages = load_topic(sf_dir).read(spark)
    topic = create_empty_topic(spark)
    log_path = scratch_path(spark, "progress")
    start_query = partial(
        start_clean_transactions,
        spark,
        topic,
        *create_run_paths(spark),
        trigger="100 milliseconds",
    )
    with progress.logged(spark, log_path, start_query) as query:
        replay_and_stop(query, topic, split_by_time(messages, 3))
    return progress.with_backlog(
        progress.read_progress(spark, log_path), messages.count()
    )


def report_keep_unlabelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report from the source table in batch mode, including transactions with no fraud label."""
    return to_report(
        keep_legitimate(load_transactions(spark, sf_dir), keep_unlabelled=True)
    )


def convert_amounts_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each amount in the source table to local currency, as both a 32-bit float and an exact decimal."""
    amount = col("amount")
    return load_transactions(spark, sf_dir).select(
        *CARD_KEYS,
        amount,
        money.strip_symbol(amount).alias("stripped"),
        money.report_amount(amount).alias("local_float"),
        money.exact_report_amount(amount).alias("local_exact"),
    )
