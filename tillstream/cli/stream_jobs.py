"""CLI subcommands for the streaming jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.cli.options import Command
from tillstream.functions.text import decode_utf8
from tillstream.jobs import (
    archive,
    capture,
    clean,
    deduplicate,
    delimited,
    fraud_feed,
    merchant_extract,
    routing,
    topic_reset,
    unify,
)
from tillstream.jobs.consumers import CONSUMERS, ConsumerGroup
from tillstream.jobs.rates import start_rate_conversion
from tillstream.layouts import REPORT, REPORT_BY_MONTH
from tillstream.models.fraud_score import start_fraud_scoring
from tillstream.monitors import (
    after_fraud,
    alerts,
    heavy_merchants,
    lost_offsets,
    new_merchants,
    totals,
)
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import AUTO
from tillstream.schema import POSITION_KEYS
from tillstream.sinks.console import print_rows
from tillstream.sources.tables import read_rates, read_transactions
from tillstream.sources.topics import LATEST, Topic, open_topic
from tillstream.streaming.progress import logged
from tillstream.streaming.writers import print_stream

RUNNING_TABLES = {
    "daily-totals": totals.DAILY_TOTALS,
    "card-latest": totals.CARD_LATEST,
    "arrival-delays": totals.ARRIVAL_DELAYS,
    "reopened-periods": totals.REOPENED_PERIODS,
    "card-bursts": alerts.CARD_BURSTS,
    "fraud-episodes": alerts.FRAUD_EPISODES,
}

_STREAM_OPTIONS = ("source", "output", "checkpoint")


def _stream_command(
    start_job: Callable[..., StreamingQuery],
    *optional: str,
    required: Sequence[str] = _STREAM_OPTIONS,
    summary: str | None = None,
) -> Command:
    """Build a subcommand that starts a streaming query and awaits its termination."""

    def run(spark: SparkSession, progress_log: str | None = None, **settings) -> None:
        start_query = partial(start_job, spark, **settings)
        with (
            logged(spark, progress_log, start_query)
            if progress_log
            else nullcontext(start_query())
        ) as query:
            query.awaitTermination()

    return Command(
        run,
        required,
        ("trigger", *optional, "progress_log"),
        summary or start_job.__doc__,
    )


def _start_clean(
    spark: SparkSession,
    by_month: bool = False,
    rebuildable: bool = False,
    file_format: str = "csv",
    **settings,
) -> StreamingQuery:
    """Run the main job: append legitimate transactions to the report, in local currency."""
    layout = REPORT
    if by_month or rebuildable:
        layout = REPORT_BY_MONTH
        settings.setdefault("files", AUTO)
    layout = replace(layout, file_format=file_format)
    return clean.start_clean_transactions(
        spark, layout=layout, rebuildable=rebuildable, **settings
    )


def _parse_named_topics(pairs: Sequence[str]) -> dict[str, Topic]:
    return {
        name: open_topic(address)
        for name, address in (pair.split("=", 1) for pair in pairs)
    }


def _start_unify(
    spark: SparkSession,
    json_source: Sequence[str],
    delimited_source: Sequence[str] = (),
    **settings,
) -> StreamingQuery:
    """Merge topics of all wire formats into one transaction table."""
    return unify.start_unify(
        spark,
        _parse_named_topics(json_source),
        _parse_named_topics(delimited_source),
        **settings,
    )


def _start_conversion(spark: SparkSession, rates: str, **settings) -> StreamingQuery:
    """Convert legitimate transactions using the exchange rate on the transaction date."""
    return start_rate_conversion(spark, quotes=read_rates(spark, rates), **settings)


def _build_consumer_group(
    spark: SparkSession, source: Topic, consumer: Sequence[str] = (), **folders
) -> ConsumerGroup:
    return ConsumerGroup(
        spark,
        dict.fromkeys(CONSUMERS, source) | _parse_named_topics(consumer),
        **folders,
    )


def _run_consumers(
    spark: SparkSession, trigger: str | None = None, echo: bool = False, **settings
) -> None:
    """Run the archive, main and fraud feed jobs concurrently; if one fails, the others keep running."""
    queries = _build_consumer_group(spark, **settings).start_all(trigger, echo).values()
    with ThreadPoolExecutor(len(queries)) as pool:
        futures = [pool.submit(query.awaitTermination) for query in queries]
    for future in futures:
        future.result()


def _show_lags(spark: SparkSession, **settings) -> None:
    """Print the per-partition consumer lag of the archive, main and fraud feed jobs."""
    lags = _build_consumer_group(spark, **settings).lags()
    print(*lags.columns, sep="\t")
    print_rows(lags.orderBy("consumer", "msg_partition"))


def _start_first_visits(
    spark: SparkSession, transactions: str, **settings
) -> StreamingQuery:
    """Flag transactions whose merchant is not in the cardholder's transaction history."""
    return new_merchants.start_first_visits(
        spark, history=read_transactions(spark, transactions), **settings
    )


def _tail(spark: SparkSession, source: Topic, start: str = LATEST, **settings) -> None:
    """Print a topic's messages as they arrive."""
    checkpoint = scratch_path(spark, "tail")
    payload = decode_utf8(col("msg_value")).alias("payload")
    messages = source.stream(spark, checkpoint, start).select(*POSITION_KEYS, payload)
    print_stream(messages, checkpoint, **settings).awaitTermination()


_REPORT_OPTIONS = (
    "rate",
    "keep_unlabelled",
    "exact",
    "by_month",
    "rebuildable",
    "file_format",
    "files",
)

COMMANDS = {
    "clean": _stream_command(_start_clean, "start", *_REPORT_OPTIONS),
    "clean-across-resets": _stream_command(
        topic_reset.start_clean_across_resets, "rate"
    ),
    "merchant-extract": _stream_command(
        merchant_extract.start_merchant_extract, "start", "files", "by_year"
    ),
    "archive": _stream_command(archive.start_archive, "start", "echo"),
    "consumers": Command(
        _run_consumers, _STREAM_OPTIONS, ("consumer", "trigger", "echo")
    ),
    "consumer-lags": Command(_show_lags, _STREAM_OPTIONS, ("consumer",)),
    "convert": _stream_command(
        _start_conversion, "start", required=(*_STREAM_OPTIONS, "rates")
    ),
    "delimited": _stream_command(delimited.start_delimited_non_fraud, "start", "echo"),
    "fraud-feed": Command(
        fraud_feed.run_fraud_feed,
        (*_STREAM_OPTIONS, "compacted"),
        ("trigger", "start", "compact_seconds", "files"),
    ),
    "capture": _stream_command(capture.start_capture, "start", "dialect", "started_at"),
    "route": _stream_command(routing.start_routing, "start"),
    "quarantine": _stream_command(routing.start_quarantine, "start"),
    "unify": _stream_command(
        _start_unify,
        "delimited_source",
        required=("json_source", "output", "checkpoint"),
    ),
    "deduplicate": _stream_command(deduplicate.start_deduplication, "start"),
    "score": _stream_command(
        start_fraud_scoring, "start", required=(*_STREAM_OPTIONS, "model_path")
    ),
    "tail": Command(_tail, ("source",), ("trigger", "start", "rows_per_batch")),
    **{
        f"monitor-{name}": _stream_command(
            table.start, "start", summary=table.aggregate.__doc__
        )
        for name, table in RUNNING_TABLES.items()
    },
    "monitor-after-fraud": _stream_command(
        after_fraud.start_charges_after_fraud, "start", "days"
    ),
    "monitor-first-visits": _stream_command(
        _start_first_visits, "start", required=(*_STREAM_OPTIONS, "transactions")
    ),
    "monitor-heavy-merchants": _stream_command(
        heavy_merchants.start_heavy_merchants, "start"
    ),
    "monitor-lost-offsets": _stream_command(
        lost_offsets.start_offset_audit, "start", "fail_on_loss"
    ),
}
