"""Run the archive, report and fraud feed consumers concurrently on one topic and track their lag."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.moments import utc_midnight
from tillstream.jobs.archive import archive_lines
from tillstream.jobs.clean import REPORT_INTERVAL
from tillstream.jobs.fraud_feed import FEED_INTERVAL, fraud_messages
from tillstream.layouts import ARCHIVE, FRAUD_FEED, REPORT, Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_legitimate, keep_payloads
from tillstream.operators.projections import REPORT_INPUTS, to_report
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup
from tillstream.sinks.console import print_rows
from tillstream.sinks.files import COMMITTED_BATCHES, append_batch
from tillstream.sinks.folders import VersionedFolder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import (
    process_all_available,
    create_empty_topic,
    create_run_paths,
    split_at_offsets,
)
from tillstream.streaming.writers import (
    DEFAULT_TRIGGER,
    for_each_batch,
    require_matching_checkpoint,
)

_OFFSETS_SCHEMA = (
    "msg_partition bigint, last_offset bigint, consumed bigint, written bigint"
)


@dataclass(frozen=True)
class Consumer:
    """A consumer definition: `keep` filters messages and `shape` transforms them into output rows."""

    keep: Callable[[DataFrame], DataFrame]
    shape: Callable[[DataFrame], DataFrame]
    layout: Layout
    trigger: str


def _decode_legitimate_messages(messages: DataFrame) -> DataFrame:
    return keep_legitimate(decode_json(messages, REPORT_INPUTS))


CONSUMERS = {
    "archive": Consumer(keep_payloads, archive_lines, ARCHIVE, DEFAULT_TRIGGER),
    "report": Consumer(_decode_legitimate_messages, to_report, REPORT, REPORT_INTERVAL),
    "fraud_feed": Consumer(fraud_messages, lambda df: df, FRAUD_FEED, FEED_INTERVAL),
}


@dataclass(frozen=True)
class ConsumerGroup:
    """A set of named consumers, each with its own subdirectory under `output` and `checkpoint`.

    `sources` maps each consumer to its own `Topic`, so client settings can differ per consumer.
    """

    spark: SparkSession
    sources: Mapping[str, Topic]
    output: str
    checkpoint: str

    def start_all(
        self, trigger: str | None = None, echo: bool = False
    ) -> dict[str, StreamingQuery]:
        """Start every consumer. With `echo`, the archive prints each payload that it writes."""
        return {
            name: self.start(name, trigger, echo and name == "archive")
            for name in self.sources
        }

    def start(
        self, name: str, trigger: str | None = None, echo: bool = False
    ) -> StreamingQuery:
        """Start or resume one consumer. Per-partition offsets are committed after each batch is written."""
        consumer = CONSUMERS[name]
        output = f"{self.output}/{name}"
        checkpoint = f"{self.checkpoint}/{name}"
        require_matching_checkpoint(
            self.spark, f"{output}/{COMMITTED_BATCHES}", checkpoint
        )
        offset_store = self._versions(name)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            filtered = consumer.keep(batch)
            append_batch(consumer.shape(filtered), batch_id, output, consumer.layout)
            if echo:
                print_rows(consumer.shape(filtered))
            consumed = batch.select("msg_partition", "msg_offset", lit(1), lit(0))
            written = filtered.select("msg_partition", "msg_offset", lit(0), lit(1))
            progress = (
                _read_offsets(batch.sparkSession, offset_store.latest(before=batch_id))
                .union(consumed)
                .union(written)
            )
            totals = progress.groupBy("msg_partition").agg(
                F.max("last_offset"), F.sum("consumed"), F.sum("written")
            )
            offset_store.commit(batch_id, totals.toDF(*progress.columns).write.parquet)
            offset_store.expire()

        messages = self.sources[name].stream(self.spark, checkpoint)
        return for_each_batch(
            messages, process_batch, checkpoint, trigger or consumer.trigger
        )

    def lags(self) -> DataFrame:
        """Return the last offset, consumed and written counts, and message lag per consumer and partition."""

        def compute_lag(name: str) -> DataFrame:
            offsets = materialize(
                _read_offsets(self.spark, self._versions(name).latest()), "positions"
            )
            joined = join_lookup(
                self.sources[name].read(self.spark), offsets, ["msg_partition"], "left"
            )
            unread = joined.filter(
                "last_offset IS NULL OR msg_offset > last_offset"
            ).groupBy("msg_partition")
            partition_lag = offsets.join(
                unread.agg(count("*").alias("lag_messages")), "msg_partition", "full"
            )
            return partition_lag.select(lit(name).alias("consumer"), "*")

        return reduce(DataFrame.union, map(compute_lag, self.sources)).fillna(
            0, ["consumed", "written", "lag_messages"]
        )

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.checkpoint}/{name}/positions")


def _read_offsets(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.schema(_OFFSETS_SCHEMA).parquet(*filter(None, [path]))


def consumers_side_by_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot consumer lag after the report consumer is down for the 2023 messages, and again after it catches up."""
    backlog, new_messages = split_at_offsets(
        load_topic(sf_dir).read(spark), utc_midnight(2023, 1, 1)
    )
    topic = create_empty_topic(spark)
    group = ConsumerGroup(
        spark, dict.fromkeys(CONSUMERS, topic), *create_run_paths(spark)
    )

    def snapshot_lag(snapshot_no: int) -> DataFrame:
        process_all_available(*active_queries.values())
        return materialize(
            group.lags().select(lit(snapshot_no).alias("snapshot_no"), "*"), "lags"
        )

    topic.append(backlog)
    active_queries = group.start_all(DEFAULT_TRIGGER)
    try:
        process_all_available(*active_queries.values())
        active_queries.pop("report").stop()
        topic.append(new_messages)
        lag_while_stopped = snapshot_lag(1)
        active_queries["report"] = group.start("report", DEFAULT_TRIGGER)
        return lag_while_stopped.union(snapshot_lag(2))
    finally:
        for query in active_queries.values():
            query.stop()
