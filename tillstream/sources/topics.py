"""Topics: Kafka, or a folder of Parquet files that stands in for it.

Both kinds give messages the columns of `schema.MESSAGE_COLUMNS`, so a job never knows which
one it reads.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftright,
    timestamp_millis,
)

from tillstream import filesystem
from tillstream.plans.shaping import join_lookup
from tillstream.schema import MESSAGE_COLUMNS, ddl
from tillstream.sinks.folders import commit_folder

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_SCHEME = "kafka://"
# Just under the Kafka broker's default message size limit.
MAX_MESSAGE_BYTES = 1_000_000
# Approximate micro-batch size limits when processing a backlog.
BATCH_MESSAGES = 100_000_000
BATCH_BYTES = 8 << 30
_CLIENT_PREFIX = "kafka."

# Maps each message column to its Kafka connector column.
KAFKA_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
    "msg_headers": "headers",
}

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def _validate_starting_offsets(starting_offsets: str) -> None:
    if starting_offsets not in (EARLIEST, LATEST):
        raise ValueError(
            f"the starting position must be {EARLIEST} or {LATEST}, not {starting_offsets!r}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector in the session.

    `min_partitions` splits high-volume topic partitions across more tasks. `client` holds additional
    Kafka client settings, such as `group.id` or `security.protocol`.
    """

    servers: str
    name: str
    max_messages_per_batch: int | None = BATCH_MESSAGES
    min_partitions: int | None = None
    max_message_bytes: int = MAX_MESSAGE_BYTES
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _client_options(self, **defaults: str) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **defaults, **self.client}
        return {_CLIENT_PREFIX + key: value for key, value in settings.items()}

    def read_options(
        self, starting_offsets: str = EARLIEST, tolerate_loss: bool = False
    ) -> dict[str, str]:
        """Build the Kafka source options."""
        _validate_starting_offsets(starting_offsets)
        options = {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false" if tolerate_loss else "true",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "minPartitions": self.min_partitions,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options; by default, all in-sync replicas must acknowledge a write."""
        return {**self._client_options(acks="all"), "topic": self.name}

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: str = EARLIEST,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream. The connector persists the starting offsets in the checkpoint."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets, tolerate_loss)
        )
        return from_kafka_records(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_since(self, spark: SparkSession, epoch_millis: int) -> DataFrame:
        """Read each partition from its first offset at or after `epoch_millis`, as resolved by the broker."""
        timestamp_options = {
            "startingTimestamp": epoch_millis,
            "startingOffsetsByTimestampStrategy": LATEST,
        }
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**self.read_options(), **timestamp_options)
            .load()
        )

    def send(self, payloads: DataFrame) -> None:
        """Publish `msg_value` and `msg_headers` without a key, with at-least-once delivery."""
        to_kafka_records(payloads).write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        *(
            col(KAFKA_COLUMNS[name]).cast(data_type).alias(name)
            for name, data_type in MESSAGE_COLUMNS.items()
        )
    )


def to_kafka_records(payloads: DataFrame) -> DataFrame:
    """Convert payloads and their headers to the Kafka sink schema."""
    return payloads.select("msg_value", "msg_headers").withColumnsRenamed(KAFKA_COLUMNS)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Supports one publisher at a time."""

    path: str
    max_bytes_per_batch: int | None = BATCH_BYTES
    max_message_bytes: int = MAX_MESSAGE_BYTES

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: str = EARLIEST,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream.

        `starting_offsets` applies only to the first run: the offsets are persisted in the checkpoint, so a
        restart misses no messages. With `tolerate_loss`, files deleted before being read are skipped.
        """
        _validate_starting_offsets(starting_offsets)
        reader = spark.readStream.schema(ddl(MESSAGE_COLUMNS)).option(
            "ignoreMissingFiles", tolerate_loss
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        messages = reader.parquet(self._stream_path(spark))
        if starting_offsets == EARLIEST and not filesystem.exists(
            spark, f"{checkpoint}/backlog"
        ):
            return messages
        return self._after_backlog(messages, checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return spark.read.schema(ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def read_since(self, spark: SparkSession, epoch_millis: int) -> DataFrame:
        """Read messages sent at or after `epoch_millis`. Row groups with only earlier messages are skipped."""
        return self.read(spark).filter(
            col("msg_ts") >= timestamp_millis(lit(epoch_millis))
        )

    def send(self, payloads: DataFrame) -> None:
        """Append `msg_value` and `msg_headers` without a key.

        Each task writes one topic partition, continuing from its last offset. The files become visible
        only after the whole write succeeds.
        """
        spark = payloads.sparkSession
        numbered = payloads.withColumn("serial", monotonically_increasing_id())
        messages = numbered.withColumns(
            {
                "msg_partition": shiftright("serial", _ROW_BITS),
                "msg_offset": col("serial").bitwiseAND((1 << _ROW_BITS) - 1),
                "msg_ts": current_timestamp(),
                "msg_key": lit(None).cast("binary"),
            }
        )
        if filesystem.has_children(spark, self.path):
            joined = join_lookup(
                messages, self._last_offsets(spark), ["msg_partition"], "left"
            )
            base_offset = coalesce(col("last_offset") + 1, lit(0))
            messages = joined.withColumn("msg_offset", base_offset + col("msg_offset"))
        self.append(messages)

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, such as when replaying a topic."""
        messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(self.path)

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the path to stream. File streams require a directory or glob, so a single file becomes a glob."""
        if not filesystem.is_file(spark, self.path):
            return self.path
        parent_dir, _, file_name = filesystem.qualify_path(spark, self.path).rpartition(
            "/"
        )
        return f"{parent_dir}/{{{file_name}}}"

    def _last_offsets(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("last_offset"))
        )

    def _after_backlog(self, messages: DataFrame, checkpoint: str) -> DataFrame:
        """Filter out messages that were already in the topic when this checkpoint was first used."""
        spark = messages.sparkSession
        backlog_path = f"{checkpoint}/backlog"
        if not filesystem.exists(spark, backlog_path):
            if filesystem.has_children(spark, f"{checkpoint}/offsets"):
                return messages
            commit_folder(spark, backlog_path, self._last_offsets(spark).write.parquet)
        joined = messages.join(
            spark.read.parquet(backlog_path), "msg_partition", "left"
        )
        last_offset = col("last_offset")
        return joined.filter(
            last_offset.isNull() | (col("msg_offset") > last_offset)
        ).drop("last_offset")


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name`, or at the path of a message directory.

    Query parameters set numeric topic options and, with the `kafka.` prefix, client settings, as in
    `kafka://broker:9092/sales?min_partitions=64&kafka.security.protocol=SSL`.
    """
    location, _, query = address.partition("?")
    params = parse_qsl(query, keep_blank_values=True)
    client_config = {
        key.removeprefix(_CLIENT_PREFIX): value
        for key, value in params
        if key.startswith(_CLIENT_PREFIX)
    }
    topic_options = {
        key: int(value) for key, value in params if not key.startswith(_CLIENT_PREFIX)
    }
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location, **topic_options)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, not {location!r}")
    return KafkaTopic(servers, name, client=client_config, **topic_options)
