"""A streaming aggregation and the keyed table that its results are upserted into."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.upsert import UpsertTable, upsert_stream
from tillstream.streaming.writers import DEFAULT_TRIGGER


@dataclass(frozen=True)
class StreamingAggregate:
    """An aggregate table that is updated incrementally from a topic.

    `aggregate` reduces batch or streaming messages to one row per value of `keys`. The optional
    `view` transforms those rows on read.
    """

    aggregate: Callable[..., DataFrame]
    keys: tuple[str, ...]
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        spark: SparkSession,
        source: Topic,
        output: str,
        checkpoint: str,
        *,
        trigger: str = DEFAULT_TRIGGER,
        start: str = EARLIEST,
        **aggregate_kwargs,
    ) -> StreamingQuery:
        """Start a query that upserts each batch's changed rows. Extra keyword arguments go to `aggregate`."""
        aggregated = self.aggregate(
            source.stream(spark, checkpoint, start), **aggregate_kwargs
        )
        return upsert_stream(aggregated, output, self.keys, checkpoint, trigger)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the table as of the last completed batch."""
        df = UpsertTable(spark, output, self.keys).read()
        return self.view(df) if self.view else df

    def run_to_end(self, spark: SparkSession, source: Topic) -> DataFrame:
        """Stream all available messages into a scratch table and return its contents."""
        return self.read(spark, drain(self.start, spark, source))
