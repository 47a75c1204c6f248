"""Streaming writers: triggers, checkpoints and exactly-once sinks.

A trigger is an interval such as `"5 seconds"`, `DEFAULT_TRIGGER`, or `AVAILABLE_NOW`, which
processes all available data and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream import filesystem
from tillstream.layouts import MANIFEST, Layout
from tillstream.plans.shaping import FileCount
from tillstream.sinks.console import print_rows
from tillstream.sinks.files import COMMITTED_BATCHES, append_batch, prepare_for_write

AVAILABLE_NOW = "drain"
DEFAULT_TRIGGER = "0 seconds"

BatchHandler = Callable[[DataFrame, int], None]


class CheckpointMismatch(RuntimeError):
    """Raised when the output contains committed batches that are not recorded in the checkpoint."""


def require_matching_checkpoint(
    spark: SparkSession, commit_log: str, checkpoint: str
) -> None:
    """Raise `CheckpointMismatch` if the checkpoint is empty but the output's commit log is not.

    A new checkpoint restarts batch IDs at 0, so the sink would treat new batches as already
    committed and silently skip them.
    """
    has_offsets = filesystem.has_children(spark, f"{checkpoint}/offsets")
    if not has_offsets and filesystem.has_children(spark, commit_log):
        raise CheckpointMismatch(
            f"{commit_log} shows committed batches, but the checkpoint {checkpoint} is empty; "
            "use the checkpoint that wrote them, or a new output"
        )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return writer.trigger(**trigger_kwargs).start(checkpointLocation=checkpoint)


def append_stream(
    rows: DataFrame,
    output: str,
    layout: Layout,
    checkpoint: str,
    trigger: str,
    files: FileCount | None = None,
) -> StreamingQuery:
    """Append rows to `output` exactly once, using Spark's file sink and its manifest."""
    require_matching_checkpoint(rows.sparkSession, f"{output}/{MANIFEST}", checkpoint)
    writer = prepare_for_write(rows, layout, files).writeStream.outputMode("append")
    writer = writer.format(layout.file_format).options(
        path=output, **layout.file_options
    )
    if layout.folders:
        writer = writer.partitionBy(*layout.folder_titles)
    return _start_query(writer, checkpoint, trigger)


def for_each_batch(
    rows: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: str,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch, batch_id)` for every micro-batch. The last batch may be replayed on restart."""
    return _start_query(
        rows.writeStream.outputMode(mode).foreachBatch(handler), checkpoint, trigger
    )


def append_stream_by_batch(
    rows: DataFrame,
    output: str,
    layout: Layout,
    checkpoint: str,
    trigger: str,
    files: FileCount | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """Append rows exactly once to a directory whose partitions can be read and overwritten individually.

    If `echo` is set, also print every row to the console.
    """
    require_matching_checkpoint(
        rows.sparkSession, f"{output}/{COMMITTED_BATCHES}", checkpoint
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, output, layout, files)
        if echo:
            print_rows(batch)

    filesystem.make_folder(rows.sparkSession, output)
    return for_each_batch(rows, write_batch, checkpoint, trigger)


def print_stream(
    rows: DataFrame,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    rows_per_batch: int | None = None,
) -> StreamingQuery:
    """Print every row as it arrives, or only the first `rows_per_batch` of each micro-batch."""
    return for_each_batch(
        rows, lambda batch, _: print_rows(batch, rows_per_batch), checkpoint, trigger
    )
