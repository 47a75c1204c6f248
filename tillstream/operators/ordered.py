"""Order-dependent computations over arbitrarily large groups.

A window partitioned by key sends all rows for a key to one task. To avoid skew, these operators split
each key's ordered rows into blocks, run windows per block, and carry only boundary state between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from tillstream.functions.moments import floor_divide

BLOCK = "block"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, **exprs: Column
) -> DataFrame:
    """Add a per-key running total of each named expression, ordered by `block` and then `order_col`."""
    block_totals = df.groupBy(*keys, BLOCK).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    key_window = cumulative_frame(Window.partitionBy(*keys).orderBy(BLOCK))
    offsets = struct(
        *((F.sum(name).over(key_window) - col(name)).alias(name) for name in exprs)
    )
    joined = df.join(
        block_totals.select(*keys, BLOCK, offsets.alias("_carried")), [*keys, BLOCK]
    )

    block_window = cumulative_frame(Window.partitionBy(*keys, BLOCK).orderBy(order_col))
    totals = {
        name: col("_carried")[name] + F.sum(expr).over(block_window)
        for name, expr in exprs.items()
    }
    return joined.withColumns(totals).drop("_carried")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the per-key lag of `order_col` across block boundaries. `block` must increase with `order_col`."""
    block_maxima = df.groupBy(*keys, BLOCK).agg(F.max(order_col).alias("_last"))
    prev_block_max = lag("_last").over(Window.partitionBy(*keys).orderBy(BLOCK))
    boundaries = block_maxima.select(*keys, BLOCK, prev_block_max.alias("_carried"))
    prev_in_block = lag(order_col).over(
        Window.partitionBy(*keys, BLOCK).orderBy(order_col)
    )
    joined = df.join(boundaries, [*keys, BLOCK])
    return joined.withColumn(output_col, coalesce(prev_in_block, "_carried")).drop(
        "_carried"
    )


def assign_overlapping_blocks(
    df: DataFrame, width: int, lookback: int = 0, lookahead: int = 0
) -> DataFrame:
    """Assign rows to blocks of `width` minutes, each extended by `lookback` and `lookahead`.

    Rows near a boundary are replicated into neighbouring blocks so that per-block windows see their
    full range. Use `in_own_block` to filter out the replicas afterwards.
    """
    minute = col("minute")
    block_ids = sequence(
        floor_divide(minute - lookahead, width), floor_divide(minute + lookback, width)
    )
    return df.withColumn(BLOCK, explode(block_ids))


def in_own_block(width: int) -> Column:
    """Build a predicate that excludes the replicas added by `assign_overlapping_blocks`."""
    return floor_divide(col("minute"), width) == col(BLOCK)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, **extra_aggs: Column
) -> DataFrame:
    """Merge each key's disjoint intervals `first`..`last` that are at most `max_gap` apart into sessions.

    `extra_aggs` are aggregated over each session's intervals. A key's intervals are sorted in one task,
    so if their number is unbounded, call this first with a block column in `keys` and then without it.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    is_within_gap = col("first") - lag("last").over(window) <= max_gap
    flagged = spans.withColumn("_opens", when(is_within_gap, 0).otherwise(1))
    sessionized = flagged.withColumn(
        "_chain", F.sum("_opens").over(cumulative_frame(window))
    )
    aggregates = {"first": F.min("first"), "last": F.max("last"), **extra_aggs}
    sessions = sessionized.groupBy(*keys, "_chain")
    return sessions.agg(
        *(column.alias(name) for name, column in aggregates.items())
    ).drop("_chain")


def summarise_recent_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """Aggregate events over a trailing window for each distinct key and `minute` in `probes`.

    `event_count` counts the events from `minute - lookback` to `minute` inclusive, and
    `latest_event` is the minute of the most recent one. A range join would pair every probe with
    every event, so each probe looks up three running counts instead: the count in its own block,
    plus the previous block's total, minus that block's count before the window starts.
    """
    width = lookback + 1
    minute = col("minute")
    block = floor_divide(minute, width)

    def make_lookup(block_id: Column, as_of: Column, sign: int) -> Column:
        return struct(block_id.alias(BLOCK), as_of.alias("at"), lit(sign).alias("sign"))

    lookups = array(
        make_lookup(block, minute, 1),
        make_lookup(block - 1, minute, 1),
        make_lookup(block - 1, minute - width, -1),
    )
    lookup_rows = probes.select(*keys, "minute").distinct().select("*", inline(lookups))
    event_counts = events.groupBy(*keys, block.alias(BLOCK), minute.alias("at")).count()

    events_first_window = Window.partitionBy(*keys, BLOCK).orderBy(
        "at", col("sign").asc_nulls_first()
    )
    timeline = event_counts.unionByName(
        lookup_rows, allowMissingColumns=True
    ).withColumns(
        {
            "counted": coalesce(
                F.sum("count").over(cumulative_frame(events_first_window)), lit(0)
            ),
            "latest": F.max(when(col("count") > 0, col("at"))).over(
                cumulative_frame(events_first_window)
            ),
        }
    )
    by_probe = timeline.filter(col("sign").isNotNull()).groupBy(*keys, "minute")
    return by_probe.agg(
        F.sum(col("sign") * col("counted")).alias("event_count"),
        F.max(when(col("latest") >= minute - lookback, col("latest"))).alias(
            "latest_event"
        ),
    )
