"""Partition a stream by fraud flag or validation outcome without dropping any messages.

Each job decodes a message once and commits all output partitions atomically, so every message
lands in exactly one partition, even after a restart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    greatest,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import non_empty
from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.projections import with_parsed
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import (
    CARD_KEYS,
    FIELDS,
    FRAUD,
    LEGITIMATE,
    POSITION_KEYS,
    POSITION_COLUMNS,
    UNDERSCORE,
    text_columns,
)
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import DEFAULT_TRIGGER, append_stream

UNREADABLE = "unreadable"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_DECODED_MESSAGE_COLUMNS = (
    POSITION_COLUMNS
    | {"msg_ts": "timestamp", "msg_value": "binary"}
    | text_columns(FIELDS)
)
ROUTED_LAYOUT = Layout(
    _DECODED_MESSAGE_COLUMNS | {"route": "string"}, "parquet", folders=("route",)
)
VALIDATED_LAYOUT = Layout(
    _DECODED_MESSAGE_COLUMNS | text_columns(["reason", "outcome"]),
    "parquet",
    folders=("outcome",),
)


def route_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and assign each a `route`. The raw payload is retained only for unreadable messages."""
    fraud_flag = col("is_fraud")
    is_readable = col("is_readable")
    route = (
        when(~is_readable, UNREADABLE)
        .when(fraud_flag == LEGITIMATE, "legitimate")
        .when(fraud_flag == FRAUD, "fraud")
        .otherwise("unlabelled")
    )
    payload = when(~is_readable, col("msg_value"))
    return decode_json(messages).withColumns({"route": route, "msg_value": payload})


def _has_missing_key() -> Column:
    """Check for missing JSON keys. A missing key decodes to null, so only rows with a null field are reparsed."""
    expected_keys = lit(list(UNDERSCORE.keys.values()))
    actual_keys = json_object_keys(col("msg_value").cast("string"))
    has_null = greatest(*map(isnull, FIELDS))
    return when(has_null, size(array_except(expected_keys, actual_keys)) > 0)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add their validation `outcome`, with the first failed check as the `reason`."""
    reason = (
        when(col("msg_value").isNull(), "null_payload")
        .when(~col("is_readable"), "not_json")
        .when(_has_missing_key(), "missing_key")
        .when(~non_empty(*CARD_KEYS).eqNullSafe(True), "bad_card")
        .when(col("minute").isNull(), "bad_moment")
        .when(col("usd").isNull(), "bad_amount")
        .when(~col("is_fraud").isin(FRAUD, LEGITIMATE).eqNullSafe(True), "bad_flag")
    )
    validated = with_columns_evaluated_once(
        with_parsed(decode_json(messages), "minute", "usd"), reason=reason
    )
    is_invalid = col("reason").isNotNull()
    return validated.withColumns(
        {
            "outcome": when(is_invalid, QUARANTINED).otherwise(ACCEPTED),
            "msg_value": when(is_invalid, col("msg_value")),
        }
    )


def start_routing(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Route a stream into legitimate, fraud, unlabelled and unreadable output partitions."""
    routed = route_messages(source.stream(spark, checkpoint, start))
    return append_stream(routed, output, ROUTED_LAYOUT, checkpoint, trigger)


def start_quarantine(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Write valid messages as decoded rows and quarantine invalid ones with their failure reason and raw payload."""
    validated = validate_messages(source.stream(spark, checkpoint, start))
    return append_stream(validated, output, VALIDATED_LAYOUT, checkpoint, trigger)


def route_by_fraud_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the stored messages and read all four output partitions back."""
    routed = read_folder(
        spark, drain(start_routing, spark, load_topic(sf_dir)), ROUTED_LAYOUT
    )
    return routed.select(*POSITION_KEYS, "route", "user_id", "amount", "is_fraud")


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the stored messages and return those that were quarantined."""
    validated = read_folder(
        spark, drain(start_quarantine, spark, load_topic(sf_dir)), VALIDATED_LAYOUT
    )
    payload_bytes = octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return validated.filter(col("outcome") == QUARANTINED).select(
        *POSITION_KEYS, "msg_ts", "reason", payload_bytes
    )
