"""Test data builders. All cardholders, merchants and amounts are synthetic."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tillstream.schema import FIELDS, UNDERSCORE
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.writers import AVAILABLE_NOW

SENT_AT = datetime(2022, 3, 5, 12, tzinfo=timezone.utc)
MESSAGE_SCHEMA = pa.schema(
    {
        "msg_partition": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_ts": pa.timestamp("us", "UTC"),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)
_DEFAULT_TXN_VALUES = [
    "1",
    "0",
    "2022",
    "3",
    "5",
    "6:26",
    "$10.00",
    "Chip",
    "Shop",
    "Town",
    "AA",
    "01234",
    "5411",
    "",
    "No",
]


def make_txn(event_time: datetime | None = None, **fields) -> dict:
    """Build a default non-fraudulent transaction, with optional event time and field overrides."""
    row = dict(zip(FIELDS, _DEFAULT_TXN_VALUES))
    if event_time:
        row.update(
            txn_year=str(event_time.year),
            txn_month=str(event_time.month),
            txn_day=str(event_time.day),
        )
        row.update(txn_time=f"{event_time.hour}:{event_time.minute:02}")
    return row | fields


def make_payload(
    event_time: datetime | None = None, dialect=UNDERSCORE, **fields
) -> bytes:
    return json.dumps(
        {
            dialect.keys[name]: value
            for name, value in make_txn(event_time, **fields).items()
        }
    ).encode()


def make_df(spark, rows, schema: str):
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names), schema
    )


def make_transactions_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(dict.fromkeys(FIELDS, pa.string())))
    )


def count_by(df, *columns) -> Counter:
    """Count rows per distinct value, or per tuple of values when there are multiple columns."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def list_data_files(directory, suffix: str = ".csv") -> list[Path]:
    """List data files recursively, skipping the hidden and metadata paths that Spark readers ignore."""
    paths = Path(directory).rglob(f"*{suffix}")
    return sorted(
        path
        for path in paths
        if not any(part[0] in "_." for part in path.relative_to(directory).parts)
    )


class StreamJobHarness:
    """Provide a file-based topic, an output path and a checkpoint location for one streaming job."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self._folder = base_dir
        self.recreate_topic()

    def recreate_topic(self) -> None:
        path = self._folder / f"topic-{uuid.uuid4().hex}"
        path.mkdir(parents=True)
        self.topic, self.next_offset = FolderTopic(str(path)), 0

    def send(self, *payloads, sent: datetime = SENT_AT, partition: int = 0) -> Path:
        offsets = range(self.next_offset, self.next_offset + len(payloads))
        rows = [
            (partition, n, sent + timedelta(seconds=n), None, value)
            for n, value in zip(offsets, payloads)
        ]
        self.next_offset = offsets.stop
        return self.deliver(
            pa.table(list(map(list, zip(*rows))), schema=MESSAGE_SCHEMA)
        )

    def deliver(self, messages: pa.Table) -> Path:
        staging_path = Path(self.topic.path) / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(messages, staging_path)
        return staging_path.rename(staging_path.with_name(staging_path.name[1:]))

    def run(self, start_job, **options):
        query = start_job(
            self.spark,
            self.topic,
            self.output,
            self.checkpoint,
            trigger=AVAILABLE_NOW,
            **options,
        )
        query.awaitTermination()
        return query

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.checkpoint) / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
