"""Options shared across subcommands. Omitted options fall back to the job's defaults."""

import argparse
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from tillstream.plans.shaping import AUTO, FileCount
from tillstream.schema import DIALECTS, Dialect
from tillstream.sinks.database import JdbcTable, ParquetTable, ServingTable
from tillstream.sources.topics import EARLIEST, LATEST, open_topic


def _parse_dialect(name: str) -> Dialect:
    if name not in DIALECTS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(DIALECTS)}")
    return DIALECTS[name]


def _parse_file_count(text: str) -> FileCount:
    return AUTO if text == AUTO else int(text)


_TOPIC_HELP = "kafka://servers/name?kafka.SETTING=VALUE, or a message folder"
_BOOLEAN_FLAG = {"action": "store_true"}

OPTIONS = {
    "source": {"type": open_topic, "help": f"the topic to read: {_TOPIC_HELP}"},
    "topic": {"type": open_topic, "help": f"the topic to publish to: {_TOPIC_HELP}"},
    "json_source": {
        "action": "append",
        "metavar": "NAME=TOPIC",
        "help": "a JSON topic; repeatable",
    },
    "delimited_source": {
        "action": "append",
        "metavar": "NAME=TOPIC",
        "help": "a comma-separated topic",
    },
    "consumer": {
        "action": "append",
        "metavar": "NAME=TOPIC",
        "help": "one consumer's own address; repeatable",
    },
    "exports": {"help": "a CSV export, or a folder of them"},
    "transactions": {"help": "a Parquet table of transactions"},
    "rates": {"help": "a Parquet table of exchange rate quotes"},
    "report": {"help": "the report folder"},
    "feed": {"help": "a folder of headerless feed files"},
    "archive": {"help": "the raw archive's folder"},
    "output": {"help": "the folder to write"},
    "checkpoint": {"help": "the job's checkpoint folder"},
    "compacted": {"help": "the folder for compacted copies"},
    "undelivered": {"help": "a folder for messages that are too large for the topic"},
    "progress_log": {"help": "a folder in which to log every batch"},
    "model_path": {"help": "the fraud model's folder"},
    "trigger": {
        "help": "the batch interval, such as '5 seconds', or 'drain' to stop at the end"
    },
    "start": {
        "choices": (EARLIEST, LATEST),
        "help": "where a first run starts in the topic",
    },
    "rate": {"type": float, "help": "units of local currency per dollar"},
    "dialect": {
        "type": _parse_dialect,
        "help": f"the JSON keys: {' or '.join(DIALECTS)}",
    },
    "files": {
        "type": _parse_file_count,
        "help": f"files per folder and write, or '{AUTO}' to split by size",
    },
    "file_format": {
        "choices": ("csv", "parquet"),
        "help": "the report's format; only CSV can be loaded",
    },
    "year": {"type": int, "help": "take this year only"},
    "month": {"type": int, "help": "take this month only"},
    "year_text": {
        "dest": "year",
        "metavar": "TEXT",
        "help": "take the year that is spelled like this only",
    },
    "month_text": {
        "dest": "month",
        "metavar": "TEXT",
        "help": "take the month that is spelled like this only",
    },
    "load_no": {
        "type": int,
        "help": "this load's number; a number that is already loaded adds nothing",
    },
    "rows_per_batch": {"type": int, "help": "print only the first rows of each batch"},
    "days": {"type": int, "help": "for how many days after fraud a charge is suspect"},
    "first_day": {
        "type": date.fromisoformat,
        "help": "the first day to forecast, as 2024-01-31",
    },
    "started_at": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp rows with",
    },
    "compact_seconds": {"type": float, "help": "seconds between compactions"},
    "keep_unlabelled": {
        **_BOOLEAN_FLAG,
        "help": "also keep transactions without a fraud flag",
    },
    "exact": {
        **_BOOLEAN_FLAG,
        "help": "convert amounts as decimals, not as 32-bit floats",
    },
    "by_month": {**_BOOLEAN_FLAG, "help": "write Year=/Month= folders"},
    "by_year": {**_BOOLEAN_FLAG, "help": "write headerless files in Year= folders"},
    "rebuildable": {
        **_BOOLEAN_FLAG,
        "help": "write Year=/Month= folders that rebuild-year can replace",
    },
    "echo": {**_BOOLEAN_FLAG, "help": "print every row that is written"},
    "fail_on_loss": {
        "action": "store_false",
        "dest": "tolerate_loss",
        "help": "stop at a gap",
    },
    "skip_lost": {
        **_BOOLEAN_FLAG,
        "help": "go on without committed report files that are gone",
    },
    "preview": {**_BOOLEAN_FLAG, "help": "print some rows and the schema first"},
    "database": {"help": "a JDBC URL, or a folder for Parquet tables"},
    "table": {"help": "the table's name; by default report"},
    "user": {"help": "the database user"},
    "password_variable": {"help": "the environment variable that holds the password"},
    "connections": {"type": int, "help": "tasks that use the database at once"},
    "batch_size": {"type": int, "help": "rows per insert"},
    "truncate": {
        **_BOOLEAN_FLAG,
        "help": "keep the table's definition, indexes and grants",
    },
}

PERIOD_OPTIONS = ("year", "month", "year_text", "month_text")
DATABASE_OPTIONS = (
    "table",
    "user",
    "password_variable",
    "connections",
    "batch_size",
    "truncate",
)


def build_serving_table(
    database: str,
    table: str = "report",
    user: str | None = None,
    password_variable: str | None = None,
    **jdbc_options,
) -> ServingTable:
    """Build a JDBC or Parquet serving table from the database options.

    The password is read from an environment variable to keep it out of process listings.
    """
    if not database.startswith("jdbc:"):
        return ParquetTable(f"{database}/{table}")
    credentials = {"user": user} if user else {}
    if password_variable:
        credentials["password"] = os.environ[password_variable]
    return JdbcTable(database, table, credentials, **jdbc_options)


@dataclass(frozen=True)
class Command:
    """A subcommand, defined by its `run(spark, **options)` handler and option names."""

    run: Callable[..., None]
    required: Sequence[str]
    optional: Sequence[str] = ()
    summary: str | None = None
    own_options: Mapping[str, Mapping] = field(default_factory=dict)

    def add_to(self, subparsers, name: str) -> None:
        """Register the subcommand, using the first line of its summary or handler docstring as help text."""
        summary = (self.summary or self.run.__doc__).splitlines()[0]
        parser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        option_specs = {**OPTIONS, **self.own_options}
        for option in (*self.required, *self.optional):
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                required=option in self.required,
                **option_specs[option],
            )
