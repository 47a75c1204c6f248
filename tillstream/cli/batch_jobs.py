"""Subcommands for batch jobs."""

from pyspark.sql import SparkSession

from tillstream.cli.options import (
    DATABASE_OPTIONS,
    PERIOD_OPTIONS,
    Command,
    build_serving_table,
)
from tillstream.jobs import (
    backfill,
    chain,
    compaction,
    load,
    publish,
    repair,
    star_schema,
    typed_table,
)
from tillstream.models.fraud_score import train_fraud_model
from tillstream.operators.filters import Period
from tillstream.schema import DEFAULT_RATE
from tillstream.sources.files import read_csv_lines
from tillstream.sources.report import ReportFolder
from tillstream.sources.tables import read_transactions
from tillstream.sources.topics import Topic


def _publish_exports(spark: SparkSession, exports: str, **settings) -> None:
    """Publish every record of the CSV exports as a JSON message."""
    print(publish.publish_exports(read_csv_lines(spark, exports), **settings))


def _publish_table(spark: SparkSession, transactions: str, **settings) -> None:
    """Publish a transaction table as JSON messages with the chosen keys."""
    print(publish.publish_table(read_transactions(spark, transactions), **settings))


def _load_report(
    spark: SparkSession,
    report: str,
    year: int | str | None = None,
    month: int | str | None = None,
    preview: bool = False,
    skip_lost: bool = False,
    **database,
) -> None:
    """Replace the database table by the report, or by one period of it."""
    load.load_report(
        ReportFolder(spark, report, skip_lost),
        build_serving_table(**database),
        Period(year, month),
        preview,
    )


def _load_new_files(spark: SparkSession, report: str, **database) -> None:
    """Add the report files that are not loaded yet to the database table."""
    load.load_new_files(ReportFolder(spark, report), build_serving_table(**database))


def _repair_table(
    spark: SparkSession,
    report: str,
    year: int | str | None = None,
    month: int | str | None = None,
    skip_lost: bool = False,
    **database,
) -> None:
    """Replace the months in which the database table differs from the report."""
    period = None if year is None and month is None else Period(year, month)
    stale_periods = repair.repair_table(
        ReportFolder(spark, report, skip_lost), build_serving_table(**database), period
    )
    print(stale_periods.count(), "periods were replaced")


def _load_star_schema(
    spark: SparkSession, transactions: str, output: str, **settings
) -> None:
    """Add legitimate transactions to a fact table with card, merchant and place dimensions."""
    star_schema.StarSchema(spark, output).load(
        read_transactions(spark, transactions), **settings
    )


def _run_pipeline(
    spark: SparkSession,
    exports: str,
    topic: Topic,
    report: str,
    checkpoint: str,
    rate: float = DEFAULT_RATE,
    **database,
) -> None:
    """Publish the exports, bring the report up to date and load it."""
    chain.run_pipeline(
        read_csv_lines(spark, exports),
        topic,
        report,
        checkpoint,
        build_serving_table(**database),
        rate,
    )


def _compact_feed(spark: SparkSession, feed: str, output: str, **settings) -> None:
    """Rewrite many small feed files as a few."""
    compaction.compact_files(spark, feed, output, **settings)


def _compact_report(
    spark: SparkSession, report: str, output: str, skip_lost: bool = False, **settings
) -> None:
    """Rewrite a report folder of any layout as a compact one by year and month."""
    compaction.compact_report(
        ReportFolder(spark, report, skip_lost), output, **settings
    )


def _rebuild_year(
    spark: SparkSession, archive: str, report: str, year: str, **settings
) -> None:
    """Rebuild one year of a rebuildable report from the raw archive."""
    print(
        backfill.rebuild_year(spark, archive, report, year, **settings),
        "archive lines were unreadable",
    )


def _build_typed_table(
    spark: SparkSession, transactions: str, output: str, **settings
) -> None:
    """Write the transactions as a typed table by year and month."""
    typed_table.build_typed_table(
        read_transactions(spark, transactions), output, **settings
    )


def _train_model(spark: SparkSession, transactions: str, model_path: str) -> None:
    """Train the fraud model on labelled transactions and save it."""
    train_fraud_model(read_transactions(spark, transactions), model_path)


COMMANDS = {
    "publish-exports": Command(
        _publish_exports, ("exports", "topic"), ("undelivered",)
    ),
    "publish-table": Command(
        _publish_table, ("transactions", "topic", "dialect"), ("undelivered",)
    ),
    "load-report": Command(
        _load_report,
        ("report", "database"),
        (*PERIOD_OPTIONS, "preview", "skip_lost", *DATABASE_OPTIONS),
    ),
    "load-new-files": Command(
        _load_new_files, ("report", "database"), DATABASE_OPTIONS
    ),
    "chain": Command(
        _run_pipeline,
        ("exports", "topic", "report", "checkpoint", "database"),
        ("rate", *DATABASE_OPTIONS),
    ),
    "compact-feed": Command(_compact_feed, ("feed", "output"), ("files",)),
    "compact-report": Command(
        _compact_report, ("report", "output"), ("files", "skip_lost")
    ),
    "rebuild-year": Command(
        _rebuild_year,
        ("archive", "report", "year"),
        ("rate", "keep_unlabelled"),
        own_options={"year": {"help": "the year, as its folder spells it"}},
    ),
    "repair-table": Command(
        _repair_table,
        ("report", "database"),
        (*PERIOD_OPTIONS, "skip_lost", *DATABASE_OPTIONS),
    ),
    "load-star": Command(
        _load_star_schema, ("transactions", "output", "load_no"), ("rate",)
    ),
    "typed-table": Command(_build_typed_table, ("transactions", "output"), ("rate",)),
    "train-model": Command(_train_model, ("transactions", "model_path")),
}
