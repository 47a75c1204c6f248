"""Subcommands that compute a result and print it or write it as Parquet."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import (
    billing,
    card_signals,
    fraud,
    merchants,
    networks,
    recovery,
    sketches,
    spend,
)
from tillstream.cli.options import DATABASE_OPTIONS, Command, build_serving_table
from tillstream.cli.stream_jobs import RUNNING_TABLES
from tillstream.jobs.merchant_extract import extract_merchants
from tillstream.models import forecast, fraud_score, habits, segments, thresholds
from tillstream.monitors import (
    after_fraud,
    heavy_merchants,
    lost_offsets,
    new_merchants,
)
from tillstream.operators.filters import keep_period
from tillstream.quality import exports, key_drift, profile, reconcile, report_folder
from tillstream.schema import SPACED
from tillstream.sinks.console import preview
from tillstream.sinks.folders import replace_folder
from tillstream.sources.files import read_csv_lines, read_folder
from tillstream.sources.report import ReportFolder
from tillstream.sources.tables import read_transactions
from tillstream.sources.topics import open_topic
from tillstream.streaming.progress import read_progress


def _read_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ReportFolder(spark, folder).rows()


def _read_messages(spark: SparkSession, address: str) -> DataFrame:
    return open_topic(address).read(spark)


def _read_merchant_extract(spark: SparkSession, address: str) -> DataFrame:
    return extract_merchants(_read_messages(spark, address))


# Maps each analysis name to its (input reader, transform) pair.
ANALYSES: dict[str, tuple[Callable, Callable[..., DataFrame]]] = {
    "check-exports": (read_csv_lines, exports.check_exports),
    "underscore-key-drift": (_read_messages, key_drift.key_usage),
    "spaced-key-drift": (_read_messages, partial(key_drift.key_usage, expected=SPACED)),
    "message-fates": (_read_messages, reconcile.message_fates),
    "audit-report": (ReportFolder, report_folder.audit_folders),
    "preview-report": (_read_report_rows, keep_period),
    "spend-rollup": (_read_report_rows, spend.spend_rollup),
    "top-cities": (_read_report_rows, spend.top_cities),
    "state-growth": (_read_report_rows, spend.state_growth),
    "busy-hours": (_read_report_rows, spend.busy_hours),
    "merchant-totals": (_read_merchant_extract, merchants.monthly_totals),
    "merchant-errors": (_read_merchant_extract, merchants.error_breakdown),
    "profile": (read_transactions, profile.profile_columns),
    "amount-formats": (read_transactions, profile.audit_amount_formats),
    "statements": (read_transactions, billing.monthly_statements),
    "refunds": (read_transactions, billing.trace_refunds),
    "subscriptions": (read_transactions, billing.find_subscriptions),
    "double-charges": (read_transactions, billing.find_double_charges),
    "payment-recovery": (read_transactions, recovery.payment_recovery),
    "velocity": (read_transactions, card_signals.trailing_activity),
    "state-hops": (read_transactions, card_signals.state_hops),
    "outliers": (read_transactions, card_signals.outlying_purchases),
    "fraud-rates": (read_transactions, fraud.fraud_rates),
    "points-of-compromise": (read_transactions, fraud.points_of_compromise),
    "rings": (read_transactions, networks.find_rings),
    "risk": (read_transactions, networks.spread_risk),
    "card-sketches": (read_transactions, sketches.yearly_card_sketches),
    "active-cards": (
        partial(read_folder, layout=sketches.CARD_SKETCHES),
        sketches.active_cards,
    ),
    "quantiles": (read_transactions, sketches.amount_quantiles),
    "segments": (read_transactions, segments.segment_cardholders),
    "unusual": (read_transactions, habits.with_unusualness),
}

MONITOR_READERS = {
    **{name: table.read for name, table in RUNNING_TABLES.items()},
    "after-fraud": after_fraud.read_suspects,
    "first-visits": partial(read_folder, layout=new_merchants.FIRST_VISITS_LAYOUT),
    "heavy-merchants": heavy_merchants.read_heavy_merchants,
    "lost-offsets": lost_offsets.read_gaps,
    "progress": read_progress,
}


def _preview_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        preview(result)
    else:
        replace_folder(result.sparkSession, output, result.write.parquet)


def _run_analysis(
    spark: SparkSession, name: str, path: str, output: str | None = None
) -> None:
    """Run an audit or analysis; print its first rows, or store all of them."""
    reader, transform = ANALYSES[name]
    _preview_or_write(transform(reader(spark, path)), output)


def _read_monitor(
    spark: SparkSession, name: str, path: str, output: str | None = None
) -> None:
    """Read what a monitor has found so far; print its first rows, or store all of them."""
    _preview_or_write(MONITOR_READERS[name](spark, path), output)


def _run_forecast(
    spark: SparkSession, transactions: str, first_day: date, output: str | None = None
) -> None:
    """Forecast four weeks of daily transactions per state."""
    _preview_or_write(
        forecast.forecast_volumes(read_transactions(spark, transactions), first_day),
        output,
    )


def _evaluate_thresholds(
    spark: SparkSession, transactions: str, model_path: str, output: str | None = None
) -> None:
    """Show what each alert threshold would catch among labelled transactions."""
    scored = fraud_score.with_fraud_score(
        read_transactions(spark, transactions), model_path
    )
    _preview_or_write(thresholds.threshold_curve(scored), output)


def _reconcile(
    spark: SparkSession, report: str, output: str | None = None, **database
) -> None:
    """Compare the database table with the report, month by month."""
    _preview_or_write(
        reconcile.compare_table_with_report(
            ReportFolder(spark, report), build_serving_table(**database)
        ),
        output,
    )


COMMANDS = {
    "analyse": Command(
        _run_analysis,
        ("name", "path"),
        ("output",),
        own_options={
            "name": {"choices": ANALYSES},
            "path": {"help": "the table, folder or topic to read"},
        },
    ),
    "read-monitor": Command(
        _read_monitor,
        ("name", "path"),
        ("output",),
        own_options={
            "name": {"choices": MONITOR_READERS},
            "path": {"help": "the monitor's output folder"},
        },
    ),
    "forecast": Command(_run_forecast, ("transactions", "first_day"), ("output",)),
    "thresholds": Command(
        _evaluate_thresholds, ("transactions", "model_path"), ("output",)
    ),
    "reconcile": Command(
        _reconcile, ("report", "database"), ("output", *DATABASE_OPTIONS)
    ),
}
