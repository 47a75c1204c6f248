"""Backfill one year of the report from the raw archive after a transformation rule is corrected."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream import filesystem
from tillstream.functions.text import trim_padding
from tillstream.jobs.archive import read_archive, start_archive
from tillstream.jobs.clean import clean_messages, start_clean_transactions
from tillstream.layouts import BATCH_COLUMN, MANIFEST, REPORT_BY_MONTH
from tillstream.operators.codec import decode_json
from tillstream.plans.shaping import AUTO
from tillstream.schema import DEFAULT_RATE
from tillstream.sinks.files import replace_rows
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.streaming.replay import drain

# Backfilled rows use a batch ID that the stream never assigns, so the stream can keep appending.
_BACKFILL_BATCH_ID = -1


def rebuild_year(
    spark: SparkSession,
    archive: str,
    report_path: str,
    year: str,
    *,
    rate: float = DEFAULT_RATE,
    keep_unlabelled: bool = False,
) -> int:
    """Overwrite one year partition of a rebuildable report by reprocessing the archive.

    Drain and stop the archive job and the main job first, so that both are at the same offsets.
    Returns the number of archive lines that are not valid JSON objects. Payloads with line breaks between
    tokens fall into this category and are not backfilled.
    """
    if not re.fullmatch(r"[\w-]+", year, re.ASCII):
        raise ValueError(f"{year!r} cannot name a year's folder")
    if filesystem.exists(spark, f"{report_path}/{MANIFEST}"):
        raise ValueError(
            f"{report_path} has a manifest, which would go on naming the old files"
        )
    year_col = REPORT_BY_MONTH.title("txn_year")
    if not all(
        name.startswith(f"{year_col}=")
        for name in filesystem.list_children(spark, report_path)
    ):
        raise ValueError(f"{report_path} is not laid out by year")

    messages = read_archive(spark, archive).select(col("line_text").alias("msg_value"))
    year_df = clean_messages(messages, rate, keep_unlabelled).filter(
        trim_padding(col("txn_year")) == year
    )
    replace_rows(
        year_df.withColumn(BATCH_COLUMN, lit(_BACKFILL_BATCH_ID)),
        f"{report_path}/{year_col}={year}",
        REPORT_BY_MONTH.inside_first_folder().by_batch(),
        files=AUTO,
    )
    return decode_json(messages, []).filter("NOT is_readable").count()


def backfill_report_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the archive and report from the stored messages, then backfill 2022 including unlabelled rows."""
    topic = load_topic(sf_dir)
    archive_path = drain(start_archive, spark, topic)
    report_path = drain(
        start_clean_transactions,
        spark,
        topic,
        layout=REPORT_BY_MONTH,
        files=AUTO,
        rebuildable=True,
    )
    rebuild_year(spark, archive_path, report_path, "2022", keep_unlabelled=True)
    return read_folder(spark, report_path, REPORT_BY_MONTH)
