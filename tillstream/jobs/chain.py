"""End-to-end pipeline: publish exports to a topic, write report files and load the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.money import parse_float
from tillstream.jobs.clean import start_clean_transactions
from tillstream.jobs.load import load_report, read_serving_table
from tillstream.jobs.publish import publish_exports
from tillstream.schema import DEFAULT_RATE
from tillstream.sinks.database import ServingTable, create_scratch_table
from tillstream.sources.report import ReportFolder
from tillstream.sources.tables import load_lines
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import create_empty_topic, create_run_paths
from tillstream.streaming.writers import AVAILABLE_NOW


def run_pipeline(
    export_lines: DataFrame,
    topic: Topic,
    report_path: str,
    checkpoint: str,
    table: ServingTable,
    rate: float = DEFAULT_RATE,
) -> None:
    """Publish the exports, update the report and load it into the serving table.

    Each stage reads the previous stage's output, so after a failure the remaining stages can be
    run independently.
    """
    spark = export_lines.sparkSession
    publish_exports(export_lines, topic)
    query = start_clean_transactions(
        spark, topic, report_path, checkpoint, trigger=AVAILABLE_NOW, rate=rate
    )
    query.awaitTermination()
    load_report(ReportFolder(spark, report_path), table)


def exports_to_report_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the stored exports and return the serving table with `amount` cast to float."""
    table = create_scratch_table(spark)
    run_pipeline(
        load_lines(spark, sf_dir, "export_lines"),
        create_empty_topic(spark),
        *create_run_paths(spark),
        table
    )
    return read_serving_table(spark, table).withColumn(
        "amount", parse_float(col("amount"))
    )
