"""SparkSession helpers. The library requires no special configuration and works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests, with the UI and progress bar disabled."""
    defaults = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillstream")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()
