"""Readers for a report directory with mixed partition layouts from earlier runs.

Files are unpartitioned or partitioned by `Year=` or `Year=/Month=`, and omit their partition
columns. Fields are mapped by position, regardless of the header, and are all read as strings.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count_if,
    from_csv,
    get_json_object,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    unix_micros,
    when,
)

from tillstream import filesystem
from tillstream.functions.folders import OVERFLOW_PARTITION, decode_partition_columns
from tillstream.layouts import MANIFEST, REPORT_BY_MONTH
from tillstream.operators.filters import Period, keep_period
from tillstream.plans.shaping import with_columns_evaluated_once, join_lookup
from tillstream.schema import REPORT_FIELDS, REPORT_TITLES, ddl, text_columns
from tillstream.sources.files import is_data_line

_POSITIONS = [f"field_{index}" for index in range(len(REPORT_FIELDS))]
_POSITIONAL_SCHEMA = ddl(text_columns(_POSITIONS))
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _unescape_path(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def _parse_partition_value(partition_path: Column, field: str) -> tuple[Column, Column]:
    """Return whether the path is partitioned by `field`, and the partition value."""
    marker = f"/{REPORT_TITLES[field]}="
    path = concat(lit("/"), partition_path)
    value = substring_index(substring_index(path, marker, -1), "/", 1)
    return path.contains(marker), when(
        ~value.isin("", _NULL_FOLDER), _unescape_path(value)
    )


def _with_partition_period(
    files: DataFrame, partition_path: Column, period: Period | None
) -> DataFrame:
    """Add the year and month partition values, and prune partitions outside the period."""
    has_year, year = _parse_partition_value(partition_path, "txn_year")
    has_month, month = _parse_partition_value(partition_path, "txn_month")
    if period is not None:
        files = files.filter(
            ~has_year | (year == OVERFLOW_PARTITION) | period.holds_year(year)
        )
        files = files.filter(
            ~has_month | (month == OVERFLOW_PARTITION) | period.holds_month(month)
        )
    return files.withColumns(
        {"names_year": has_year, "year": year, "names_month": has_month, "month": month}
    )


def _map_positional_fields(
    records: DataFrame, period: Period | None, *passthrough_columns: str
) -> DataFrame:
    """Map positional fields to report columns, accounting for partition columns stored in the path."""
    fields = [col(position) for position in _POSITIONS]
    has_year = col("names_year")
    has_month = col("names_month")
    columns = [
        fields[0],
        when(has_year, col("year")).otherwise(fields[1]),
        when(has_month, col("month")).when(has_year, fields[1]).otherwise(fields[2]),
    ]
    columns += [
        when(has_year & has_month, fields[index - 2])
        .when(has_year | has_month, fields[index - 1])
        .otherwise(fields[index])
        for index in range(len(columns), len(fields))
    ]
    mapped = with_columns_evaluated_once(
        records, **dict(zip(REPORT_FIELDS, columns))
    ).select(*passthrough_columns, *REPORT_FIELDS)
    rows = mapped.withColumns(
        decode_partition_columns(REPORT_BY_MONTH.folders, REPORT_BY_MONTH.carrier)
    )
    return rows if period is None else keep_period(rows, period)


@dataclass(frozen=True)
class ReportFolder:
    """Report files on a file system. If a streaming manifest exists, only its files count as committed.

    A missing committed file raises an error unless `skip_lost` is set.
    """

    spark: SparkSession
    path: str
    skip_lost: bool = False

    def committed_files(self) -> DataFrame:
        """Return the `file_id` (the file path) of every committed file."""
        return self._listing(self.path).select("file_id")

    def rows(
        self, period: Period | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Return report rows with their `file_id`, optionally filtered by period or file.

        Files outside the period, or older than the oldest requested file, are pruned without being opened.
        """
        scan = self._scan(self.path)
        path = col("_metadata.file_path")
        if files is not None:
            requested_files = self._listing(self.path).join(
                files, "file_id", "left_semi"
            )
            min_mtime_micros = requested_files.agg(
                F.min(unix_micros("written_at"))
            ).first()[0]
            scan = scan.filter(
                unix_micros("_metadata.file_modification_time") >= lit(min_mtime_micros)
            )
        format_check = assert_true(
            ~path.endswith(".parquet"), f"{self.path} holds Parquet files, not CSV"
        )
        records = scan.filter(format_check.isNull()).withColumn("file_id", path)
        rows = _map_positional_fields(
            _with_partition_period(records, self._folder_of(path), period),
            period,
            "file_id",
        )
        return rows if files is None else rows.join(files, "file_id", "left_semi")

    def inventory(self) -> DataFrame:
        """List every file on disk or in the manifest; `data_lines` is null for missing files."""
        # A glob pattern makes Spark list the directory instead of reading the manifest.
        all_files_glob = f"{self.path}/[^_.]*"
        line_counts = (
            self._scan(all_files_glob)
            .groupBy(col("_metadata.file_path").alias("file_id"))
            .count()
        )
        committed = self._manifest().withColumn("is_committed", lit(True))
        return (
            self._listing(all_files_glob)
            .join(line_counts, "file_id", "left")
            .join(committed, "file_id", "full")
            .select(
                "file_id",
                self._folder_of(col("file_id")).alias("folder"),
                "written_at",
                isnotnull("is_committed").alias("is_committed"),
                when(isnotnull("written_at"), coalesce("count", lit(0))).alias(
                    "data_lines"
                ),
            )
        )

    def _folder_of(self, path: Column) -> Column:
        """Return a file's directory relative to the report root, whose ancestors are not partitions."""
        root_length = length(
            substring_index(
                path, "/", filesystem.qualify_path(self.spark, self.path).count("/") + 1
            )
        )
        name_length = length(substring_index(path, "/", -1))
        return _unescape_path(
            substr(path, root_length + 2, length(path) - root_length - name_length - 2)
        )

    def _manifest(self) -> DataFrame:
        """Return the committed files, including those missing from disk."""
        if not filesystem.has_children(self.spark, f"{self.path}/{MANIFEST}"):
            return self.committed_files()
        lines = filesystem.read_hidden_lines(
            self.spark, f"{self.path}/{MANIFEST}/[0-9]*"
        )
        entries = lines.select(
            get_json_object("value", "$.path").alias("path")
        ).dropna()
        # Normalize URIs without a host: scans use `file:/`, while the manifest uses `file:///`.
        return entries.select(
            regexp_replace("path", "^([^:]*):///", "$1:/").alias("file_id")
        ).distinct()

    def _reader(self) -> DataFrameReader:
        # Partition discovery rejects mixed layouts, so partition values are parsed from the file paths.
        return self.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=self.skip_lost
        )

    def _listing(self, path: str) -> DataFrame:
        files = self._reader().format("binaryFile").load(path)
        return files.select(
            "_metadata.file_path", "_metadata.file_modification_time"
        ).toDF("file_id", "written_at")

    def _scan(self, path: str) -> DataFrame:
        return (
            self._reader()
            .schema(_POSITIONAL_SCHEMA)
            .csv(path, header=True, multiLine=True)
        )


@dataclass(frozen=True)
class ReportTables:
    """A report directory stored as two tables: one row per file and one row per line."""

    files: DataFrame
    lines: DataFrame

    def as_of(self, timestamp: datetime) -> "ReportTables":
        """Return a snapshot of the report with only the files written before `timestamp`."""
        return ReportTables(
            self.files.filter(col("written_at") < lit(timestamp)), self.lines
        )

    def committed_files(self) -> DataFrame:
        """Return the `file_id` of every committed file."""
        return self.files.filter("is_committed").select("file_id")

    def rows(
        self, period: Period | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Return report rows with `file_id` and `line_no`, optionally filtered by period or file.

        The file table grows with the report, so its join has no hint: Spark broadcasts it
        while it is small, and otherwise handles skew from very long files with adaptive execution.
        """
        lines = self.lines.filter(is_data_line())
        selected_files = _with_partition_period(
            self.files.filter("is_committed"), col("folder"), period
        )
        if files is None:
            joined = lines.join(selected_files, "file_id")
        else:
            joined = join_lookup(
                lines, selected_files.join(files, "file_id", "left_semi"), ["file_id"]
            )
        records = with_columns_evaluated_once(
            joined, record=from_csv("line_text", _POSITIONAL_SCHEMA)
        )
        return _map_positional_fields(
            records.select("*", "record.*"), period, "file_id", "line_no"
        )

    def inventory(self) -> DataFrame:
        """Return every listed file; `data_lines` is null for files with no lines at all."""
        line_counts = self.lines.groupBy("file_id").agg(
            count_if(is_data_line()).alias("data_lines")
        )
        return self.files.join(line_counts, "file_id", "left")


Report = ReportFolder | ReportTables
