"""On-disk dataset layouts. Writers and readers share one `Layout` to stay consistent."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tillstream.schema import (
    FIELDS,
    MERCHANT_FIELDS,
    MESSAGE_COLUMNS,
    REPORT_FIELDS,
    REPORT_TITLES,
    SPACED,
    UNLABELLED_FIELDS,
    text_columns,
)

BATCH_COLUMN = "batch"
# Directory where a streaming file sink logs its committed files.
MANIFEST = "_spark_metadata"

# RFC 4180 CSV: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
VERBATIM_CSV = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Layout:
    """A dataset's schema, file format and partitioning.

    `titles` maps columns to their stored names where they differ. `folders` lists the partition columns,
    which are stored as `Title=value` directories rather than in the files. Unless overridden in `options`,
    CSV uses Spark's default dialect: values are trimmed on write, and embedded quotes are escaped as `\\"`.
    """

    columns: Mapping[str, str]
    file_format: str = "csv"
    header: bool = False
    titles: Mapping[str, str] = field(default_factory=dict)
    folders: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def title(self, column: str) -> str:
        """Return the stored name of a column."""
        return self.titles.get(column, column)

    @property
    def folder_titles(self) -> list[str]:
        """The stored names of the partition columns, outermost first."""
        return [self.title(column) for column in self.folders]

    @property
    def text_folders(self) -> list[str]:
        """The string-typed partition columns."""
        return [name for name in self.folders if self.columns[name] == "string"]

    @property
    def carrier(self) -> str:
        """The first non-partition string column, which also stores values that are invalid as directory names."""
        return next(
            name
            for name, dtype in self.columns.items()
            if dtype == "string" and name not in self.folders
        )

    @property
    def file_options(self) -> dict[str, str]:
        """The data source options shared by readers and writers."""
        if self.file_format != "csv":
            return dict(self.options)
        return {"header": str(self.header).lower(), **self.options}

    def partitioned_by(self, *partition_columns: str) -> "Layout":
        """Return a copy partitioned by the given columns."""
        return replace(self, folders=partition_columns)

    def with_folder(self, name: str, dtype: str) -> "Layout":
        """Return a copy with a new column added as the innermost partition column."""
        return replace(
            self, columns={**self.columns, name: dtype}, folders=(*self.folders, name)
        )

    def inside_first_folder(self) -> "Layout":
        """Return the layout of a single top-level partition directory."""
        outermost, *inner = self.folders
        columns = {
            name: dtype for name, dtype in self.columns.items() if name != outermost
        }
        return replace(self, columns=columns, folders=tuple(inner))

    def by_batch(self) -> "Layout":
        """Return a copy with the micro-batch ID added as the innermost partition column."""
        return self.with_folder(BATCH_COLUMN, "bigint")


REPORT_TEXT = Layout(text_columns(REPORT_FIELDS), header=True, titles=REPORT_TITLES)
REPORT = replace(REPORT_TEXT, columns=text_columns(REPORT_FIELDS) | {"amount": "float"})
REPORT_BY_MONTH = REPORT.partitioned_by("txn_year", "txn_month")

MERCHANT_EXTRACT = Layout(
    text_columns(MERCHANT_FIELDS), header=True, titles=SPACED.keys
)
MERCHANT_EXTRACT_BY_YEAR = replace(
    MERCHANT_EXTRACT, header=False, folders=("txn_year",)
)

MESSAGES = Layout(MESSAGE_COLUMNS, "parquet")
ARCHIVE = Layout({"line_text": "string"}, "text", titles={"line_text": "value"})
NON_FRAUD = Layout(
    text_columns(UNLABELLED_FIELDS) | {"amount": "double"}, options=VERBATIM_CSV
)
FRAUD_FEED = Layout(text_columns(FIELDS))
SHORT_FRAUD_FEED = Layout(
    {
        "is_fraud": "string",
        "txn_year": "string",
        "txn_month": "string",
        "transaction_date": "string",
        "txn_time": "string",
        "merchant_name": "string",
        "merchant_city": "string",
        "amount": "double",
    }
)
