"""Console output for inspecting DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order: Sequence[str] = ()
) -> DataFrame:
    """Print the first `num_rows` rows without truncation, then the schema, and return those rows.

    With `order`, each task emits only its local top N rows; without it, the scan stops early.
    """
    preview_df = (df.orderBy(*order) if order else df).limit(num_rows)
    preview_df.show(num_rows, truncate=False)
    preview_df.printSchema()
    return preview_df


def print_rows(df: DataFrame, num_rows: int | None = None) -> None:
    """Print all rows, or the first `num_rows`, one per line. Rows are fetched one partition at a time."""
    for row in (df if num_rows is None else df.limit(num_rows)).toLocalIterator():
        print(*row, sep="\t")
