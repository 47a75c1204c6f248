"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and nullability constraints, then sort rows using double columns as the last sort keys."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(sortable_fields, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> bool:
    """Compare two columns, with a relative tolerance for doubles because summation order can differ."""
    if actual.equals(expected):
        return True
    if actual.type != pa.float64() or not actual.is_null().equals(expected.is_null()):
        return False
    abs_error = pc.abs(pc.subtract(actual, expected))
    return pc.all(pc.less_equal(abs_error, pc.multiply(pc.abs(expected), 1e-9))).as_py()


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as `sql` run by DuckDB over `tables_dir`."""
    actual = _normalize_table(result_df.toArrow())
    with connect_duckdb(tables_dir) as connection:
        expected = _normalize_table(connection.sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    if actual.num_rows == expected.num_rows and all(
        map(_values_match, actual.columns, expected.columns)
    ):
        return
    row_pairs = zip(actual.to_pylist(), expected.to_pylist())
    first_mismatch = next((pair for pair in row_pairs if pair[0] != pair[1]), None)
    raise AssertionError(
        f"{actual.num_rows} rows for {expected.num_rows}; first difference: {first_mismatch}"
    )
