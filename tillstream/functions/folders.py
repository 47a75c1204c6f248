"""Encoding of partition values that are unsafe as directory names.

File systems reject some values as directory names, such as a 300-character year. Rows with such a value are
written to the `__OVERFLOW__` partition. For those rows, one string column, the carrier column, stores a JSON
array of its own value followed by the original values of all partition columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    octet_length,
    to_json,
    when,
)

OVERFLOW_PARTITION = "__OVERFLOW__"
# Escaping can triple the length of a directory name, which is limited to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 64


def _is_invalid_partition_value(name: str) -> Column:
    value = col(name)
    return (
        (octet_length(value) > _MAX_PARTITION_VALUE_BYTES)
        | value.contains("\0")
        | (value == OVERFLOW_PARTITION)
    ).eqNullSafe(True)


def encode_partition_columns(
    partition_cols: Sequence[str], carrier_col: str
) -> dict[str, Column]:
    """Return expressions that encode the partition and carrier columns for writing, keyed by column name."""
    encoded = when(
        reduce(or_, map(_is_invalid_partition_value, partition_cols)),
        to_json(array(carrier_col, *partition_cols)),
    )
    partition_exprs = {
        name: when(_is_invalid_partition_value(name), OVERFLOW_PARTITION).otherwise(
            col(name)
        )
        for name in partition_cols
    }
    return {carrier_col: encoded.otherwise(col(carrier_col)), **partition_exprs}


def is_overflow_partition(partition_cols: Sequence[str]) -> Column:
    """Return whether a row is in an overflow partition and needs `decode_partition_columns`."""
    return reduce(
        or_, (col(name).eqNullSafe(OVERFLOW_PARTITION) for name in partition_cols)
    )


def decode_partition_columns(
    partition_cols: Sequence[str], carrier_col: str
) -> dict[str, Column]:
    """Return expressions that restore the values encoded by `encode_partition_columns`."""
    values = from_json(carrier_col, "array<string>")
    is_encoded = is_overflow_partition(partition_cols)
    names = (carrier_col, *partition_cols)
    return {
        name: when(is_encoded, get(values, index)).otherwise(col(name))
        for index, name in enumerate(names)
    }
