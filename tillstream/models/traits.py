"""Per-transaction categorical features (traits) used by the models. The fraud label is excluded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    concat,
    floor,
    lit,
    size,
    struct,
    transform,
    trim,
    upper,
    when,
)

from tillstream.functions import moments, money
from tillstream.functions.text import parse_error_list, non_empty, null_to_empty

TRAITS = ("channel", "category", "place", "time_of_day", "amount_band", "error_kind")


def _normalised(name: str) -> Column:
    return upper(trim(null_to_empty(col(name))))


def _scalar_trait_values() -> list[Column]:
    time_bin = floor(moments.minute_of_day(col("txn_time")) / (2 * moments.HOUR))
    # asinh is log-like but also defined for refunds (negative amounts). Bins grow by a factor of about 1.6.
    amount_bin = floor(2 * asinh(money.usd(col("amount"))))
    bin_labels = (
        null_to_empty(bin_index.cast("string")) for bin_index in (time_bin, amount_bin)
    )
    return [*map(_normalised, ("use_chip", "mcc", "merchant_state")), *bin_labels]


def error_kinds() -> Column:
    """Return an array of distinct errors, or an array with one empty string if there are none."""
    errors = parse_error_list(_normalised("errors"))
    return coalesce(
        when(non_empty("errors"), when(size(errors) > 0, errors)), array(lit(""))
    )


def trait_values() -> Column:
    """Return only the values of `transaction_traits`, in `TRAITS` order with all errors last."""
    return concat(array(*_scalar_trait_values()), error_kinds())


def transaction_traits() -> Column:
    """Return an array of (`trait`, `value`) structs with non-null string values. Each error gets its own entry."""
    scalar_values = _scalar_trait_values()

    def make_entry(trait: str, value: Column) -> Column:
        return struct(lit(trait).alias("trait"), value.alias("value"))

    errors = parse_error_list(_normalised("errors"))
    error_entries = when(
        non_empty("errors") & (size(errors) > 0),
        transform(errors, lambda x: make_entry(TRAITS[-1], x)),
    )
    return concat(
        array(*map(make_entry, TRAITS, scalar_values)),
        error_entries.otherwise(array(make_entry(TRAITS[-1], lit("")))),
    )
