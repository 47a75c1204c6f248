"""Column expressions for monetary amounts.

Amounts are parsed in two ways. The report drops the first character and casts the rest to a
32-bit float, which keeps new report files comparable with existing ones. The exact parser,
`usd`, handles refunds and thousands separators and is used by the analyses.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    shiftright,
    substr,
    translate,
    try_add,
    try_multiply,
    when,
)

from tillstream.schema import DEFAULT_RATE

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_NUMBER_PARTS_PATTERN = r"^\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"
_SAFE_DECIMAL_PATTERN = r"^[+-]?[0-9]{1,10}(?:\.[0-9]{0,6})?\z"
_ZEROS = "0" * 40
_DOLLARS_PATTERN = r"(?:[0-9]{1,9}|[0-9]{1,3}(?:,[0-9]{3}){1,2})\.[0-9]{2}"
_PLAIN_CHARGE_PATTERN = r"^\$[0-9]{1,9}\.[0-9]{2}\z"
_CHARGE_OR_REFUND_PATTERN = (
    rf"^ *(?:(?:\$-?|-\$){_DOLLARS_PATTERN}|\(\${_DOLLARS_PATTERN}\)) *\z"
)


def strip_symbol(amount: Column) -> Column:
    """Drop the first character, whether or not it is a currency symbol."""
    return substr(amount, lit(2))


def parse_float(text: Column) -> Column:
    """Parse a string as a 32-bit float; null if it is not numeric."""
    return text.try_cast("float")


def parse_double(text: Column) -> Column:
    """Parse a string as a 64-bit float; null if it is not numeric."""
    return text.try_cast("double")


def to_local_currency(dollars: Column, rate: float = DEFAULT_RATE) -> Column:
    """Apply the rate in 32-bit float arithmetic. An integer rate would widen the product in ANSI mode."""
    return dollars * lit(rate).cast("float")


def report_amount(amount: Column, rate: float = DEFAULT_RATE) -> Column:
    """Compute the report amount in local currency: `$40.81` gives 979440.06, `($9.00)` gives null."""
    return to_local_currency(parse_float(strip_symbol(amount)), rate)


def exact_report_amount(amount: Column, rate: float = DEFAULT_RATE) -> Column:
    """Compute the report amount in decimal arithmetic: `$40.81` gives 979440.00.

    The input is used at full precision, regardless of its length, and the product is rounded only once.
    """
    text = strip_symbol(amount)
    numerator, denominator = Decimal(str(rate)).as_integer_ratio()
    product = _truncated_product(text, 200 * abs(numerator))
    in_range = product < Decimal(2 * 10**18 * denominator)
    half_cents = when(in_range, call_function("div", product, lit(denominator)))
    sign = when(text.rlike(r"^\s*-") != (numerator < 0), -1).otherwise(1)
    return when(
        text.rlike(_NUMBER_PATTERN), from_cents(sign * shiftright(half_cents + 1, 1))
    ).try_cast(MONEY_TYPE)


def _truncated_product(number: Column, factor: int) -> Column:
    """Return the integer part of `abs(number) * factor`; null on overflow."""
    decimal_product = floor(F.abs(number.try_cast("decimal(16,6)")) * factor)
    return when(number.rlike(_SAFE_DECIMAL_PATTERN), decimal_product).otherwise(
        _long_multiplication(number, factor)
    )


def _long_multiplication(number: Column, factor: int) -> Column:
    """Compute `_truncated_product` digit by digit, for arbitrary-precision input."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    point_offset = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    # Clamp the decimal point to the zero padding. Beyond it the result is the same: zero or overflow.
    point_pos = (
        greatest(least(point_offset, lit(len(_ZEROS))), lit(1 - len(_ZEROS)))
        + len(_ZEROS)
    ).cast("int")
    padded = concat(
        lit(_ZEROS), digits, repeat(lit("0"), point_pos - len(_ZEROS) - length(digits))
    )
    carry = aggregate(
        regexp_extract_all(reverse(substr(padded, point_pos + 1)), lit("."), 0),
        lit(0).cast("bigint"),
        lambda acc, digit: call_function(
            "div", digit.cast("bigint") * factor + acc, lit(10)
        ),
    )
    return try_add(
        try_multiply(left(padded, point_pos).try_cast("decimal(38,0)"), lit(factor)),
        carry,
    )


def exact_local_currency(dollars: Column, rate: float = DEFAULT_RATE) -> Column:
    """Multiply a decimal amount by the rate without converting to floating point."""
    return try_multiply(dollars, lit(Decimal(str(rate))))


def parse_decimal(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a string as a decimal, rounding half away from zero; null if it is not numeric or overflows."""
    # Rescaling 1e-999999999 would build a billion-digit power of ten.
    underflows = F.abs(parse_double(text)) < 1e-39
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(underflows, "0").otherwise(text).try_cast(decimal_type),
    )


def usd(amount: Column) -> Column:
    """Parse a charge (`$N`) or refund (`$-N`, `-$N` or `($N)`) as an exact signed decimal; otherwise null."""
    # Fast path: most amounts are plain charges that only need the currency symbol stripped.
    plain_charge = when(amount.rlike(_PLAIN_CHARGE_PATTERN), strip_symbol(amount))
    return plain_charge.when(
        amount.rlike(_CHARGE_OR_REFUND_PATTERN), translate(amount, "($,) ", "-")
    ).try_cast(MONEY_TYPE)


def to_cents(dollars: Column) -> Column:
    """Convert decimal dollars to integer cents, which are far cheaper to sort and sum."""
    return (dollars * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to decimal dollars."""
    return cents * lit(Decimal("0.01"))


def total(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def total_charged(amount: Column) -> Column:
    """Sum the positive amounts in a group."""
    return total(when(amount > 0, amount))


def total_refunded(amount: Column) -> Column:
    """Sum the negative amounts in a group and return the absolute value."""
    return total(when(amount < 0, -amount))
