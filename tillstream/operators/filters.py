"""Row filters by fraud flag, period and payload. Flag matching is exact and case-sensitive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillstream.schema import FRAUD, LEGITIMATE

# Sentinel year for undated transactions.
UNDATED_YEAR = "-1"


def keep_legitimate(
    transactions: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Keep transactions flagged as legitimate, optionally including those with a null flag."""
    fraud_flag = col("is_fraud")
    is_legitimate = fraud_flag == LEGITIMATE
    return transactions.filter(
        is_legitimate | fraud_flag.isNull() if keep_unlabelled else is_legitimate
    )


def keep_fraud(transactions: DataFrame) -> DataFrame:
    """Keep transactions flagged as fraud."""
    return transactions.filter(col("is_fraud") == FRAUD)


def keep_labelled(transactions: DataFrame) -> DataFrame:
    """Keep transactions flagged as either fraud or legitimate."""
    return transactions.filter(col("is_fraud").isin(FRAUD, LEGITIMATE))


def drop_fraud(transactions: DataFrame) -> DataFrame:
    """Drop transactions flagged as fraud, keeping those with null or unknown flags."""
    return transactions.filter(~col("is_fraud").eqNullSafe(FRAUD))


def keep_payloads(messages: DataFrame) -> DataFrame:
    """Drop messages with a null payload. Empty payloads are kept."""
    return messages.filter(col("msg_value").isNotNull())


@dataclass(frozen=True)
class Period:
    """A date filter matching one year, one month, the same month of every year, or all dated rows.

    Integers are compared numerically, so 9 matches `09`. Strings must match exactly.
    """

    year: int | str | None = None
    month: int | str | None = None

    def holds_year(self, year: Column) -> Column:
        """Check whether a year is in the period. Null and undated years are excluded by default."""
        return year != UNDATED_YEAR if self.year is None else _equals(year, self.year)

    def holds_month(self, month: Column) -> Column:
        """Check whether a month is in the period."""
        return lit(True) if self.month is None else _equals(month, self.month)


ALL_DATED = Period()


def _equals(column: Column, value: int | str) -> Column:
    return (column if isinstance(value, str) else column.try_cast("int")) == value


def keep_period(rows: DataFrame, period: Period = ALL_DATED) -> DataFrame:
    """Keep rows whose `txn_year` and `txn_month` fall within the period."""
    return rows.filter(
        period.holds_year(col("txn_year")) & period.holds_month(col("txn_month"))
    )
