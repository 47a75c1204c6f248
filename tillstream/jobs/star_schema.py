"""Star schema of legitimate transactions for dashboards, with surrogate keys that are stable across loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillstream.functions.moments import utc_midnight
from tillstream.functions.money import MONEY_TYPE, exact_local_currency
from tillstream.functions.text import empty_to_null
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.ordered import BLOCK, with_running_totals
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize, scratch_path, scratch_scope
from tillstream.schema import CARD_KEYS, DEFAULT_RATE, ddl, text_columns
from tillstream.sinks.folders import VersionedFolder
from tillstream.sources.tables import load_transactions

DIMENSIONS = {
    "card": CARD_KEYS,
    "merchant": ("merchant_name", "mcc"),
    "place": ("merchant_city", "merchant_state"),
}
FACT_TABLE = "facts"
_MEASURES = {"moment": "timestamp", "usd": MONEY_TYPE, "local_amount": MONEY_TYPE}
_TABLE_SCHEMAS = {
    FACT_TABLE: {"load_no": "int"}
    | {f"{name}_key": "bigint" for name in DIMENSIONS}
    | _MEASURES,
    **{
        name: {f"{name}_key": "bigint"} | text_columns(columns)
        for name, columns in DIMENSIONS.items()
    },
}
# Number of hash buckets used to assign surrogate keys in parallel.
_SURROGATE_KEY_BUCKETS = 4096


def _natural_key(dimension: str) -> Column:
    """Return a dimension's natural key as a struct, which makes joins on it null-safe."""
    return struct(
        *(empty_to_null(col(name)).alias(name) for name in DIMENSIONS[dimension])
    ).alias("member")


class StarSchema:
    """A fact table and three dimensions. Each load commits to all four tables with a single rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = VersionedFolder(spark, path)

    def load(
        self, transactions: DataFrame, load_no: int, rate: float = DEFAULT_RATE
    ) -> bool:
        """Append legitimate transactions and their new dimension members.

        Returns True if the load was written, or False if `load_no` was already committed.
        """
        legitimate_df = keep_legitimate(transactions)

        def write_tables(path: str) -> None:
            facts_df = with_parsed(legitimate_df, "moment", "usd")
            for name in DIMENSIONS:
                self._new_members(legitimate_df, name).write.parquet(f"{path}/{name}")
                keys_df = self.table(name, path).select(
                    f"{name}_key", _natural_key(name)
                )
                facts_df = (
                    facts_df.select("*", _natural_key(name))
                    .join(keys_df, "member")
                    .drop("member")
                )
            local_amount = exact_local_currency(col("usd"), rate).try_cast(MONEY_TYPE)
            output_df = facts_df.withColumns(
                {"load_no": lit(load_no), "local_amount": local_amount}
            )
            output_df.select(*_TABLE_SCHEMAS[FACT_TABLE]).write.parquet(
                f"{path}/{FACT_TABLE}"
            )

        with scratch_scope(self._spark):
            return self._loads.commit(load_no, write_tables)

    def table(self, name: str, *staging_paths: str) -> DataFrame:
        """Read the fact table or a dimension from all committed loads and any given staging paths."""
        load_paths = [*map(self._loads.path_of, self._loads.numbers()), *staging_paths]
        return self._spark.read.schema(ddl(_TABLE_SCHEMAS[name])).parquet(
            *(f"{path}/{name}" for path in load_paths)
        )

    def joined(self) -> DataFrame:
        """Return the fact table joined to all dimensions."""
        df = self.table(FACT_TABLE)
        for name in DIMENSIONS:
            df = df.join(self.table(name), f"{name}_key")
        return df.select(
            "load_no",
            *(column for name in DIMENSIONS for column in _TABLE_SCHEMAS[name]),
            *_MEASURES,
        )

    def _new_members(self, transactions: DataFrame, name: str) -> DataFrame:
        """Return members missing from the dimension, with surrogate keys starting after its current maximum."""
        dim_df = self.table(name)
        max_key = dim_df.agg(F.max(f"{name}_key")).first()[0] or 0
        new_df = (
            transactions.select(_natural_key(name))
            .distinct()
            .join(dim_df.select(_natural_key(name)), "member", "left_anti")
        )
        bucketed_df = materialize(
            new_df.withColumn(
                BLOCK, pmod(xxhash64("member"), lit(_SURROGATE_KEY_BUCKETS))
            ),
            name,
        )
        numbered_df = with_running_totals(bucketed_df, [], "member", number=lit(1))
        return numbered_df.select(
            (col("number") + max_key).alias(f"{name}_key"), "member.*"
        )


def load_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source table in two increments (pre-2023, then the rest) and return the denormalized facts."""
    star = StarSchema(spark, scratch_path(spark, "star"))
    parsed_df = with_parsed(load_transactions(spark, sf_dir), "moment")
    is_before_2023 = (col("moment") < lit(utc_midnight(2023, 1, 1))).eqNullSafe(True)
    for load_no, predicate in enumerate([is_before_2023, ~is_before_2023], start=1):
        star.load(parsed_df.filter(predicate).drop("moment"), load_no)
    return star.joined()
