"""Flag transactions at merchants that the cardholder has never used."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import MONEY_TYPE
from tillstream.functions.text import non_empty
from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize, scratch_path, scratch_scope
from tillstream.plans.shaping import AUTO, prefilter_by_keys
from tillstream.schema import POSITION_KEYS, POSITION_COLUMNS, text_columns
from tillstream.sinks.files import COMMITTED_BATCHES, append_batch, append_rows
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic, load_transactions
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import for_each_batch, require_matching_checkpoint

_VISIT_KEYS = ["user_id", "merchant_name"]
FIRST_VISITS_LAYOUT = Layout(
    POSITION_COLUMNS
    | text_columns(_VISIT_KEYS)
    | {"usd": MONEY_TYPE, "history_rows": "bigint", "merchant_known": "boolean"},
    "parquet",
)
_BUCKETED_VISITS_LAYOUT = Layout(text_columns(_VISIT_KEYS), "parquet").with_folder(
    "bucket", "int"
)


def _bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(*_VISIT_KEYS), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class KnownVisits:
    """Lookup tables built from legitimate transaction history. Keys are unique to avoid join fan-out."""

    visits: DataFrame
    holders: DataFrame
    merchants: DataFrame
    buckets: int

    @classmethod
    def from_history(
        cls, transactions: DataFrame, visits_per_bucket: int = 1_000_000
    ) -> "KnownVisits":
        """Aggregate the history into a static snapshot, with visits partitioned by hash bucket."""
        spark = transactions.sparkSession
        visits = materialize(
            keep_legitimate(transactions).groupBy(*_VISIT_KEYS).count(), "visits"
        )
        cardholders = visits.groupBy("user_id").agg(
            F.sum("count").alias("history_rows")
        )
        merchants = visits.select("merchant_name", lit(True).alias("known")).distinct()
        num_buckets = visits.count() // visits_per_bucket + 1
        path = scratch_path(spark, "visit-buckets")
        append_rows(
            visits.withColumn("bucket", _bucket(num_buckets)),
            path,
            _BUCKETED_VISITS_LAYOUT,
            AUTO,
        )
        bucketed = read_folder(spark, path, _BUCKETED_VISITS_LAYOUT)
        return cls(
            bucketed,
            materialize(cardholders, "holders"),
            materialize(merchants, "merchants"),
            num_buckets,
        )

    def visits_near(self, transactions: DataFrame) -> DataFrame:
        """Return the visits in the same hash buckets as the transactions, pruning all other partitions."""
        bucket_ids = transactions.agg(collect_set(_bucket(self.buckets))).first()[0]
        return self.visits.filter(col("bucket").isin(bucket_ids))

    def first_visits(self, transactions: DataFrame) -> DataFrame:
        """Return transactions by known cardholders at merchants that are not in their history.

        Visits are prefiltered by join key to keep the shuffle small for small batches.
        """
        candidate_visits = prefilter_by_keys(
            self.visits_near(transactions), transactions, _VISIT_KEYS
        )
        new_visits = transactions.join(candidate_visits, _VISIT_KEYS, "left_anti").join(
            self.holders, "user_id"
        )
        enriched = new_visits.join(self.merchants, "merchant_name", "left")
        return enriched.withColumn("merchant_known", isnotnull("known")).drop("known")


def start_first_visits(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    history: DataFrame,
    trigger: str = "1 minute",
    start: str = EARLIEST,
) -> StreamingQuery:
    """Start a query that appends transactions at merchants new to the cardholder. `history` is not refreshed."""
    require_matching_checkpoint(spark, f"{output}/{COMMITTED_BATCHES}", checkpoint)
    known_visits = KnownVisits.from_history(history)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            append_batch(
                known_visits.first_visits(materialize(batch, "batch")),
                batch_id,
                output,
                FIRST_VISITS_LAYOUT,
            )

    decoded = decode_json(
        source.stream(spark, checkpoint, start), [*_VISIT_KEYS, "amount"]
    )
    parsed = with_parsed(decoded.filter(non_empty(*_VISIT_KEYS)), "usd").select(
        *POSITION_KEYS, *_VISIT_KEYS, "usd"
    )
    return for_each_batch(parsed, process_batch, checkpoint, trigger)


def stream_first_time_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages against the source table and return the flagged transactions."""
    output = drain(
        start_first_visits,
        spark,
        load_topic(sf_dir),
        history=load_transactions(spark, sf_dir),
    )
    return read_folder(spark, output, FIRST_VISITS_LAYOUT)
