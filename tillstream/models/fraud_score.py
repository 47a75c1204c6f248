"""Batch and streaming fraud scoring using logistic regression on categorical features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit, transform
from pyspark.sql.streaming import StreamingQuery

from tillstream.layouts import Layout
from tillstream.models.traits import transaction_traits
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_labelled
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize, scratch_path
from tillstream.schema import FIELDS, FRAUD, POSITION_COLUMNS
from tillstream.sinks.folders import finish_replacement, replace_folder
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic, load_transactions
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import DEFAULT_TRIGGER, append_stream

SCORES_LAYOUT = Layout(
    POSITION_COLUMNS | {"is_fraud": "string", "fraud_score": "double"}, "parquet"
)


def _categorical_features() -> Column:
    """Encode a transaction's traits as an array of `trait=value` strings."""
    return transform(
        transaction_traits(), lambda entry: concat_ws("=", entry.trait, entry.value)
    )


def train_fraud_model(
    transactions: DataFrame, model_path: str, min_frequency: float = 1e-5
) -> None:
    """Train on rows labelled as fraud or legitimate, and save the model to `model_path`.

    Rows with identical traits and label are aggregated into one weighted example, so each optimiser
    iteration scales with the number of distinct combinations rather than the row count. A value gets
    a coefficient if it occurs at least twice and in at least a `min_frequency` fraction of rows. Rare
    and unseen values are ignored, which bounds the model size regardless of the table size.
    """
    spark = transactions.sparkSession
    label = (col("is_fraud") == FRAUD).cast("double")
    examples = keep_labelled(transactions).select(
        _categorical_features().alias("categories"), label.alias("label")
    )
    # Add one empty example per class so the model is still defined when a class has no rows.
    placeholders = spark.range(0, 2, 1, 1).select(array(), "id")
    weighted = materialize(
        examples.union(placeholders).groupBy("categories", "label").count(), "examples"
    )

    min_count = max(2, min_frequency * weighted.agg(F.sum("count")).first()[0])
    by_category = weighted.select(
        explode("categories").alias("category"), "count"
    ).groupBy("category")
    frequent_categories = by_category.agg(F.sum("count").alias("rows")).filter(
        col("rows") >= min_count
    )
    vocabulary = sorted(row.category for row in frequent_categories.collect()) or [""]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "categories", "features")
    regression = LogisticRegression(weightCol="count", regParam=0.003, maxIter=15)
    model = Pipeline(stages=[encoder, regression]).fit(weighted)
    replace_folder(spark, model_path, model.save)


def with_fraud_score(transactions: DataFrame, model_path: str) -> DataFrame:
    """Add `fraud_score`, the fraud probability predicted by a saved model. Rows are scored independently."""
    finish_replacement(transactions.sparkSession, model_path)
    scored = PipelineModel.load(model_path).transform(
        transactions.withColumn("categories", _categorical_features())
    )
    return scored.select(
        *transactions.columns, vector_to_array("probability")[1].alias("fraud_score")
    )


def train_and_score_transactions(
    transactions: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on transactions before `split_date` and score those on or after it."""
    dated = with_parsed(transactions, "txn_date")
    is_training = col("txn_date") < lit(split_date)
    train_fraud_model(dated.filter(is_training), model_path)
    return with_fraud_score(dated.filter(~is_training).select(*FIELDS), model_path)


def start_fraud_scoring(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    model_path: str,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Start a query that scores each parseable message with a saved model and appends the result to `output`."""
    valid_messages = decode_json(source.stream(spark, checkpoint, start)).filter(
        "is_readable"
    )
    scored = with_fraud_score(valid_messages, model_path)
    return append_stream(scored, output, SCORES_LAYOUT, checkpoint, trigger)


def fraud_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the source table's transactions from 2023 onwards with a model trained on earlier years."""
    transactions = load_transactions(spark, sf_dir)
    return train_and_score_transactions(
        transactions, date(2023, 1, 1), scratch_path(spark, "model")
    )


def stream_fraud_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the source table, then score the stored messages as a stream."""
    model_path = scratch_path(spark, "model")
    train_fraud_model(load_transactions(spark, sf_dir), model_path)
    output = drain(
        start_fraud_scoring, spark, load_topic(sf_dir), model_path=model_path
    )
    return read_folder(spark, output, SCORES_LAYOUT)
