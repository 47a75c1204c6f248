"""Prepare training tokens: filter toxic text, deduplicate lines and documents, decontaminate, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last preserves the input columns and returns one row per id: rows with a null id are dropped,
and duplicate ids resolve to the maximum text value. Null and empty texts pass through unchanged and encode to just
the BOS and EOS ids. Long texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.pieces import encode_pieces
from tillstream.llm.queries import PIECE_MODEL, read_table, stored_toxicity_model
from tillstream.llm.toxicity import drop_toxic
from tillstream.llm.working import stored_result
from tillstream.plans.scratch import materialize, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, stored_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left with no content, and recompute `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return `doc_id`, `n_tokens`, packed `ids` and the decoded text's SHA-256."""
    encoded_df = encode_pieces(docs, PIECE_MODEL, round_trip=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", filter_contaminated),
    ("sentencepiece", encode),
]


@stored_result
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    """Run the pipeline in the Spark session configured by `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("tillstream corpus").getOrCreate()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
