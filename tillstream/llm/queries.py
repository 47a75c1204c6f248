"""Per-document reports that run each operator with production settings on a directory of stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tillstream.llm import top_k, toxicity
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.jaccard_join import near_duplicate_groups
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.line_dedup import dedup_lines
from tillstream.llm.pieces import encode_pieces
from tillstream.llm.substring_dedup import remove_repeats
from tillstream.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def _sha256(column: Column | str, name: str) -> Column:
    return sha2(column, 256).alias(f"{name}_sha256")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many bytes of each document fall in duplicated 200-byte substrings, with a digest of the rest."""
    deduplicated = remove_repeats(read_table(spark, sf_dir, "documents"))
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    n_spans = size("spans").cast("long")
    with_counts = deduplicated.withColumns({"n_removed": n_removed, "n_spans": n_spans})
    return with_counts.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept", "kept")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (at least 80% Jaccard similarity)."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licence families detected in each document, with the matching paragraphs."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    decoded = encode_pieces(
        read_table(spark, sf_dir, "documents"), PIECE_MODEL, round_trip=True
    )
    return decoded.select(
        "doc_id", "n_tokens", _sha256("ids", "ids"), _sha256("decoded", "decoded")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by quantised inner product, excluding self-matches."""
    vectors = top_k.quantise(read_table(spark, sf_dir, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), WORD_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a count and digest of matched items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(
            concat_ws(",", sort_array(col("item_ids").cast("array<string>"))), "items"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line exactly or within edit distance 1."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def stored_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the stored labels, holding out one third for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out from training."""
    scores = stored_toxicity_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
