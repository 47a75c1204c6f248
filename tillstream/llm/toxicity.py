"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is seeded with a few English insults and learns words and stems in any language from
the labels. Training features use out-of-fold lexicon weights, so training texts are treated like unseen
texts. One fold is held out from tree training for calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, length, lit, pmod, xxhash64

from tillstream import filesystem
from tillstream.llm.batches import Batches, slice_text_batches
from tillstream.llm.corpus import (
    select_deduplicated_texts,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from tillstream.llm.parity import build_shingle_sets
from tillstream.llm.toxicity_features import (
    SEED_LEXICON,
    Lexicon,
    Tokens,
    extract_dense_features,
    lookup_indices,
)
from tillstream.llm.working import working_steps
from tillstream.plans.scratch import materialize
from tillstream.sinks.folders import commit_folder

THRESHOLD = 0.7
_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Term weights use the Wilson lower confidence bound of the term's toxicity rate, at this z-score.
_WILSON_Z_SCORE = 2.5
_MIN_WEIGHT = 0.1
# Together with the term limit, this bounds the lexicon size. Longer words are matched by their stems.
_MAX_TERM_LENGTH = 64
_TRAINING_ROWS_PER_TASK = 10_000
# Isotonic regression produces many ties. Blending in this fraction of the raw score preserves the ranking.
_TIE_BREAK = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. If `trees` is None (missing or single-class labels), every text scores `prior`."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that the text as a whole is toxic.

        The score depends only on the text, and null text is treated as empty. Rows are scored independently,
        including duplicates and rows with null ids. Empty input returns no rows. Other columns are ignored.
        """
        texts = select_texts(docs)
        if self.trees is None:
            return texts.select("doc_id", lit(self.prior).alias("score"))
        features = _with_features(texts.withColumn("fold", lit(0)), self.lexicon)
        calibrated = self.calibration.transform(_with_raw_score(features, self.trees))
        score = (1 - _TIE_BREAK) * F.col("score") + _TIE_BREAK * F.col("raw")
        return calibrated.select("doc_id", score.alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically to a new directory."""

        def write(folder: str) -> None:
            spark.createDataFrame(pa.table({"prior": [self.prior]})).write.parquet(
                f"{folder}/prior"
            )
            if self.trees is not None:
                terms = pa.table(
                    {"term": self.lexicon.terms, "weight": self.lexicon.weights[0]}
                )
                spark.createDataFrame(terms).write.parquet(f"{folder}/lexicon")
                self.trees.save(f"{folder}/trees")
                self.calibration.save(f"{folder}/calibration")

        if not commit_folder(spark, path, write):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        prior = spark.read.parquet(f"{path}/prior").first().prior
        if not filesystem.exists(spark, f"{path}/trees"):
            return cls(prior)
        terms, weights = spark.read.parquet(f"{path}/lexicon").toArrow().columns
        lexicon = Lexicon(terms.combine_chunks(), weights.to_numpy()[None])
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            prior, lexicon, trees, IsotonicRegressionModel.load(f"{path}/calibration")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 200_000,
    trees: int = 20,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training samples at most `max_rows` labels by id hash, and considers the `max_terms` terms with the
    highest document frequency in toxic texts. Null labels and ids are ignored, documents with conflicting
    labels are treated as toxic, and texts are deduplicated.
    """
    targets = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sample = broadcast(targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows))
    with working_steps(docs.sparkSession):
        examples = materialize(
            _deduplicate_examples(
                select_deduplicated_texts(docs).join(sample, "doc_id")
            ),
            "examples",
        )
        counts = {
            (row.fold, row.label): row["count"]
            for row in examples.groupBy("fold", "label").count().collect()
        }
        num_examples = sum(counts.values())
        prior = sum(count for (_, label), count in counts.items() if label) / max(
            num_examples, 1
        )
        if len({label for fold, label in counts if fold != _CALIBRATION_FOLD}) < 2:
            return ToxicityModel(prior)

        terms = _select_candidate_terms(examples, max_terms)
        doc_freqs = _compute_document_frequencies(examples, terms)
        out_of_fold_lexicon = _build_weighted_lexicon(
            terms, doc_freqs.sum(axis=0) - doc_freqs, prior
        )
        features = materialize(
            _with_features(examples, out_of_fold_lexicon), "features"
        )
        features = features.repartition(
            -(-num_examples // _TRAINING_ROWS_PER_TASK)
        ).sortWithinPartitions("family")
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            stepSize=0.3,
            maxBins=256,
            minInstancesPerNode=5,
            seed=0,
        )
        gbt_model = gbt.fit(
            _with_feature_vector(features.filter(F.col("fold") != _CALIBRATION_FOLD))
        )
        calibration = _calibrate(
            _with_raw_score(
                features.filter(F.col("fold") == _CALIBRATION_FOLD), gbt_model
            )
        )
    return ToxicityModel(
        prior,
        _build_weighted_lexicon(terms, doc_freqs.sum(axis=0, keepdims=True), prior),
        gbt_model,
        calibration,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, deduplicated by id and with all columns preserved."""
    toxic_docs = model.score(deduplicate_by_id(docs)).filter(
        F.col("score") >= threshold
    )
    return exclude_ids(docs, materialize(toxic_docs, "toxic"))


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, which near-duplicates usually share, and assign `fold` from that hash."""

    def compute_minhashes(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            minhashes = np.uint64(
                [
                    shingles[:1].sum()
                    for shingles in build_shingle_sets(batch["text"], 5)
                ]
            )
            yield pa.record_batch(
                {
                    "family": minhashes.view(np.int64),
                    "label": batch["label"],
                    "text": batch["text"],
                }
            )

    hashed = labelled.mapInArrow(
        compute_minhashes, "family long, label int, text string"
    )
    deduplicated = hashed.groupBy("family", "label").agg(F.min("text").alias("text"))
    return deduplicated.withColumn("fold", pmod("family", lit(_NUM_FOLDS)).cast("int"))


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the seed words, then the top terms by document frequency in toxic texts (minimum frequency 2)."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = Tokens(batch["text"])
            encoded = tokens.terms().dictionary_encode()
            counts = np.bincount(
                tokens.uses(encoded.indices.to_numpy())[1],
                minlength=len(encoded.dictionary),
            )
            yield pa.record_batch({"term": encoded.dictionary, "texts": counts})

    partial_counts = examples.filter("label = 1").mapInArrow(
        count_terms, "term string, texts long"
    )
    valid_counts = partial_counts.filter(length("term").between(1, _MAX_TERM_LENGTH))
    doc_freqs = (
        valid_counts.groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    top_terms = (
        doc_freqs.orderBy(desc("texts"), "term").limit(max_terms).toArrow()["term"]
    )
    return pa.chunked_array([pa.array(SEED_LEXICON), *top_terms.chunks]).unique()


def _compute_document_frequencies(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return document frequencies indexed by [fold, label, term].

    A text that contains a seed word counts only towards its seed words, as they already explain its label.
    """
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(terms)
    count_cols = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]

    def count_terms(batches: Batches) -> Batches:
        counts = np.zeros((len(count_cols), len(broadcast_terms.value)), np.int64)
        for batch in slice_text_batches(batches):
            tokens = Tokens(batch["text"])
            doc_indices, term_ids = tokens.uses(
                lookup_indices(tokens.terms(), broadcast_terms.value)
            )
            is_seed = term_ids < len(SEED_LEXICON)
            is_informative = (
                is_seed
                | (np.bincount(doc_indices, is_seed, batch.num_rows) == 0)[doc_indices]
            )
            doc_indices = doc_indices[is_informative]
            term_ids = term_ids[is_informative]
            cell = (
                2 * batch["fold"].to_numpy().astype(np.int64)
                + batch["label"].to_numpy()
            )
            np.add.at(counts.ravel(), cell[doc_indices] * counts.shape[1] + term_ids, 1)
        seen_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen_ids, *counts[:, seen_ids]], names=["term", *count_cols]
        )

    partial_counts = examples.mapInArrow(
        count_terms, ", ".join(f"{name} long" for name in ("term", *count_cols))
    )
    seen_ids, *totals = (
        col.to_numpy()
        for col in partial_counts.groupBy("term").sum(*count_cols).toArrow().columns
    )
    counts = np.zeros((len(count_cols), len(terms)))
    counts[:, seen_ids] = totals
    return counts.reshape(_NUM_FOLDS, 2, -1)


def _build_weighted_lexicon(
    terms: pa.Array, doc_freqs: np.ndarray, prior: float
) -> Lexicon:
    """Weight each term by how far the Wilson lower bound of its toxicity rate exceeds the prior.

    `doc_freqs` is indexed by [weight set, label, term].
    """
    clean, toxic = doc_freqs[:, 0], doc_freqs[:, 1]
    total = clean + toxic
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic * clean / np.maximum(total, 1) + z_squared / 4
    )
    weights = ((toxic + z_squared / 2 - margin) / (total + z_squared) - prior) / (
        1 - prior
    )
    weights[:, : len(SEED_LEXICON)] = ((toxic + z_squared) / (total + z_squared))[
        :, : len(SEED_LEXICON)
    ]
    weights[weights < _MIN_WEIGHT] = 0
    has_weight = weights.any(axis=0)
    return Lexicon(terms.filter(has_weight), weights[:, has_weight].astype(np.float32))


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace `text` with `dense` features, computed using the lexicon weights for the row's `fold`."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(
        (lexicon.terms, lexicon.weights)
    )

    def featurise(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            dense = extract_dense_features(
                batch["text"],
                Lexicon(*broadcast_lexicon.value),
                batch["fold"].to_numpy(),
            )
            lists = pa.FixedSizeListArray.from_arrays(
                dense.ravel(), dense.shape[1]
            ).cast(pa.list_(pa.float64()))
            yield batch.drop_columns("text").append_column("dense", lists)

    return texts.mapInArrow(
        featurise,
        texts.drop("text").withColumn("dense", lit(None).cast("array<double>")).schema,
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("dense")))


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(_with_feature_vector(df)).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _calibrate(holdout: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of label on raw score, adding endpoints so that a small fold still spans [0, 1]."""
    endpoints = holdout.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.col("id").cast("int")
    )
    points = holdout.select("raw", "label").union(endpoints)
    return IsotonicRegression(featuresCol="raw", predictionCol="score").fit(points)
