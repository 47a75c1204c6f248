"""Licence detection using a trained paragraph classifier.

A multinomial logistic regression over the unigrams and bigrams of known notices predicts a paragraph's
licence family, or `unknown`. Positive examples are those notices, augmented with n-gram dropout and corpus
noise; negatives are ordinary paragraphs and hard negatives. A holdout set calibrates the probability of
`unknown` (Platt, 1999). A prediction is confirmed if the paragraph contains most of one of its family's
templates. Related families share most of their wording, so a second family in the same paragraph requires a
full template match. MLlib fits the weights; the corpus is scored with built-in functions only.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.corpus import (
    alphanumeric_words,
    ascii_lower,
    bind,
    select_deduplicated_texts,
    indices,
)
from tillstream.llm.license_notices import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    NOTICES,
)
from tillstream.llm.working import stored_result
from tillstream.plans.scratch import materialize

UNKNOWN = "unknown"
FAMILIES = sorted({*LICENSE_NAMES, *NOTICES})
_CLASSES = [UNKNOWN, *FAMILIES]
_PARAGRAPH_KEYS = ["doc_id", "paragraph"]
# The no-break space, the copyright sign, guillemets, and Unicode's general punctuation.
_TYPOGRAPHIC_CHARS = r"\xa0\xa9\xab\xbb\u2000-\u206f"
_AUGMENTED_COPIES = 8
_CALIBRATION_EVERY = 4
# Notices with more n-grams than this get 20% dropout in some augmented copies.
_DROPOUT_LENGTH_THRESHOLD = 24


@dataclass(frozen=True)
class _Classifier:
    """Linear classifier. `weights` has a row of class weights per n-gram; `slope` and `offset` apply Platt scaling."""

    weights: DataFrame
    intercepts: list[float]
    slope: float = 1.0
    offset: float = 0.0

    def predict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return, per key, the probability (`known`) and log `odds` of any licence, plus the `candidates`.

        Candidates are the top `family` (`is_best`) and any others that outscore `unknown`, each with its `probability`.
        """
        ngrams = df.select(*keys, explode_outer("grams").alias("gram"))
        terms = ngrams.join(broadcast(self.weights), "gram", "left")
        scores = [
            coalesce(F.sum(col("weights")[i]), lit(0.0)) + bias
            for i, bias in enumerate(self.intercepts)
        ]
        scored = terms.groupBy(*keys).agg(
            *(
                (scores[i] - scores[0]).alias(f"logit_{i}")
                for i in range(1, len(scores))
            )
        )
        logits = [col(name) for name in scored.columns[len(keys) :]]
        ranked = scored.withColumn("best", greatest(*logits))
        ranked = ranked.withColumn(
            "mass", sum(exp(logit - col("best")) for logit in logits)
        )
        log_odds = col("best") + log("mass")
        ranked = ranked.withColumns({"odds": log_odds, "known": self._chance(log_odds)})

        def build_candidate(family: str, logit: Column) -> Column:
            is_best = logit == col("best")
            probability = col("known") * exp(logit - col("best")) / col("mass")
            fields = (
                lit(family).alias("family"),
                probability.alias("probability"),
                is_best.alias("is_best"),
            )
            return when(is_best | (self._chance(logit) >= 0.5), struct(*fields))

        candidates = array_compact(array(*map(build_candidate, FAMILIES, logits)))
        return ranked.select(*keys, "known", "odds", candidates.alias("candidates"))

    def _chance(self, log_odds: Column) -> Column:
        return 1 / (1 + exp(-self.slope * log_odds - self.offset))


@stored_result
def scan_licenses(
    docs: DataFrame,
    separator: str = r"\n",
    min_similarity: float = 0.8,
    background_rows: int = 3000,
) -> DataFrame:
    """Return each document's `findings`, confirmed `families`, and `license` (the most probable one, or `unknown`).

    Text is split into paragraphs on the `separator` regex, and each is classified. A finding is a paragraph
    with a licence probability of at least 0.5. It holds the zero-based `paragraph` index, the top `family`
    and its `probability`, the `similarity` to that family's closest template, and whether that reaches
    `min_similarity` (`confirmed`). A paragraph that names several families, such as a dual licence, has one
    finding per family, with the probability split between them. Training uses a hash-based sample of
    `background_rows` corpus paragraphs.

    Null and empty texts have no findings. Long texts are not truncated. Ties between families are broken by
    order of appearance. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_deduplicated_texts(docs)
    notices = [
        (family, text)
        for family, family_notices in NOTICES.items()
        for text in family_notices
    ]
    names = [
        (family, name) for family, aliases in LICENSE_NAMES.items() for name in aliases
    ]
    grants = [
        (family, grant.format(name))
        for family, name in (*names, (UNKNOWN, "License"))
        for grant in GRANT_TEMPLATES
    ]
    templates = materialize(
        _build_template_grams(spark, [*names, *notices]), "templates"
    )
    statements = materialize(
        _build_template_grams(
            spark, [*grants, *notices * 3, *((UNKNOWN, x) for x in HARD_NEGATIVES)]
        ),
        "notices",
    )
    vocabulary = sorted(
        ngram for (ngram,) in statements.select(explode("grams")).distinct().collect()
    )

    exploded = texts.select(
        "doc_id", posexplode(split("text", separator)).alias("paragraph", "text")
    )
    vocab_ngrams = expr(
        f"array_distinct(filter(grams, gram -> gram IN ({', '.join(f'{x}L' for x in vocabulary)})))"
    )
    paragraphs = materialize(
        exploded.select(*_PARAGRAPH_KEYS, _ngram_hashes()).withColumn(
            "grams", vocab_ngrams
        ),
        "paragraphs",
    )

    classifier = _train_classifier(
        _build_training_examples(statements, templates, paragraphs, background_rows),
        vocabulary,
    )
    positives = classifier.predict(paragraphs, _PARAGRAPH_KEYS).filter("known >= 0.5")
    predicted = materialize(positives, "predicted").select(
        *_PARAGRAPH_KEYS, inline("candidates")
    )
    family_templates = templates.groupBy("family").agg(
        collect_list("grams").alias("templates")
    )
    with_templates = (
        predicted.hint("merge")
        .join(paragraphs, _PARAGRAPH_KEYS)
        .join(broadcast(family_templates), "family")
    )
    confirmed = (col("similarity") >= min_similarity).alias("confirmed")
    finding = struct("paragraph", "family", "probability", "similarity", confirmed)
    matches = with_templates.withColumn(
        "similarity", _similarity(col("templates"))
    ).filter("is_best OR similarity = 1")
    findings = matches.groupBy("doc_id").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    return _summarise_licenses(texts.select("doc_id").join(findings, "doc_id", "left"))


def _summarise_licenses(documents: DataFrame) -> DataFrame:
    findings = coalesce("findings", array())
    confirmed = F.filter(findings, lambda finding: finding.confirmed)
    ranked = transform(
        confirmed,
        lambda finding: struct(
            -finding.probability, finding.paragraph, finding.alias("found")
        ),
    )
    return documents.select(
        "doc_id",
        coalesce(array_min(ranked).found.family, lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        findings.alias("findings"),
    )


def _create_literal_table(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    literal = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))


def _build_template_grams(
    spark: SparkSession, texts: Iterable[tuple[str, str]]
) -> DataFrame:
    rows = (
        {"number": i, "family": family, "text": text}
        for i, (family, text) in enumerate(texts)
    )
    table = _create_literal_table(
        spark, rows, "number long, family string, text string"
    )
    return table.select(
        "number", "family", array_distinct(_ngram_hashes()).alias("grams")
    )


def _ngram_hashes() -> Column:
    """Return the hashed word unigrams and bigrams of the `text` column."""
    normalised = F.replace(ascii_lower(col("text")), lit("licence"), lit("license"))
    unigrams = transform(
        alphanumeric_words(normalised, _TYPOGRAPHIC_CHARS), lambda word: xxhash64(word)
    )

    def append_bigrams(hashes: Column) -> Column:
        bigrams = transform(
            indices(size(hashes) - 1), lambda i: xxhash64(hashes[i], hashes[i + 1])
        )
        return concat(hashes, bigrams)

    return bind(unigrams, append_bigrams).alias("grams")


def _similarity(templates: Column) -> Column:
    """Return the highest containment score: the fraction of a template's n-grams found in the `grams` column."""
    return array_max(
        transform(
            templates,
            lambda template: size(array_intersect(template, "grams")) / size(template),
        )
    )


def _build_training_examples(
    statements: DataFrame,
    templates: DataFrame,
    paragraphs: DataFrame,
    background_rows: int,
) -> DataFrame:
    """Return (`example`, `family`, `grams`) for augmented statements and corpus paragraphs unlike any template."""
    hashed = paragraphs.select(xxhash64(*_PARAGRAPH_KEYS).alias("example"), "grams")
    sample = hashed.orderBy("example").limit(background_rows)
    with_templates = sample.withColumn(
        "templates", templates.agg(collect_list("grams")).scalar()
    )
    negatives = materialize(with_templates, "background").filter(
        _similarity(col("templates")) < 0.6
    )
    background = negatives.select("example", lit(UNKNOWN).alias("family"), "grams")

    copies = statements.withColumn("copy", explode(indices(lit(_AUGMENTED_COPIES))))
    bucket = pmod("example", lit(max(background_rows // 4, 1))).alias("slot")
    noise = background.groupBy(bucket).agg(min_by("grams", "example").alias("noise"))
    with_noise = (
        copies.withColumn("example", xxhash64("number", "copy"))
        .select("*", bucket)
        .join(noise, "slot", "left")
    )
    skip_dropout = (size("grams") <= _DROPOUT_LENGTH_THRESHOLD) | (
        col("copy") < _AUGMENTED_COPIES // 2
    )
    retained_ngrams = F.filter(
        "grams", lambda ngram: skip_dropout | (xxhash64(ngram, "example") % 5 != 0)
    )
    noise_ngrams = coalesce(when(col("copy") % 2 == 1, col("noise")), array())
    return with_noise.select(
        "example", "family", array_union(retained_ngrams, noise_ngrams).alias("grams")
    ).union(background)


def _train_classifier(examples: DataFrame, vocabulary: list[int]) -> _Classifier:
    examples = materialize(examples, "examples").coalesce(1)
    is_holdout = xxhash64("example") % _CALIBRATION_EVERY == 0
    label = (array_position(lit(_CLASSES), col("family")) - 1).alias("label")
    vectoriser = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "terms", "features"
    )
    training = examples.filter(~is_holdout).select(
        label, col("grams").cast("array<string>").alias("terms")
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    model = regression.fit(vectoriser.transform(training))
    rows = (
        {"gram": x, "weights": row}
        for x, row in zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
    )
    weights = materialize(
        _create_literal_table(
            examples.sparkSession, rows, "gram long, weights array<double>"
        ),
        "weights",
    )
    uncalibrated = _Classifier(weights, model.interceptVector.toArray().tolist())

    holdout = examples.filter(is_holdout).withColumn(
        "label", (col("family") != UNKNOWN).cast("int")
    )
    log_odds = materialize(
        uncalibrated.predict(holdout, ["example", "label"]).select("label", "odds"),
        "odds",
    ).coalesce(1)
    calibrator = LogisticRegression(regParam=1e-4, maxIter=20, tol=1e-4)
    platt_model = calibrator.fit(
        log_odds.withColumn("features", array_to_vector(array("odds")))
    )
    return replace(
        uncalibrated,
        slope=float(platt_model.coefficients[0]),
        offset=platt_model.intercept,
    )
