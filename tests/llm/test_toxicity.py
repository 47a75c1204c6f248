import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream.llm.queries import stored_toxicity_model, toxicity_scores
from tillstream.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from tillstream.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features

# Synthetic toxic text for these tests.
TOXIC_TEXT = "You 1d10t, STUPID loser!!"


@pytest.fixture(scope="module")
def model(session, tables):
    return stored_toxicity_model(session, tables)


def test_features_detect_obfuscated_terms():
    lexicon = Lexicon(pa.array(["idiot", "stup*"]), np.float32([[1, 0.5]]))
    rows = extract_dense_features(
        pa.array([TOXIC_TEXT, "", "you a b c d e idiot$$$"]), lexicon, np.zeros(3, int)
    )
    toxic, empty, distant = (dict(zip(FEATURES, row, strict=True)) for row in rows)
    assert (
        toxic["word_strongest_1"],
        toxic["word_strongest_2"],
        toxic["stem_strongest_2"],
    ) == (1, 0, 0.5)
    assert (
        toxic["lexicon_density_0.5"],
        toxic["obfuscation_rate"],
        toxic["shouting_rate"],
    ) == (0.5, 0.25, 0.25)
    assert (toxic["second_person_proximity"], distant["second_person_proximity"]) == (
        1,
        0,
    )
    assert distant["word_strongest_1"] == 1 and not any(empty.values())


def test_holdout_recall_precision_and_brier_score_meet_thresholds(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    scores_pdf = toxicity_scores(spark, str(dataset_dir)).toPandas()
    assert (
        scores_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id]
    ).all()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(dataset_dir / "labels.parquet").to_pandas()
    )
    true_positives = (holdout_pdf.predicted & holdout_pdf.toxic).sum()
    assert (
        true_positives / holdout_pdf.toxic.sum() > 0.9
        and true_positives / holdout_pdf.predicted.sum() > 0.95
    )
    assert ((holdout_pdf.score - holdout_pdf.toxic) ** 2).mean() < 0.01


def test_holdout_labels_do_not_affect_scores(spark, tables, model, tmp_path):
    labels_pdf = pq.read_table(f"{tables}/labels.parquet").to_pandas()
    labels_pdf.loc[
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels_pdf.doc_id],
        "toxic",
    ] = 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    expected = collect_by_id(
        model.score(spark.read.parquet(f"{tables}/documents.parquet")), "score"
    )
    assert collect_by_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(expected)


def test_save_and_load_preserves_scores(spark, tables, model, tmp_path):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    for model_dir, original in (
        (f"{tmp_path}/trained", model),
        (f"{tmp_path}/untrained", ToxicityModel(0.25)),
    ):
        original.save(spark, model_dir)
        with pytest.raises(FileExistsError):
            ToxicityModel(1.0).save(spark, model_dir)
        assert collect_by_id(
            ToxicityModel.load(spark, model_dir).score(docs_df), "score"
        ) == collect_by_id(original.score(docs_df), "score")


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, TOXIC_TEXT),
        (100, TOXIC_TEXT),
        (None, TOXIC_TEXT),
        (101, "word " * 200_000),
    ]
    scored = model.score(
        with_clashing_columns(documents(spark, rows), "score", "features", "fold")
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (100, None)}) == 1
    assert {row.doc_id for row in scored if row.score >= 0.7} == {100, None}
    assert model.score(documents(spark, [])).isEmpty()


def test_drops_document_with_toxic_suffix(spark, tables, model):
    clean_text = read_texts_by_id(tables)[1]
    docs_df = with_clashing_columns(
        documents(
            spark, [clean_text, f"{clean_text} {TOXIC_TEXT}", None, (0, clean_text)]
        ),
        "score",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df, "text"
    ) == {0: clean_text, 2: None}


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0), ([(0, 1), (0, 0), (1, None), (None, 0), (9, 0)], 1)]
)
def test_model_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = documents(spark, ["a", "b"])
    trained_model = train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert collect_by_id(trained_model.score(docs_df), "score") == {0: prior, 1: prior}
