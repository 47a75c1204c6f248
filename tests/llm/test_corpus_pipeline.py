import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream import filesystem
from tillstream.llm.pieces import decode_pieces
from tillstream.llm.queries import PIECE_MODEL
from tillstream.plans.scratch import materialize, scratch_path


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tables):
    original_text = random_text(1, 400)
    long_text = random_text("long", 60_000)
    texts = {
        1: f"{original_text}\nSubscribe to our newsletter!",
        # Synthetic toxic text for this test.
        2: f"{random_text(2, 40)} idiot moron scum loser",
        3: f"Subscribe to our newsletter.\n{random_text(3, 50)}",
        4: original_text,
        5: f"new start {original_text} new end",
        6: f"{random_text(6, 50)} {read_texts_by_id(tables, 'benchmark')[0]}",
        7: None,
        8: "",
        9: long_text,
    }
    docs = documents(
        spark, [*texts.items(), (9, long_text), (None, "nameless")]
    ).selectExpr("*", "0L AS n_chars")
    docs = with_clashing_columns(docs, "score", "component_id", "ids")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (name, stage), dropped_id in zip(filter_stages, (2, 4, 5, 6), strict=True):
        docs = materialize(stage(spark, docs, tables), name)
        remaining_ids.remove(dropped_id)
        assert (
            docs.dtypes == expected_dtypes
            and collect_by_id(docs, "text").keys() == remaining_ids
        )

    assert collect_by_id(docs, "n_chars")[3] == len(random_text(3, 50))
    decoded_texts = collect_by_id(
        decode_pieces(encode(spark, docs, tables), PIECE_MODEL), "decoded"
    )
    assert decoded_texts == {
        1: texts[1],
        3: random_text(3, 50),
        7: "",
        8: "",
        9: long_text,
    }


def test_empty_input_returns_no_rows_and_cleans_up_intermediates(
    spark, tables, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{tables}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert (
        len(
            filesystem.list_children(
                spark, scratch_path(spark, "any").rpartition("/")[0]
            )
        )
        == 1
    )
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
