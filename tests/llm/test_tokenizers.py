import hashlib
import json
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    random_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream.llm.pieces import decode_pieces, encode_pieces
from tillstream.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    document_token_counts,
    piece_round_trips,
)
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.vocabularies import read_vocabulary

FRAGMENTS = [*"    \n\r\t▁aZ9é.'Σ語😀 ́ 　", "'s", "the", "<|endoftext|>", "<s>"]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)) for seed in range(600)
]
TEXTS = [*EDGE_CASE_TEXTS, *FUZZ_TEXTS, random_text("long", 100_000)]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def round_trip(processor, text):
    ids = processor.encode(text or "", add_bos=True, add_eos=True)
    return len(ids), np.array(ids, "<u4").tobytes(), processor.decode(ids)


def count_bytes_and_tokens(tokenizer, text):
    return len((text or "").encode()), len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


def test_edge_case_round_trips_match_sentencepiece(spark, processor):
    docs = with_clashing_columns(documents(spark, TEXTS), "ids", "block")
    decoded_df = decode_pieces(
        encode_pieces(docs, PIECE_MODEL, block_bytes=2000), PIECE_MODEL
    )
    assert collect_by_id(decoded_df, "n_tokens", "ids", "decoded") == {
        i: round_trip(processor, text) for i, text in enumerate(TEXTS)
    }


def test_corpus_exceeding_chunk_table_size_uses_more_partitions_with_same_ids(
    spark, processor
):
    texts = [f"the {random_text(seed, 50)}" for seed in range(100)]
    table_bytes = sum(map(len, texts)) // 3 + 1
    encoded_df = encode_pieces(
        documents(spark, texts), PIECE_MODEL, block_bytes=1000, table_bytes=table_bytes
    )
    assert collect_by_id(encoded_df, "n_tokens", "ids") == {
        i: round_trip(processor, text)[:2] for i, text in enumerate(texts)
    }
    expected_partitions = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(
        rf"Exchange .*owner.*, {expected_partitions}\)", get_physical_plan(encoded_df)
    )


def test_encoding_preserves_duplicate_rows_and_null_ids(spark, processor):
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (0, "same"),
        (2, None),
        (2, ""),
    ]
    encoded_df = encode_pieces(
        documents(spark, rows), PIECE_MODEL, add_bos=False, add_eos=False, block_bytes=1
    )
    decoded_rows = (
        decode_pieces(encoded_df, PIECE_MODEL).select("doc_id", "decoded").collect()
    )
    assert sorted(map(str, map(tuple, decoded_rows))) == sorted(
        str((doc_id, text or "")) for doc_id, text in rows
    )


def test_encoding_reuses_shuffle_exchange(spark, tables):
    encoded_df = encode_pieces(
        spark.read.parquet(f"{tables}/documents.parquet"), PIECE_MODEL
    )
    encoded_df.collect()
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_sample_corpus_round_trips_match_sentencepiece(spark, tables, processor):
    round_trips = {
        doc_id: round_trip(processor, text)
        for doc_id, text in read_texts_by_id(tables).items()
    }
    expected = {
        doc_id: (
            n_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (n_tokens, ids, text) in round_trips.items()
    }
    assert (
        collect_by_id(
            piece_round_trips(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_huggingface_with_small_caches(spark, name):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    docs = with_clashing_columns(documents(spark, TEXTS), "n_tokens")
    counts_df = count_tokens(docs, name, table_entries=8, cache_slots=16)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == {
        i: count_bytes_and_tokens(tokenizer, text) for i, text in enumerate(TEXTS)
    }


def test_token_counts_match_sentencepiece(spark, processor):
    counts_df = count_tokens(
        documents(spark, TEXTS), PIECE_MODEL, table_entries=8, cache_slots=16
    )
    assert collect_by_id(counts_df, "n_tokens") == {
        i: len(processor.encode(text or "")) for i, text in enumerate(TEXTS)
    }


def test_token_counting_preserves_duplicate_rows_and_null_ids(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]), WORD_TOKENIZER
    )
    assert sorted(row.n_tokens for row in counts_df.collect()) == [1, 2, 2]


def test_sample_corpus_token_counts_match_huggingface_without_shuffle(spark, tables):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))
    expected = {
        doc_id: count_bytes_and_tokens(tokenizer, text)
        for doc_id, text in read_texts_by_id(tables).items()
    }
    counts_df = document_token_counts(spark, tables)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (*counts, counts[1] > 2048) for doc_id, counts in expected.items()
    }
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_tokenizer_with_multi_word_tokens(spark, tmp_path):
    tokenizer_config = json.loads(read_vocabulary(WORD_TOKENIZER))
    tokenizer_config["added_tokens"][0]["content"] = "new york"
    (tmp_path / "joining.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="each word"):
        count_tokens(documents(spark, ["new york"]), str(tmp_path / "joining.json"))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert not count_tokens(empty_df, WORD_TOKENIZER).collect()
    assert not count_tokens(empty_df, PIECE_MODEL).collect()
    assert not decode_pieces(
        encode_pieces(empty_df, PIECE_MODEL), PIECE_MODEL
    ).collect()
