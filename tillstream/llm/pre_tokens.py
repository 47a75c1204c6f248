"""Split texts into pre-tokens and count the tokens in each. Tokens never span pre-token boundaries."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstream.llm.batches import split_and_encode_texts, flatten_texts
from tillstream.llm.marked_words import (
    encode_chunks,
    split_chunks,
    normalise_texts,
    validate_chunkable_model,
)

_WORDS_PER_CALL = 4096
# True for ASCII letters and digits, and for the lead bytes of UTF-8 ranges that contain no whitespace.
_IS_WORD_START = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_PROBE_TEXT = "It's a  test, of the\n 12 Élan (x) kind. In the end "


class WordCounter:
    """Token counter for a `tokenizers` JSON file. A pre-token is a word with its leading space and trailing punctuation."""

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def require_separate_words(self) -> None:
        """Raise ValueError if the tokenizer's tokens span pre-token boundaries."""
        pre_tokens, codes, _ = self.cut(pa.array([_PROBE_TEXT]))
        expected_count = len(
            self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self.lengths(pre_tokens)[codes].sum() != expected_count or any(
            " " in token for token in added_tokens
        ):
            raise ValueError("this tokenizer does not encode each word by itself")

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts before each space that precedes a word. The return format matches `split_and_encode_texts`."""
        data, offsets = flatten_texts(texts)
        is_space = data == ord(" ")
        is_space[offsets[offsets > 0] - 1] = False
        space_positions = np.flatnonzero(is_space)
        return split_and_encode_texts(
            data, offsets, space_positions[_IS_WORD_START[data[space_positions + 1]]]
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        token_counts = []
        for start in range(0, len(pre_tokens), _WORDS_PER_CALL):
            words = (
                pre_tokens.slice(start, _WORDS_PER_CALL)
                .cast(pa.large_string())
                .to_pylist()
            )
            token_counts += map(
                len, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
            )
        return np.array(token_counts, np.uint32)


class PieceCounter:
    """Token counter for a SentencePiece model. A pre-token is a word with its leading whitespace markers."""

    def __init__(self, model_proto: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_proto)

    def require_separate_words(self) -> None:
        """Raise ValueError if the model's pieces span pre-token boundaries."""
        validate_chunkable_model(self._processor)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Normalise texts and split before each run of markers. The return format matches `split_and_encode_texts`."""
        return split_chunks(normalise_texts(self._processor, texts))

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of pieces in each pre-token."""
        return np.fromiter(
            map(len, encode_chunks(self._processor, pre_tokens)),
            np.uint32,
            len(pre_tokens),
        )


TokenCounter = WordCounter | PieceCounter


def get_counter_class(path: str) -> type[TokenCounter]:
    """Return the counter class for a tokenizer file, based on its extension."""
    return PieceCounter if path.endswith(".model") else WordCounter
