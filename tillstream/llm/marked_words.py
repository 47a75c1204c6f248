"""Split texts into chunks that a SentencePiece model can encode independently.

A chunk is a run of whitespace markers plus the following word. If no piece contains a marker after a
non-marker character, pieces cannot span chunks, so a text's token ids are its chunks' ids concatenated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillstream.llm.batches import split_and_encode_texts, flatten_texts

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def validate_chunkable_model(processor: SentencePieceProcessor) -> None:
    """Raise ValueError if the model's pieces span chunk boundaries or it does not prefix texts with a marker."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if (
        any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        or processor.normalize("a b") != f"{MARKER}a{MARKER}b"
    ):
        raise ValueError("this model's pieces do not keep to marked words")


def normalise_texts(processor: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """Apply the model's text normalisation, which replaces whitespace with markers."""
    return pa.array(map(processor.normalize, texts.to_pylist()), pa.large_string())


def split_chunks(normalised_texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split normalised texts before each run of markers. The return format matches `split_and_encode_texts`."""
    data, offsets = flatten_texts(normalised_texts)
    first_byte, second_byte, third_byte = MARKER.encode()
    candidates = np.flatnonzero(data == first_byte)
    marker_starts = candidates[
        (data[candidates + 1] == second_byte) & (data[candidates + 2] == third_byte)
    ]
    return split_and_encode_texts(
        data, offsets, marker_starts[np.diff(marker_starts, prepend=-4) != 3]
    )


def encode_chunks(
    processor: SentencePieceProcessor, chunks: pa.Array
) -> Iterator[list[int]]:
    """Yield each chunk's token ids. SentencePiece restores the stripped leading marker unless its input is empty."""
    marker_only_ids = [processor.piece_to_id(MARKER)]
    for chunk in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False):
        yield processor.encode(chunk[1:]) or marker_only_ids
