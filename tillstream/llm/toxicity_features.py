"""Document-level dense features for the toxicity model.

Values are computed once per distinct token in a batch, then mapped back to each occurrence.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import (
    lengths_to_offsets,
    flatten_texts,
    run_starts,
    split_words,
)

# Common English insults and profanity, used to seed the model's lexicon.
SEED_LEXICON = (
    "asshole bastard bitch clown cretin crap disgusting dumb fool freak fuck fucking garbage idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum shit stupid trash ugly useless vermin worthless"
).split()
# Second-person words in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur tu toi ton vous votre du dich dir dein deine euch tú usted ustedes vosotros"
).split()
# Maps leetspeak characters, which are used to evade word filters, back to letters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_DECORATION_PATTERN = r"[@$]{3,}"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|^(\pL[._-]){3,}"
_EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "«»¿¡“”„‘’…"

_STEM_LENGTHS = (3, 4, 5, 6)
_WEIGHT_TIERS = (0.25, 0.5, 0.75)
_TOP_K_WEIGHTS = 3
_PROXIMITY_WINDOW_WORDS = 4

FEATURES = (
    "words",
    *(
        f"{kind}_strongest_{rank}"
        for kind in ("word", "stem")
        for rank in range(1, _TOP_K_WEIGHTS + 1)
    ),
    *(
        f"lexicon_{metric}_{tier}"
        for tier in _WEIGHT_TIERS
        for metric in ("hits", "density")
    ),
    "lexicon_weight_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Terms (words or stems such as `idi*`) and one or more sets of weights in [0, 1], indexed by [set, term]."""

    terms: pa.Array
    weights: np.ndarray


class Tokens:
    """A tokenized batch of texts. `words` holds the normalised form of each distinct token."""

    def __init__(self, texts: pa.Array):
        self.distinct, self.codes, self.bounds = split_words(texts)
        self.documents = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), _DECORATION_PATTERN, ""
        )
        data, offsets = flatten_texts(pc.utf8_trim(normalised, _EDGE_PUNCTUATION))
        self.words = pa.LargeStringArray.from_buffers(
            len(self.distinct),
            pa.py_buffer(offsets),
            pa.py_buffer(_LEETSPEAK_TABLE[data]),
        ).cast(pa.string())

    def terms(self) -> pa.Array:
        """Return the normalised words, followed by their stems of each length."""
        stems = (
            pc.utf8_replace_slice(self.words, length, 1 << 30, "*")
            for length in _STEM_LENGTHS
        )
        return pa.concat_arrays([self.words, *stems])

    def uses(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document index, term id) pairs, given an id for each of `terms`. Skips negative ids."""
        token_term_ids = term_ids.reshape(len(_STEM_LENGTHS) + 1, -1)[:, self.codes]
        pairs = np.sort((self.documents << 32 | token_term_ids)[token_term_ids >= 0])
        pairs = pairs[run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values` (one value per distinct token) over the tokens of each document."""
        return np.bincount(
            self.documents, token_values[self.codes], len(self.bounds) - 1
        )

    def count_of(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each distinct token."""
        data, offsets = flatten_texts(self.distinct)
        return np.diff(
            lengths_to_offsets(
                np.isin(np.arange(256), list(characters.encode()))[data]
            )[offsets]
        )


def lookup_indices(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocab`, or -1 if it is not found."""
    return pc.index_in(values, vocab).fill_null(-1).to_numpy()


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, weight_set_ids: np.ndarray
) -> np.ndarray:
    """Return the [text, feature] matrix of `FEATURES`. `weight_set_ids` selects each text's lexicon weights."""
    tokens = Tokens(texts)
    num_docs = len(texts)
    doc_indices = tokens.documents
    word_counts = np.diff(tokens.bounds)
    per_word = 1 / np.maximum(word_counts, 1)
    per_byte = 1 / np.maximum(pc.binary_length(texts).to_numpy(), 1)

    term_ids = lookup_indices(tokens.terms(), lexicon.terms).reshape(
        len(_STEM_LENGTHS) + 1, -1
    )
    weights = np.pad(lexicon.weights, ((0, 0), (0, 1)))[:, term_ids]
    word_weights = weights[:, 0][weight_set_ids[doc_indices], tokens.codes]
    max_weights = weights.max(axis=1)[weight_set_ids[doc_indices], tokens.codes]
    hits_by_tier = [
        np.bincount(doc_indices[max_weights >= tier], minlength=num_docs)
        for tier in _WEIGHT_TIERS
    ]

    is_second_person = lookup_indices(tokens.words, pa.array(SECOND_PERSON)) >= 0
    pronoun_indices = np.flatnonzero(is_second_person[tokens.codes])
    windows = np.clip(
        pronoun_indices[:, None]
        + np.arange(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(doc_indices) - 1,
    )
    proximity_weights = np.where(
        doc_indices[windows] == doc_indices[pronoun_indices, None],
        max_weights[windows],
        0,
    ).max(axis=1)

    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.distinct), pc.greater(pc.utf8_length(tokens.words), 2)
    )
    is_obfuscated = pc.match_substring_regex(tokens.distinct, _OBFUSCATION_PATTERN)
    columns = [
        word_counts,
        *_top_k_weights(word_weights, doc_indices, num_docs),
        *_top_k_weights(max_weights, doc_indices, num_docs),
        *(metric for hits in hits_by_tier for metric in (hits, hits * per_word)),
        np.bincount(doc_indices, max_weights**2, num_docs) * per_word,
        np.bincount(doc_indices[pronoun_indices], minlength=num_docs) * per_word,
        _top_k_weights(proximity_weights, doc_indices[pronoun_indices], num_docs)[0],
        tokens.total(tokens.count_of(string.ascii_uppercase)) * per_byte,
        tokens.total(is_all_caps.to_numpy(zero_copy_only=False)) * per_word,
        tokens.total(tokens.count_of(string.punctuation)) * per_byte,
        tokens.total(tokens.count_of("!?")) * per_word,
        tokens.total(is_obfuscated.to_numpy(zero_copy_only=False)) * per_word,
    ]
    return np.column_stack(columns).astype(np.float64)


def _top_k_weights(
    weights: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return the top-k weights of each document, indexed by [rank, document]."""
    nonzero = np.flatnonzero(weights)
    order = nonzero[np.lexsort((-weights[nonzero], doc_indices[nonzero]))]
    ranks = np.arange(len(order)) - np.searchsorted(
        doc_indices[order], doc_indices[order]
    )
    order = order[ranks < _TOP_K_WEIGHTS]
    ranks = ranks[ranks < _TOP_K_WEIGHTS]
    top_weights = np.zeros((_TOP_K_WEIGHTS, num_docs))
    top_weights[ranks, doc_indices[order]] = weights[order]
    return top_weights
