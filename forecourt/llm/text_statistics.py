"""Language-agnostic, document-level statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import reduce_runs
from forecourt.llm.words import RollingHasher, TokenizedBatch, build_shingle_sets

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".",
    "commas": ",",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
    "line_breaks": "\n",
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "words_ending_in_letter",
    "repeated_words",
    "repeated_phrases",
    *_BYTE_CLASSES,
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per non-null text. Empty texts get all zeros.

    Ratios are square-root transformed to stabilise their variance. Byte class ratios are relative
    to the byte count, and the others to the word count.
    """
    words = TokenizedBatch(texts)
    hasher = RollingHasher(words.hashes())
    lengths = words.ends - words.starts
    last_bytes = words.data[words.ends - 1]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, values, words.firsts) / np.maximum(words.counts, 1)

    def compute_duplicate_ratio(ngram_size: int) -> np.ndarray:
        ngram_counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        return (
            ngram_counts - np.diff(build_shingle_sets(words, hasher, ngram_size)[1])
        ) / np.maximum(ngram_counts, 1)

    ratios = [
        average_over_words(lengths <= _SHORT_WORD_BYTES),
        average_over_words(lengths >= _LONG_WORD_BYTES),
        average_over_words((last_bytes > 127) | ((last_bytes | 32) - ord("a") < 26)),
        compute_duplicate_ratio(1),
        compute_duplicate_ratio(_PHRASE_WORDS),
        *_count_byte_classes(words).T / np.maximum(np.diff(words.offsets), 1),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            *np.sqrt(ratios),
        ]
    )


def _count_byte_classes(words: TokenizedBatch) -> np.ndarray:
    """Count the bytes of each class in each text."""
    class_lookup = bytearray(256)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1):
        for char in chars:
            class_lookup[ord(char)] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    num_texts = len(words.counts)
    num_classes = len(_BYTE_CLASSES)
    text_indices = np.repeat(
        np.arange(num_texts), np.diff(np.searchsorted(positions, words.offsets))
    )
    flat_indices = text_indices * num_classes + class_ids[positions] - 1
    return np.bincount(flat_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
