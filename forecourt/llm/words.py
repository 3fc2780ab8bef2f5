"""Whitespace tokenisation of text batches, and 64-bit hashing of words and n-grams."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import (
    counts_to_offsets,
    positions_in_runs,
    reduce_runs,
    run_start_mask,
    to_byte_buffer,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class TokenizedBatch:
    """Non-null texts split into words on ASCII whitespace, with words indexed across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and contains ``counts[t]`` words, starting at word ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_byte_buffer(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Hash each word in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = (
                uint64_windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunk) + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_counts)
        chunk_offsets = 8 * (positions_in_runs(tail_counts) + 1)
        tail_hashes = hash_chunk(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_word_indices] += reduce_runs(
            np.add, tail_hashes, counts_to_offsets(tail_counts)
        )
        return hashes


class RollingHasher:
    """Computes a position-independent hash of any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * compute_powers(_HASH_BASE), out=self._sums[1:])
        self._shifts = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each start index."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]
        )


def build_shingle_sets(
    words: TokenizedBatch, hasher: RollingHasher, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``length``-word shingles, and per-text offsets.

    A text with fewer than ``length`` words forms a single shingle, and one with no words has none.
    """
    lengths = np.minimum(words.counts, length)
    counts = words.counts - np.maximum(lengths - 1, 0)
    starts = np.repeat(words.firsts[:-1], counts) + positions_in_runs(counts)
    shingles = hasher.hashes(starts, np.repeat(lengths, counts))
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(
        reduce_runs(np.add, distinct_mask, offsets)
    )
