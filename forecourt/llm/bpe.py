"""Byte-level BPE using dynamic programming over prefixes, for tiktoken-format rank files.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding their concatenated bytes gives the same two tokens. Every prefix of a valid encoding is
therefore valid, and each byte prefix has exactly one valid last token: the token ending there that
is compatible with the last token of the preceding bytes. The encoding is recovered by backtracking
through these last tokens. Appending a byte requires computing one more last token, and pieces with
a common prefix share the computation.
"""

import os
from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from forecourt.llm.batches import (
    apply_batch_udf,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    to_byte_buffer,
)
from forecourt.llm.columns import text_or_empty

# Pre-tokenization regex used to train the common 50k vocabularies. Matches contractions, then runs
# of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word is encoded once per slice of this size.
_SLICE_BYTES = 6 << 20

# Pieces are processed in vectorized one-byte steps until fewer than this many remain. The rest are
# processed individually.
_MIN_VECTORIZED_BATCH = 8

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Vocabulary:
    """BPE vocabulary holding the tokens of a rank file and their merge pairs.

    A token's ID is its rank. Ranks must be contiguous from 0, cover all 256 single bytes, and place
    each merged token after any merged tokens it is built from, as BPE training does.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.ranks = dict(ranks)
        self.tokens = sorted(ranks, key=ranks.get)
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        self.parts = [self._last_merge(token) for token in self.tokens]

    @classmethod
    def load(
        cls, filename: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        """Load a rank file on the driver. ``folder`` defaults to ``TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the token's final merge pair, or None for a single byte or unreachable token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(a + b, len(self.ranks)) for a, b in pairwise(parts)
            ]
            merge_index = pair_ranks.index(rank := min(pair_ranks))
            if rank == len(self.ranks):
                return None
            if rank > self.ranks[token]:
                raise ValueError(f"token {token!r} is ranked before one of its parts")
            parts[merge_index : merge_index + 2] = [self.tokens[rank]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None


class PrefixEncoder:
    """Batch BPE encoder backed by an array representation of the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        parts = vocabulary.parts
        self._pattern = vocabulary.pattern
        self._lengths = np.array([len(token) for token in tokens])
        self._lefts, self._rights = np.array(
            [pair or (-1, -1) for pair in parts]
        ).T.copy()
        merged_ids = np.flatnonzero(self._lefts >= 0)
        self._merges = pd.Index(
            self._lefts[merged_ids] * len(tokens) + self._rights[merged_ids]
        )
        self._merge_ranks = np.append(merged_ids, len(tokens))
        self._unreachable = np.flatnonzero((self._lefts < 0) & (self._lengths > 1))
        self._unreachable_bytes = pa.array(
            [tokens[i] for i in self._unreachable], pa.binary()
        )

        # Build a trie of reversed tokens. Each node is a suffix, and node 0 is the empty suffix.
        ranks = {
            token: i for i, token in enumerate(tokens) if len(token) == 1 or parts[i]
        }
        suffixes = sorted(
            {token[i:] for token in ranks for i in range(len(token))}, key=len
        )
        nodes = {suffix: node for node, suffix in enumerate([b"", *suffixes])}
        longest_match = {b"": -1}
        for suffix in suffixes:
            longest_match[suffix] = ranks.get(suffix, longest_match[suffix[1:]])
        self._edges = pd.Index(
            [nodes[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]
        )
        self._longest = np.array(list(longest_match.values()))
        self._shorter = np.array([longest_match.get(token[1:], -1) for token in tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token IDs, splitting and encoding each distinct word once."""
        if self._pattern != SPLIT_PATTERN:
            return self._split_and_encode(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = _safe_split_mask(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return to_list_array(ids_by_word.flatten(), np.diff(text_offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where safe to avoid most regex calls."""
        data, offsets = to_byte_buffer(words)
        chunks = to_binary_array(
            data, np.append(0, offsets[~_safe_split_mask(data, offsets)[offsets]])
        )
        ids = self._split_and_encode(chunks.view(pa.string())).flatten().to_numpy()
        return to_list_array(
            ids,
            np.diff(np.searchsorted(counts_to_offsets(self._lengths[ids]), offsets)),
        )

    def _split_and_encode(self, texts: pa.Array) -> pa.ListArray:
        split = regex.compile(self._pattern).findall
        pieces = pa.array(
            [split(text) for text in texts.to_pylist()], pa.list_(pa.binary())
        )
        ids, id_offsets = self._encode_pieces(pieces.flatten())
        return to_list_array(ids, np.diff(id_offsets[pieces.offsets]))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-piece offsets by backtracking through the last tokens."""
        data, offsets = to_byte_buffer(pieces)
        last_tokens = self._last_tokens(data, offsets)
        match_indices = (
            pc.index_in(pieces, self._unreachable_bytes).fill_null(-1).to_numpy()
        )
        last_tokens[offsets[1:][match_indices >= 0] - 1] = self._unreachable[
            match_indices[match_indices >= 0]
        ]

        is_token_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (in_bounds := positions >= starts).any():
            starts = starts[in_bounds]
            positions = positions[in_bounds]
            is_token_end[positions] = True
            positions -= self._lengths[last_tokens[positions]]
        positions = np.flatnonzero(is_token_end)
        return last_tokens[positions].astype(np.int32), np.searchsorted(
            positions, offsets
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the valid last token of the piece prefix ending at that byte."""
        last_tokens = np.zeros(len(data), np.int64)
        starts = offsets[:-1]
        ends = offsets[1:]
        prefix_ids = np.zeros(len(offsets) - 1, np.int64)
        step = 0
        while np.count_nonzero(active := starts + step < ends) >= _MIN_VECTORIZED_BATCH:
            starts, ends = starts[active], ends[active]
            prefix_ids, uniques = pd.factorize(
                prefix_ids[active] * 256 + data[starts + step]
            )
            prefix_starts = np.empty(len(uniques), np.int64)
            prefix_starts[prefix_ids] = starts
            tokens = self._valid_tokens(
                data, last_tokens, prefix_starts, prefix_starts + step
            )
            last_tokens[starts + step] = tokens[prefix_ids]
            step += 1
        for start, end in zip(starts[active], ends[active], strict=True):
            self._append(data, last_tokens, start, np.arange(start + step, end))
        return last_tokens

    def _valid_tokens(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Find the valid last token at one position per piece, trying candidates longest first."""
        tokens = self._longest_tokens(data, starts, positions)
        pending = np.flatnonzero(positions - self._lengths[tokens] >= starts)
        while len(pending):
            prev_tokens = last_tokens[
                positions[pending] - self._lengths[tokens[pending]]
            ]
            pending = pending[~self._compatible(prev_tokens, tokens[pending])]
            tokens[pending] = self._shorter[tokens[pending]]
            pending = pending[self._lengths[tokens[pending]] > 1]
        return tokens

    def _append(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        start: int,
        positions: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` sequentially at the given positions of a single piece.

        Compatibility checks are cached because long pieces usually repeat a few token pairs.
        """

        @lru_cache(1 << 17)
        def is_compatible(left: int, right: int) -> bool:
            return self._compatible(np.array([left]), np.array([right]))[0]

        longest_tokens = self._longest_tokens(
            data, np.full(len(positions), start), positions
        )
        for position, token in zip(positions, longest_tokens, strict=True):
            prev_position = position - self._lengths[token]
            while prev_position >= start and not is_compatible(
                last_tokens[prev_position], token
            ):
                token = self._shorter[token]
                prev_position = position - self._lengths[token]
            last_tokens[position] = token

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that ends at each position and starts within its piece."""
        nodes = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        depth = 0
        while len(active := active[positions[active] - depth >= starts[active]]):
            edges = self._edges.get_indexer(
                nodes[active] * 256 + data[positions[active] - depth]
            )
            active = active[edges >= 0]
            nodes[active] = edges[edges >= 0] + 1
            depth += 1
        return self._longest[nodes]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility by undoing their merges in reverse order.

        A pair is incompatible if a merge across the token boundary would have been applied first.
        """
        vocab_size = len(self._lengths)
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = vocab_size
        while len(active):
            no_cross_merge = (
                self._merge_ranks[self._merges.get_indexer(left * vocab_size + right)]
                >= rank_limit
            )
            is_compatible[active] = no_cross_merge
            inner_left = self._rights[left]
            inner_right = self._lefts[right]
            split_left = (inner_left >= 0) & ((left > right) | (inner_right < 0))
            pending = np.flatnonzero(no_cross_merge & (split_left | (inner_right >= 0)))
            # Equal ranks merge left to right, so a boundary merge precedes the right token's merge.
            active = active[pending]
            rank_limit = np.where(split_left, left, right + 1)[pending]
            left = np.where(split_left, inner_left, left)[pending]
            right = np.where(split_left, right, inner_right)[pending]
        return is_compatible


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add ``output_column`` with the token IDs of each full text. Null or empty text has no tokens.

    Each match of the vocabulary's pattern is encoded independently, and a match that is already in
    the vocabulary maps directly to that token. There are no special tokens. Runtime is linear in
    the text length, even for a single very long word.
    """
    encode = PrefixEncoder(vocabulary).encode
    text = text_or_empty(text_column)
    ids = apply_batch_udf(encode, "array<int>", text, slice_bytes=_SLICE_BYTES)
    return docs.withColumn(output_column, ids)


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add ``output_column`` with the token IDs decoded to bytes.

    A null list decodes to empty bytes. A null or unknown ID decodes to the replacement character.
    """
    decode_table = _build_decode_table(vocabulary)

    def decode(ids: pa.ListArray) -> pa.Array:
        data, token_offsets = _decode_to_bytes(decode_table, ids.flatten())
        return to_binary_array(
            data, token_offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        )

    return docs.withColumn(
        output_column, apply_batch_udf(decode, "binary", _ids_or_empty(ids_column))
    )


def reencode_edits(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Incrementally update ``ids_column``, which encodes an earlier version of each text.

    The result matches ``encode_texts``, but only the span from the last word before the first
    change to the first word after the last change is re-encoded. Appends are handled the same way.
    Null IDs or null text are treated as empty.
    """
    if vocabulary.pattern != SPLIT_PATTERN:
        raise ValueError("edits can be confined only under the default split pattern")
    encoder = PrefixEncoder(vocabulary)
    decode_table = _build_decode_table(vocabulary)

    def split_around_edit(
        text: str, old_ids: pa.Array
    ) -> tuple[pa.Array, str, pa.Array]:
        """Return the unchanged prefix IDs, the text to re-encode and the unchanged suffix IDs."""
        old_bytes, token_offsets = _decode_to_bytes(decode_table, old_ids)
        new_bytes = np.frombuffer(text.encode(), np.uint8)
        prefix_len = _common_prefix_length(old_bytes, new_bytes)
        suffix_len = _common_prefix_length(
            old_bytes[prefix_len:][::-1], new_bytes[prefix_len:][::-1]
        )
        boundaries = np.flatnonzero(
            _safe_split_mask(new_bytes, np.array([0, len(new_bytes)]))
        )
        start = boundaries[boundaries + 2 <= prefix_len].max(initial=0)
        end = boundaries[boundaries >= len(new_bytes) - suffix_len].min(
            initial=len(new_bytes)
        )
        prefix_end, suffix_start = np.searchsorted(
            token_offsets, [start, end + len(old_bytes) - len(new_bytes)]
        )
        return (
            old_ids[:prefix_end],
            new_bytes[start:end].tobytes().decode(),
            old_ids[suffix_start:],
        )

    def reencode(texts: pa.Array, ids: pa.ListArray) -> pa.Array:
        prefixes, edited_spans, suffixes = zip(
            *map(split_around_edit, texts.to_pylist(), (row.values for row in ids))
        )
        span_ids = (row.values for row in encoder.encode(pa.array(edited_spans)))
        rows = [
            pa.concat_arrays(parts)
            for parts in zip(prefixes, span_ids, suffixes, strict=True)
        ]
        return to_list_array(pa.concat_arrays(rows), [len(row) for row in rows])

    inputs = text_or_empty(text_column), _ids_or_empty(ids_column)
    return docs.withColumn(ids_column, apply_batch_udf(reencode, "array<int>", *inputs))


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a known non-whitespace character in the same text.

    With the default pattern, such a space always starts a piece, and the preceding text is split
    as if it ended there.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_positions + 1]
    is_boundary[space_positions] = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    is_boundary[offsets - 1] = False
    return is_boundary


def _ids_or_empty(ids_column: str) -> Column:
    return coalesce(col(ids_column).cast("array<int>"), array().cast("array<int>"))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    return pa.array(
        [*vocabulary.tokens, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
    )


def _decode_to_bytes(
    decode_table: pa.Array, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decode token IDs to concatenated bytes and per-token offsets."""
    unsigned_ids = ids.fill_null(-1).to_numpy().view(np.uint32)
    return to_byte_buffer(
        decode_table.take(np.minimum(unsigned_ids, len(decode_table) - 1))
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.flatnonzero(left[:min_len] != right[:min_len]).min(initial=min_len))
