"""Document fingerprints based on polynomial prefix hashes.

The hash of any span is derived from two entries of the prefix array, so spans are compared in
constant time and the longest common extension of two positions is found by binary search. Hashes
are computed over code points, modulo two 31-bit primes. They resist accidental collisions but are
not cryptographically secure.

A fingerprint is a compact summary of the array: the text's length, its hash, and checkpoint hashes
of up to 16 evenly spaced prefixes and as many suffixes. Two fingerprints are enough to estimate the
common prefix and suffix lengths without the original texts.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from forecourt.llm.batches import (
    apply_batch_udf,
    counts_to_offsets,
    positions_in_runs,
    to_struct_array,
)
from forecourt.llm.columns import text_or_empty, expand_struct

_PRIMES_AND_BASES = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_306_210_307))
_MAX_STEPS = 16
_STEP_DIGITS = 8


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take arrays of 0-based rows and positions."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._origins = counts_to_offsets(self.lengths)
        digits = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) + 1
        self._sums = [
            counts_to_offsets(
                _mod_in_place(digits * _modular_powers(base, prime, len(digits)), prime)
            )
            for prime, base in _PRIMES_AND_BASES
        ]
        self._shifts = [
            _build_power_tables(pow(base, -1, prime), prime, len(digits))
            for prime, base in _PRIMES_AND_BASES
        ]

    def span_hashes(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent hash of each span. Spans must be within the text."""
        offsets = self._origins[rows] + starts
        hashes = np.zeros(len(rows), np.int64)
        for (prime, _), sums, (high, low) in zip(
            _PRIMES_AND_BASES, self._sums, self._shifts
        ):
            shift = high[offsets // len(low)] * low[offsets % len(low)] % prime
            hashes = (
                hashes << 31
                | (sums[offsets + lengths] - sums[offsets]) % prime * shift % prime
            )
        return hashes

    def common_extension(
        self, starts: np.ndarray, other: "PrefixHashes", other_starts: np.ndarray
    ) -> np.ndarray:
        """Return each row's longest common extension from these positions, or 0 if out of bounds."""
        high = np.minimum(self.lengths - starts, other.lengths - other_starts)
        high[(starts < 0) | (other_starts < 0)] = 0
        low = np.zeros_like(high)
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows] + 1) // 2
            hashes = self.span_hashes(rows, starts[rows], mid)
            is_match = hashes == other.span_hashes(rows, other_starts[rows], mid)
            low[rows[is_match]] = mid[is_match]
            high[rows[~is_match]] = mid[~is_match] - 1
        return low

    def fingerprints(self) -> list[str]:
        """Return ``length:hash:prefix hashes:suffix hashes`` for each text."""
        text_indices = np.arange(len(self.lengths))
        strides = np.fromiter(
            map(_checkpoint_stride, self.lengths.tolist()), np.int64, len(text_indices)
        )
        step_counts = self.lengths // strides
        rows = np.repeat(text_indices, step_counts)
        span_lengths = (positions_in_runs(step_counts) + 1) * strides[rows]
        prefixes, suffixes = (
            self.span_hashes(rows, starts, span_lengths).astype(">u4").tobytes().hex()
            for starts in (
                np.zeros_like(span_lengths),
                self.lengths[rows] - span_lengths,
            )
        )
        full_hashes = self.span_hashes(
            text_indices, np.zeros_like(text_indices), self.lengths
        ).tolist()
        offsets = (counts_to_offsets(step_counts) * _STEP_DIGITS).tolist()
        return [
            f"{length}:{full_hash:016x}:{prefixes[start:end]}:{suffixes[start:end]}"
            for length, full_hash, start, end in zip(
                self.lengths.tolist(), full_hashes, offsets, offsets[1:]
            )
        ]


def likeness(fingerprint: str, other: str) -> float:
    """Estimate similarity as the fraction of the longer text in the common prefix and suffix.

    Returns 1 only for identical texts. Prefix and suffix lengths are each rounded down to a
    multiple of the checkpoint stride, which is less than an eighth of the longer text.
    """
    if fingerprint == other:
        return 1.0
    short_parts, long_parts = sorted(
        (fingerprint.split(":"), other.split(":")), key=lambda f: int(f[0])
    )
    short_length = int(short_parts[0])
    long_length = int(long_parts[0])
    stride = _checkpoint_stride(long_length)
    stride_ratio = stride // _checkpoint_stride(short_length)

    def count_matching_steps(short_hashes: str, long_hashes: str) -> int:
        def is_mismatch(step: int) -> bool:
            return _step_hash(short_hashes, step * stride_ratio) != _step_hash(
                long_hashes, step
            )

        return bisect_left(range(1, short_length // stride + 1), True, key=is_mismatch)

    common_length = stride * sum(
        map(count_matching_steps, short_parts[2:], long_parts[2:])
    )
    return min(common_length, short_length, long_length - 1) / long_length


def fingerprint_texts(
    docs: DataFrame, text_column: str = "text", versions: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_chars`` and ``fingerprint`` for each full text, and compare it with other columns.

    For each column ``v`` in ``versions``, this adds ``v_fingerprint``; ``near_v``, the ``likeness``
    of the two fingerprints; and ``shared_with_v``, the exact common prefix length. Null is treated
    as an empty string, and two empty strings are equal. Lengths are in code points.
    """

    def fingerprint_batch(texts: pa.Array, *version_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts.to_pylist())
        fields = {"n_chars": hashes.lengths, "fingerprint": hashes.fingerprints()}
        starts = np.zeros_like(hashes.lengths)
        for name, values in zip(versions, version_texts, strict=True):
            version_hashes = PrefixHashes(values.to_pylist())
            fields[f"{name}_fingerprint"] = version_fingerprints = (
                version_hashes.fingerprints()
            )
            fields[f"near_{name}"] = list(
                map(likeness, fields["fingerprint"], version_fingerprints)
            )
            fields[f"shared_with_{name}"] = hashes.common_extension(
                starts, version_hashes, starts
            )
        return to_struct_array(**fields)

    return_schema = "n_chars long, fingerprint string" + "".join(
        f", `{name}_fingerprint` string, `near_{name}` double, `shared_with_{name}` long"
        for name in versions
    )
    texts = map(text_or_empty, (text_column, *versions))
    return expand_struct(
        docs, apply_batch_udf(fingerprint_batch, return_schema, *texts)
    )


def common_extension(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the longest common extension from the given 0-based positions, in code points.

    Returns 0 if either text is null, or if either position is null or out of bounds.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, starts: pa.Array, other_starts: pa.Array
    ):
        hashes = PrefixHashes(texts.to_pylist())
        other_hashes = PrefixHashes(other_texts.to_pylist())
        return pa.array(
            hashes.common_extension(
                starts.to_numpy(), other_hashes, other_starts.to_numpy()
            )
        )

    starts = (
        coalesce(start.cast("long"), lit(-1)) for start in (left_start, right_start)
    )
    return apply_batch_udf(
        compute_extensions, "long", text_or_empty(left), text_or_empty(right), *starts
    )


def spans_equal(
    left: Column, left_start: Column, right: Column, right_start: Column, length: Column
) -> Column:
    """Check whether both texts contain the same ``length`` code points at the given positions."""
    return common_extension(left, left_start, right, right_start) >= length


def _checkpoint_stride(length: int) -> int:
    """Return a power-of-two stride, so a longer text's checkpoints align with a shorter one's."""
    return 1 << (max(length - 1, 0) // _MAX_STEPS).bit_length()


def _step_hash(hashes: str, step: int) -> str:
    return hashes[(step - 1) * _STEP_DIGITS : step * _STEP_DIGITS]


def _mod_in_place(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` in place. NumPy vectorizes division by a constant, not modulo."""
    values -= values // prime * prime
    return values


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.int64)
    offset = 1
    while offset < count:
        block_size = min(offset, count - offset)
        powers[offset : offset + block_size] = _mod_in_place(
            powers[:block_size] * pow(base, offset, prime), prime
        )
        offset += block_size
    return powers


def _build_power_tables(
    base: int, prime: int, max_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build two small lookup tables that give any power up to ``max_exponent`` as one product."""
    low = _modular_powers(base, prime, 1024)
    return (
        _modular_powers(
            pow(base, len(low), prime), prime, max_exponent // len(low) + 1
        ),
        low,
    )
