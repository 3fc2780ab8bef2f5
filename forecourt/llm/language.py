"""Compression-based language identification.

Each language has a Zstandard dictionary whose raw content is sample text. A text compresses best
with the dictionary that already contains its words and syllables.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from forecourt.llm.batches import apply_batch_udf, to_struct_array
from forecourt.llm.columns import text_or_empty, expand_struct

UNDETERMINED = "und"

# Compress long texts in chunks, or matches would come from the text instead of the dictionary.
_CHUNK_BYTES = 2048

# Zstandard leaves a chunk uncompressed unless it saves enough, so unpadded short texts would tie.
_COMPRESSIBLE_TAIL = bytes(64)

# The margin at which the score is 0.5.
_EVEN_MARGIN = 0.05

_NON_ALPHA_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier backed by one raw-content compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        sample_size: int = 256,
        passage_chars: int = 1024,
        dictionary_bytes: int = 1 << 16,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Build the dictionaries from a sample of up to ``sample_size`` texts per language.

        Each sampled text contributes a passage of ``passage_chars`` characters. A hash of the text
        selects both the sample and the passage offset, so duplicates count once and the result is
        independent of ids and row order. Rows with no language or no letters are ignored. More
        than ``max_languages`` languages raises ``ValueError``, which limits the model to 16 MB by
        default.
        """
        text = text_or_empty(text_column)
        text_hash = xxhash64(text)
        start = pmod(text_hash, greatest(length(text) - passage_chars, lit(1))) + 1
        passage = substring(text, start.cast("int"), lit(passage_chars)).alias(
            "passage"
        )
        lang = col(language_column).cast("string").alias("name")
        sample = (
            examples.filter(isnotnull(language_column) & _has_letter(text))
            .select(lang, text_hash.alias("draw"), passage)
            .groupBy("name", pmod("draw", lit(sample_size)))
            .agg(min_by("passage", "draw").alias("passage"))
            .take(max_languages * sample_size + 1)
        )
        passages = defaultdict(list)
        for row in sample:
            passages[row["name"]].append(row["passage"])
        if len(passages) > max_languages:
            raise ValueError(f"the examples name more than {max_languages} languages")
        return cls(
            {
                lang: _build_dictionary_content(passages[lang], dictionary_bytes)
                for lang in sorted(passages)
            }
        )

    def identify(
        self, docs: DataFrame, text_column: str = "text", min_margin: float = 0.03
    ) -> DataFrame:
        """Add ``best_language``, ``margin``, ``score`` and ``language`` for each full text.

        ``best_language`` has the smallest compressed size, with ties going to the first language.
        ``margin`` is its relative size reduction over the runner-up, and ``score`` maps that to a
        confidence from 0 to 1. ``language`` is the best language, or ``und`` if the margin is below
        ``min_margin``.

        Both language columns are ``und``, with score 0, if the text is null or has no letters, or
        if the model is empty. A single-language model uses compression without a dictionary as its
        baseline.
        """
        labels = np.array([*self.dictionaries, UNDETERMINED])

        def classify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
                self.dictionaries
            )
            sizes = self._encoded_sizes(texts)
            best_index = sizes[:, : max(len(self.dictionaries), 1)].argmin(axis=1)
            runner_up_size = np.sort(sizes, axis=1)[:, 1]
            bytes_saved = runner_up_size - sizes[np.arange(len(best_index)), best_index]
            margin = (
                is_classifiable
                * np.maximum(bytes_saved, 0)
                / np.maximum(runner_up_size, 1)
            )
            best_index = np.where(is_classifiable, best_index, -1)
            return to_struct_array(
                best_language=labels[best_index],
                margin=margin,
                score=1 - 0.5 ** (margin / _EVEN_MARGIN),
                language=labels[np.where(margin >= min_margin, best_index, -1)],
            )

        text = text_or_empty(text_column)
        return_schema = (
            "best_language string, margin double, score double, language string"
        )
        return expand_struct(
            docs, apply_batch_udf(classify, return_schema, text, _has_letter(text))
        )

    def _encoded_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes with one row per text and one column per language.

        No-dictionary baselines are appended as needed so that there are at least two columns.
        """
        contents = [*self.dictionaries.values(), b"", b""][
            : max(len(self.dictionaries), 2)
        ]
        chunks, row_indices = [], []
        for row_index, words in enumerate(map(_join_words, _distinct_words(texts))):
            for start in range(0, len(words), _CHUNK_BYTES):
                chunks.append(words[start : start + _CHUNK_BYTES] + _COMPRESSIBLE_TAIL)
                row_indices.append(row_index)
        sizes = np.zeros((len(texts), len(contents)))
        for column, content in zip(sizes.T, contents, strict=True):
            compress = _build_compressor(content).compress
            overhead = len(compress(_COMPRESSIBLE_TAIL))
            np.add.at(
                column,
                row_indices,
                [max(len(compress(chunk)) - overhead, 0) for chunk in chunks],
            )
        return sizes


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _distinct_words(texts: pa.Array) -> list[Iterable[bytes]]:
    """Return each text's distinct lowercase words, without ASCII digits or punctuation.

    Words are deduplicated because a repeat would match its first occurrence under any dictionary.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        dict.fromkeys(text.translate(_NON_ALPHA_TO_SPACE).split()) for text in lowered
    ]


def _join_words(words: Iterable[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _build_dictionary_content(passages: Iterable[str], max_bytes: int) -> bytes:
    """Join words by passage frequency, with the most frequent last, where matches are cheapest."""
    counts = Counter(
        word for words in _distinct_words(pa.array(passages)) for word in words
    )
    return _join_words(sorted(counts, key=lambda word: (counts[word], word)))[
        -max_bytes:
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content) + _CHUNK_BYTES, 1024).bit_length(),
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
