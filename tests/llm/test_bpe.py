"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import sys
import unicodedata
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from forecourt.llm.bpe import (
    PrefixEncoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    reencode_edits,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_tiktoken_encoder,
    generate_prose,
    add_colliding_columns,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"aaab e=-.'s\n\t\r0",
    "  ",
    "'ll",
    "the",
    "ing",
    "é",
    "日本",
    "😀",
    "\x1c",
    " ",
    "\x85",
]
FRAGMENT_RUN_STRATEGY = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 70])
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def make_bpe_encoder(vocabulary: Vocabulary):
    encoder = PrefixEncoder(vocabulary)
    return lambda *texts: encoder.encode(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = Vocabulary.load(request.param)
    return make_bpe_encoder(vocabulary), make_tiktoken_encoder(vocabulary)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(FRAGMENT_RUN_STRATEGY, max_size=12), min_size=1, max_size=6))
def test_batch_encoding_matches_tiktoken(encoders, batch):
    bpe_encode, tiktoken_encode = encoders
    texts = ["".join(fragment * count for fragment, count in runs) for runs in batch]
    assert bpe_encode(*texts) == list(map(tiktoken_encode, texts))


def test_trailing_spaces_do_not_merge_with_next_text():
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"  ": 256, b" b": 257})
    texts = ["a  ", "b", "c ", " ", "b  b", " b"]
    assert make_bpe_encoder(vocabulary)(*texts) == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_custom_pattern_controls_pretokenization():
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"a ": 256}, pattern=r"[a ]+")
    assert make_bpe_encoder(vocabulary)("a a,a", "") == [[256, 97, 97], []]


def test_encoding_matches_tiktoken_across_unicode_categories(encoders):
    bpe_encode, tiktoken_encode = encoders
    characters = map(chr, [*range(0x3100), *range(0x3100, sys.maxunicode, 97)])
    assigned = (
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    )
    text = "".join(f"{char}'s {char}\n" for char in assigned) + "<|endoftext|>"
    assert bpe_encode(text) == [tiktoken_encode(text)]


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"aa": 256, b"xyz": 257, b"aaaa": 258})
    text = "xyz,xyzxyz,aaaaaaa"
    assert make_bpe_encoder(vocabulary)(text) == [
        make_tiktoken_encoder(vocabulary)(text)
    ]


@pytest.mark.parametrize(
    "ranks",
    [
        {b"a": 0},
        BYTE_VOCABULARY | {b"ab": 300},
        BYTE_VOCABULARY | {b"abc": 256, b"ab": 257},
    ],
)
def test_vocabulary_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_edge_case_duplicate_and_long_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(Random(1), 12_000)]
    encoded_df = encode_texts(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )
    rows = decode_ids(encoded_df, vocabulary).collect()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded.decode()) == (
            tiktoken_encode(row.text or ""),
            row.text or "",
        )


def test_reencoding_edits_and_appends_matches_full_encoding(spark, vocabulary):
    rng = Random(1)

    def generate_text(max_fragments: int) -> str:
        return "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, " a", " the"], k=rng.randint(0, max_fragments)
            )
        )

    affixes = [
        (generate_text(30), generate_text(rng.choice([0, 30]))) for _ in range(1500)
    ]
    versions = [
        (prefix + generate_text(3) + suffix, prefix + generate_text(3) + suffix)
        for prefix, suffix in affixes
    ]
    edits_df = make_df(
        spark, "old string, text string", [*versions, (None, "a b"), ("a b", None)]
    )
    updated_df = reencode_edits(
        encode_texts(edits_df.coalesce(1), vocabulary, "old"), vocabulary
    )
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert all(
        row.ids == tiktoken_encode(row.text or "") for row in updated_df.collect()
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    ids_df = spark.range(2).select(
        expr("if(id = 0, NULL, array(97, NULL, -1, 256))").alias("ids")
    )
    decoded = collect_sorted_rows(
        decode_ids(ids_df, Vocabulary(BYTE_VOCABULARY)), "decoded"
    )
    assert decoded == [(b"",), ("a���".encode(),)]


def test_handles_empty_input_and_column_name_collisions(spark):
    vocabulary = Vocabulary(BYTE_VOCABULARY)
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    result_df = encode_texts(
        add_colliding_columns(documents(spark, [(1, "a")]), "ids"), vocabulary
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "ids") == [([97],)]
