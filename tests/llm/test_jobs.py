"""Tests for the full-table jobs, using the sample tables and small synthetic edge-case tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import cycle
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet

from forecourt.llm import jobs, plain_sql
from forecourt.llm.bpe import Vocabulary
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    junk,
    make_tiktoken_encoder,
    generate_prose,
    words_of,
)

JOB_NAMES = (
    *plain_sql.list_statement_names(),
    "identify_languages",
    "quality_scores",
    "token_round_trip",
    "source_mix",
    "document_shards",
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    rng = Random(1)
    folder = tmp_path_factory.mktemp("odd")
    examples = [
        (generate_prose(rng, 6, name), name, 1) for name in SYLLABLES for _ in range(30)
    ]
    examples += [(junk(rng), "west", 0) for _ in range(45)]
    texts, languages, labels = zip(
        *examples, *examples[:9], *[(t, None, None) for t in EDGE_CASE_TEXTS * 2]
    )
    ids = range(-20, len(texts) - 20)
    sources = [source for source, _ in zip(cycle(["b", None, "b", "a"]), ids)]
    vectors = [[rng.choice([-0.5, 0.0, 0.3]) for _ in range(3)] for _ in range(301)]
    vectors[100:104] = [
        None,
        [9.0, None, 9.0],
        [float("nan")] * 3,
        [float("inf"), 1.0, 1.0],
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": languages,
            "source": sources,
        },
        "labels": {"doc_id": ids, "quality": labels},
        "pages": {
            "page_id": ids,
            "url": sources,
            "html": [text and text * 3 for text in texts],
        },
        "embeddings": {"vec_id": range(301), "embedding": vectors},
    }
    for name, columns in tables.items():
        parquet.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, pa.Table]:
    """Return each job's result by name. The jobs are small, so they run well concurrently."""
    with ThreadPoolExecutor(5) as pool:
        tables = pool.map(
            lambda name: getattr(jobs, name)(spark, data_dir).toArrow(), JOB_NAMES
        )
        return dict(zip(JOB_NAMES, tables))


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def collect_by_id(result: pa.Table, *columns: str) -> dict:
    rows = {row["doc_id"]: tuple(map(row.get, columns)) for row in result.to_pylist()}
    assert len(rows) == result.num_rows
    return rows


def compute_holdout_accuracy(
    result: pa.Table, column: str, labels: dict, num_folds: int, holdout_fold: int
) -> float:
    is_correct = []
    for doc_id, (held_out, predicted) in collect_by_id(
        result, "held_out", column
    ).items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold
        )
        if held_out and labels.get(doc_id) is not None:
            is_correct.append(predicted == labels[doc_id])
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize("name", plain_sql.list_statement_names())
def test_job_matches_reference_sql(results, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_table(
            results[name], conn.sql(plain_sql.statement(name)).to_arrow_table()
        )


def test_language_identification_holdout_accuracy(results, data_dir):
    labels = read_column_by_id(data_dir, "documents", "lang")
    assert (
        compute_holdout_accuracy(
            results["identify_languages"], "lang_pred", labels, 3, 1
        )
        >= 0.98
    )


def test_quality_classifier_holdout_accuracy(results, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    assert (
        compute_holdout_accuracy(results["quality_scores"], "predicted", labels, 5, 0)
        >= 0.95
    )


def test_token_round_trip_matches_tiktoken_and_restores_text(results, data_dir):
    encode = make_tiktoken_encoder(Vocabulary.load(jobs.VOCABULARY_FILE))
    expected = {}
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        ids = encode(text or "")
        digests = [
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text or "")
        ]
        expected[doc_id] = (len(ids), *digests)
    actual = collect_by_id(
        results["token_round_trip"], "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == expected


def test_source_mix_preserves_total_word_count(results, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    assert collect_by_id(results["source_mix"], "size") == {
        n: (len(words_of(texts[n])),) for n in texts
    }
    rows = results["source_mix"].to_pylist()
    total = sum(row["size"] for row in rows)
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(total)
    assert sum(row["taken"] for row in rows) == pytest.approx(total, rel=0.02)


def test_distributes_all_documents_evenly_across_sixteen_shards(results, data_dir):
    texts = {
        n: (t or "").encode()
        for n, t in read_column_by_id(data_dir, "documents", "text").items()
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(results["document_shards"], "size", "text_crc32") == expected
    sizes = Counter(results["document_shards"]["shard"].to_pylist())
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
