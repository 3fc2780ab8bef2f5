"""Tests for top-k vector search against a brute-force reference."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import search
from forecourt.llm.search import PivotIndex, quantize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import add_colliding_columns


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def find_top_k_brute_force(
    rows: list, queries: list, k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in dict(queries).items():
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(results)


def generate_clustered_vectors(rng: Random, count: int) -> list[tuple]:
    centroids = [[rng.choice([-900, 900]) for _ in range(12)] for _ in range(8)]
    return [
        (n, [x + rng.randint(-9, 9) for x in centroids[n % 8]]) for n in range(count)
    ]


@pytest.mark.usefixtures("either_join")
def test_search_handles_ties_duplicates_mixed_dimensions_and_invalid_rows(spark):
    rng = Random(1)
    random_vectors = [
        [rng.randint(-3, 3) * scale for _ in range(4)] for scale in (1, 1, 9) * 90
    ]
    vectors = (
        random_vectors
        + [[9, 27, 0, -27]] * 130
        + [[0, 0, 0, 0], [], [5], [1, 1, 1, 1, 30]]
    )
    rows = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors))
    rows += rows[:3]
    queries = [*rows[::7], *rows[-7:], (5000, [1, 2, 3, 4, 5, 6, 7])]
    invalid_rows = [(6000, None), (6001, [1, None]), (None, [1, 2])]
    index = PivotIndex.build(
        add_colliding_columns(make_vectors_df(spark, rows + invalid_rows)),
        annulus_size=32,
    )
    result_df = index.search(
        make_vectors_df(spark, queries + invalid_rows),
        k=10,
        skip_own_id=True,
        query_block=30,
    )
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        rows, queries, 10, skip_own_id=True
    )


def test_search_prunes_most_annuli_for_clustered_vectors(spark, monkeypatch):
    rows = generate_clustered_vectors(Random(2), 800)
    visit_counts = []
    original_scan = PivotIndex._scan

    def scan_spy(index, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_scan(index, visits_df, *args)

    monkeypatch.setattr(PivotIndex, "_scan", scan_spy)
    index = PivotIndex.build(make_vectors_df(spark, rows), annulus_size=25)
    result_df = index.search(make_vectors_df(spark, rows[:20]), k=3)
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        rows, rows[:20], 3, skip_own_id=False
    )
    assert sum(visit_counts) < 20 * index.annuli.count() / 4


def test_annulus_is_replicated_only_for_queries_that_scan_it(spark, monkeypatch):
    rows = generate_clustered_vectors(Random(3), 400)
    replicated_counts = []
    original_in_tiles = search._in_tiles

    def in_tiles_spy(*args):
        queries_df, members_df = original_in_tiles(*args)
        replicated_counts.append(members_df.count())
        return queries_df, members_df

    monkeypatch.setattr(search, "_in_tiles", in_tiles_spy)
    index = PivotIndex.build(make_vectors_df(spark, rows), annulus_size=25)
    result_df = index.search(make_vectors_df(spark, rows), k=3, query_block=25)
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        rows, rows, 3, skip_own_id=False
    )
    assert max(replicated_counts) <= 4 * len(rows)


def test_query_block_size_of_one_tolerates_empty_blocks(spark):
    rows = generate_clustered_vectors(Random(4), 40)
    index = PivotIndex.build(make_vectors_df(spark, rows), annulus_size=10)
    result_df = index.search(make_vectors_df(spark, rows), k=2, query_block=1)
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        rows, rows, 2, skip_own_id=False
    )


def test_scores_beyond_double_precision_and_fewer_rows_than_k(spark):
    rows = [(n, [2**30 + 1, n]) for n in range(5)]
    result_df = PivotIndex.build(make_vectors_df(spark, rows), annulus_size=2).search(
        make_vectors_df(spark, rows), k=9
    )
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        rows, rows, 9, skip_own_id=False
    )


def test_scores_saturate_on_int64_overflow(spark):
    index = PivotIndex.build(
        make_vectors_df(spark, [(1, [2**40]), (2, [-(2**40)]), (3, [3])])
    )
    result_df = index.search(make_vectors_df(spark, [(9, [2**40])]), k=3)
    assert collect_sorted_rows(result_df, "vec_id", "score") == [
        (1, 2**63 - 1),
        (2, 1 - 2**63),
        (3, 3 * 2**40),
    ]


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_index_or_query_set_returns_no_results(spark, rows, queries):
    assert (
        PivotIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, queries), k=2)
        .isEmpty()
    )


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    values = lit([0.5, -0.0001, 0.0009, float("nan"), float("-inf"), 1e30])
    assert collect_sorted_rows(spark.range(1).select(quantize(values, 1024))) == [
        ([512, -1, 0, *[None] * 3],)
    ]
