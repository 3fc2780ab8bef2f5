"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from forecourt.llm.chosen_path import Forest
from forecourt.llm.linking import find_component_ids, label_components
from forecourt.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from forecourt.session import session_settings
from forecourt.sources import scratch
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_words,
    add_colliding_columns,
    words_of,
)


def find_groups_brute_force(
    rows: list[tuple], config: NearDuplicateConfig
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in words_of(text)]
        length = config.shingle_words
        starts = range(max(len(words) - length + 1, bool(words)))
        return {tuple(words[start : start + length]) for start in starts}

    shingle_sets = {
        doc_id: extract_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in component_ids.items()
            }
    return sort_rows(
        (
            doc_id,
            len(extract_shingles(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    )


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def numbered(rng: Random, texts: list) -> list[tuple]:
    return list(zip(rng.sample(range(-9999, 9999), len(texts)), texts))


def test_groups_match_brute_force_for_duplicates_chains_and_edge_cases(spark):
    rng = Random(1)
    config = NearDuplicateConfig(shingle_words=4)
    originals = [generate_words(rng, rng.randint(1, 120)) for _ in range(40)]
    near_duplicates = [
        replace_random_words(rng, words, len(words) // 30)
        for words in originals
        for _ in range(3)
    ]
    chain_words = generate_words(rng, 400)
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts = [" ".join(words) for words in originals + near_duplicates + chain]
    rows = numbered(
        rng, [*texts, texts[0].upper(), "É", "é", "a  B", "A\nb", *EDGE_CASE_TEXTS * 2]
    )
    rows += [*rows[:9], (None, texts[0]), (None, None)]
    groups_df = group_near_duplicates(
        add_colliding_columns(documents(spark, rows), "kept"), config
    )
    assert collect_sorted_rows(groups_df) == find_groups_brute_force(rows, config)


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    def make_text(pair: int, start: int, stop: int) -> str:
        return " ".join(f"{pair}-{i}" for i in range(start, stop))

    rows = [(2 * pair, make_text(pair, 0, 90)) for pair in range(600)]
    rows += [(2 * pair + 1, make_text(pair, 10, 100 + pair % 2)) for pair in range(600)]
    groups_df = group_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(shingle_words=1)
    )
    dropped = collect_sorted_rows(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    )
    assert dropped == [(2 * pair + 1, 2 * pair) for pair in range(0, 600, 2)]


@pytest.mark.usefixtures("either_join")
def test_clusters_and_chains_spanning_many_tasks_match_brute_force(spark):
    rng = Random(2)
    config = NearDuplicateConfig(shingle_words=2, leaf_size=6, block_shingles=40_000)
    original, omitted_original, boilerplate = (
        generate_words(rng, 60) for _ in range(3)
    )
    near_duplicates = [
        replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)
    ]
    without_original = [
        replace_random_words(rng, omitted_original, rng.randint(2, 3))
        for _ in range(100)
    ]
    with_boilerplate = [
        boilerplate + generate_words(rng, rng.randint(5, 60)) for _ in range(120)
    ]
    chain_words = generate_words(rng, 1000)
    chain = [
        chain_words[start : start + 60] for start in range(0, 900, 6) if start != 600
    ]
    texts = near_duplicates + without_original + with_boilerplate + chain
    variants = [replace_random_words(rng, words, 1) for words in texts[::9]]
    rows = numbered(rng, list(map(" ".join, texts + variants)))
    groups_df = group_near_duplicates(documents(spark, rows), config)
    assert collect_sorted_rows(groups_df) == find_groups_brute_force(rows, config)


def test_large_cluster_is_resolved_by_comparing_with_original(spark, monkeypatch):
    rng = Random(3)
    original = generate_words(rng, 120)
    texts = [
        " ".join(replace_random_words(rng, original, 3 * bool(i))) for i in range(2000)
    ]
    config = NearDuplicateConfig(shingle_words=4, leaf_size=8, block_shingles=100_000)
    monkeypatch.delattr("forecourt.llm.near_duplicates._crowd_tiles")
    groups_df = group_near_duplicates(documents(spark, numbered(rng, texts)), config)
    assert groups_df.filter("kept").count() == 1


def test_large_clusters_sharing_a_template_are_resolved_without_cross_comparison(
    spark, monkeypatch
):
    rng = Random(4)
    template = generate_words(rng, 100)
    originals = [template + generate_words(rng, 20) for _ in range(2)]
    near_duplicates = [
        replace_random_words(rng, words, 3 * bool(i))
        for words in originals
        for i in range(1000)
    ]
    rows = numbered(rng, list(map(" ".join, near_duplicates)))
    config = NearDuplicateConfig(shingle_words=4, leaf_size=8, block_shingles=100_000)
    monkeypatch.delattr("forecourt.llm.near_duplicates._crowd_tiles")
    groups_df = group_near_duplicates(documents(spark, rows), config)
    expected = [
        (doc_id, min(cluster)[0])
        for cluster in (rows[:1000], rows[1000:])
        for doc_id, _ in cluster
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, None),
        (6, None),
        (None, "a b"),
        (None, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_colliding_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(rows[2:])
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    def count_trees(threshold: float, recall: float) -> int:
        return Forest.for_recall(threshold, recall, leaf_size=8).trees

    assert (
        count_trees(1, 0.99)
        < count_trees(0.8, 0.99)
        < count_trees(0.8, 0.999)
        < count_trees(0.6, 0.999)
    )


def test_long_shuffled_chain_forms_one_connected_component():
    order = np.random.default_rng(1).permutation(5000)
    assert not label_components(5000, order[:-1], order[1:]).any()


def test_component_id_is_smallest_connected_id(spark):
    edges_df = make_df(
        spark, "id bigint, other bigint", [(9, 4), (4, 7), (7, 2), (8, 5), (8, 5)]
    )
    expected = [(2, 2), (4, 2), (5, 5), (7, 2), (8, 5), (9, 2)]
    assert collect_sorted_rows(find_component_ids(edges_df)) == expected


@pytest.fixture
def scattered_tables(spark, monkeypatch):
    """Use many shuffle partitions and record the columns of scratch tables with more files than cores."""
    num_cores = spark.sparkContext.defaultParallelism
    original_store = scratch._stored
    recorded_columns = []

    def store_and_record(df, path: str):
        stored_df = original_store(df, path)
        if len(stored_df.inputFiles()) > num_cores:
            recorded_columns.append(stored_df.columns)
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_record)
    settings = {
        "spark.sql.shuffle.partitions": str(5 * num_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield recorded_columns


def test_small_graph_does_not_write_one_file_per_shuffle_partition(
    spark, scattered_tables
):
    edges_df = spark.range(100).selectExpr("id", "id + 1 AS other")
    assert collect_sorted_rows(find_component_ids(edges_df)) == [
        (n, 0) for n in range(101)
    ]
    assert scattered_tables == []


def test_only_first_tree_level_uses_all_shuffle_partitions(spark, scattered_tables):
    rng = Random(5)
    config = NearDuplicateConfig(shingle_words=2, leaf_size=6)
    original = generate_words(rng, 60)
    texts = [
        " ".join(replace_random_words(rng, original, rng.randint(0, 4)))
        for _ in range(150)
    ]
    rows = numbered(rng, texts)
    groups_df = group_near_duplicates(documents(spark, rows), config)
    assert collect_sorted_rows(groups_df) == find_groups_brute_force(rows, config)
    assert scattered_tables.count(["node", "size", "first"]) == 1
