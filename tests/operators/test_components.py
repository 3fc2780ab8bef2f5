"""Tests for connected components against a naive set-union reference."""

from random import Random

import pytest

from forecourt.operators.components import _iter_contractions, connected_components
from tests.building import make_df
from tests.comparing import collect_sorted_rows

NUM_VERTICES = 300
_rng = Random(1)
GRAPHS = {
    "no links": [],
    "chain": [(n, n + 1) for n in range(NUM_VERTICES - 1)],
    "hub with repeats and loops": [(7, n) for n in range(200)] * 2,
    "sparse": [
        (_rng.randrange(NUM_VERTICES), _rng.randrange(NUM_VERTICES)) for _ in range(170)
    ],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_span_paths_of_any_length(spark, graph):
    components = {vertex: {vertex} for vertex in range(NUM_VERTICES)}
    for src, dst in GRAPHS[graph]:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    vertices_df = make_df(
        spark, "name int, vertex int", [(-vertex, vertex) for vertex in components]
    )
    result_df = connected_components(
        vertices_df, make_df(spark, "vertex int, other int", GRAPHS[graph]), "name"
    )
    expected = [
        (-vertex, -max(component), len(component))
        for vertex, component in components.items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_large_star_graphs_contract_in_two_iterations(spark):
    edges_df = spark.range(10, 50_000).selectExpr("id AS vertex", "id % 10 AS other")
    assert len(list(_iter_contractions(edges_df))) == 2
