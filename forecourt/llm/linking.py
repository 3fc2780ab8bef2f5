"""Group linked documents into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from forecourt.operators.components import connected_components
from forecourt.operators.rows import coalesce_for_row_count
from forecourt.sources.scratch import materialize, materialize_result

EDGE_SCHEMA = "id long, other long"


def label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    roots = np.arange(num_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def build_spanning_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges between indices into ``ids`` to one from each non-root vertex to its root."""
    roots = label_components(len(ids), left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.record_batch({"id": ids[non_roots], "other": ids[roots[non_roots]]})


def find_component_ids(edges: DataFrame) -> DataFrame:
    """Return each ``id`` that has an edge, with the smallest id in its component as ``group``.

    Edge contraction is always distributed, even for small graphs. No task holds a whole component.
    """

    def compute_components() -> DataFrame:
        distinct_edges = materialize(edges.distinct()).withColumnRenamed("id", "vertex")
        edge_count = distinct_edges.count()
        endpoints = distinct_edges.select(
            explode(array("vertex", "other")).alias("id")
        ).distinct()
        vertices = coalesce_for_row_count(endpoints, 2 * edge_count).withColumn(
            "vertex", col("id")
        )
        components = connected_components(vertices, distinct_edges, "id", edge_count)
        return components.select("id", col("group_key").alias("group"))

    return materialize_result(edges.sparkSession, compute_components)
