"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every vertex with the first vertex in its neighbourhood under a hash
ordering, then drops self-loops. Each new ordering shrinks the graph by a constant factor regardless
of topology, so long paths converge in a logarithmic number of iterations. An ordering is used for
two iterations, which is enough to contract a star graph of any size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import coalesce_for_row_count
from forecourt.sources.scratch import materialize, materialize_result


def connected_components(
    members: DataFrame, links: DataFrame, id_col: str, link_count: int | None = None
) -> DataFrame:
    """Assign each member to the connected component of its vertex.

    ``members`` has a ``vertex`` column, which need not be unique; ``links`` is an edge list with
    ``vertex`` and ``other``. Adds ``group_key``, the component's minimum ``id_col``, and
    ``group_size``.

    Each iteration sizes its partitions from the previous edge count; the first uses ``link_count``.
    """
    contract = partial(_apply_contractions, members, links, link_count)
    members = materialize_result(links.sparkSession, contract)
    components = members.groupBy("vertex").agg(
        F.min(id_col).alias("group_key"), F.count("*").alias("group_size")
    )
    components = materialize(coalesce_for_row_count(components, members.count()))
    return (
        Lookup(components, ["vertex"], frequency="group_size")
        .join_to(members)
        .drop("vertex")
    )


def _apply_contractions(
    members: DataFrame, links: DataFrame, link_count: int | None
) -> DataFrame:
    """Replace each member's vertex with its final component label."""
    for mapping in _iter_contractions(links, link_count):
        members = _relabel_vertices(members, mapping, "vertex")
        if not mapping.is_small:
            members = materialize(members)
    return members


def _iter_contractions(
    links: DataFrame, link_count: int | None = None
) -> Iterator[Lookup]:
    """Yield each iteration's old-to-new vertex mapping until no edges remain."""
    edge_cols = ("vertex", "other")
    for iteration in count():
        edges = links.filter(col("vertex") != col("other"))
        undirected = edges.select(least(*edge_cols), greatest(*edge_cols)).toDF(
            *edge_cols
        )
        links = materialize(coalesce_for_row_count(undirected.distinct(), link_count))
        link_count = links.count()
        if not link_count:
            return
        min_endpoint = least(
            *[_vertex_priority(c, iteration // 2) for c in edge_cols]
        ).alias("first_end")
        new_labels = (
            links.select(explode(array(*edge_cols)).alias("_old"), min_endpoint)
            .groupBy("_old")
            .agg(F.min("first_end")["vertex"].alias("_new"))
            .filter(col("_new") != col("_old"))
        )
        mapping = Lookup(
            materialize(coalesce_for_row_count(new_labels, 2 * link_count)), ["_old"]
        )
        yield mapping
        links = _relabel_vertices(
            _relabel_vertices(links, mapping, "vertex"), mapping, "other"
        )


def _vertex_priority(column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), column).alias("rank"), col(column).alias("vertex")
    )


def _relabel_vertices(df: DataFrame, mapping: Lookup, column: str) -> DataFrame:
    joined = mapping.join_to(df.withColumnRenamed(column, "_old"))
    return joined.withColumn(column, coalesce("_new", "_old")).select(*df.columns)
