"""Candidate generation for set similarity joins with Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is reduced to a MinHash signature. Every tree node has several branches; for each branch,
the node's hash samples a few signature positions, and members with the same tokens at those
positions form a child node. Sampling depends on the path from the root, so trees are independent.

Small nodes are compared pairwise. Large nodes are split again, unless they retain so many of their
parent's members that splitting is no longer effective. Their members are then all similar, and go
to exact verification as one dense cluster. Nothing is capped or dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from forecourt.llm.batches import to_binary_array, positions_in_runs, to_byte_buffer
from forecourt.llm.linking import EDGE_SCHEMA, build_spanning_edges
from forecourt.llm.words import mix64
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import coalesce_for_row_count
from forecourt.sources.scratch import materialize

_NUM_PERMUTATIONS = 128
_TOKEN_BYTES = 2
_BRANCHES = 4
_TOKENS_PER_BRANCH = 4

# Depth assumed when choosing the number of trees. Most pairs are found at depth one.
_PLANNED_DEPTH = 3
_MAX_TREES = 4096

# Fraction of the false negative budget allocated to comparing signatures instead of full sets.
_SIGNATURE_FALSE_NEGATIVE_RATE = 0.01


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each set's MinHash signature: 16 bits of its minimum under each of 128 permutations."""
    multipliers = (
        mix64(np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    members = shingles.astype(np.uint32) | 1
    non_empty = offsets[:-1] < offsets[1:]
    starts = offsets[:-1][non_empty]
    min_hashes = [
        np.minimum.reduceat(members * multiplier, starts) for multiplier in multipliers
    ]
    tokens = np.zeros((len(non_empty), _NUM_PERMUTATIONS), np.uint16)
    tokens[non_empty] = np.column_stack(min_hashes) >> 1
    row_offsets = np.arange(len(offsets)) * _NUM_PERMUTATIONS * _TOKEN_BYTES
    return to_binary_array(tokens.ravel().view(np.uint8), row_offsets)


@dataclass(frozen=True)
class Candidates:
    """Candidates found by a forest. Two similar sets share a leaf, or each is in a dense cluster.

    ``links`` (``id``, ``other``) holds the edges connecting all potentially similar sets.
    ``leaves`` lists each ``id`` per small ``node``. ``crowded`` holds each ``id`` in a dense
    cluster with its ``centrality``, the sum of its cluster sizes weighted by path probability. A
    set from which many others derive follows the majority at every branch, so it scores highest.
    """

    links: DataFrame
    leaves: DataFrame
    crowded: DataFrame


@dataclass(frozen=True)
class Forest:
    """A Chosen Path forest: the tree count and the thresholds for selecting pairs to verify."""

    trees: int
    min_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs exactly at ``threshold``."""
        match_counts = np.arange(_NUM_PERMUTATIONS + 1)
        binom_coeffs = np.array(
            [float(comb(_NUM_PERMUTATIONS, count)) for count in match_counts]
        )
        pmf = (
            binom_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (_NUM_PERMUTATIONS - match_counts)
        )
        min_agreement = int(
            np.searchsorted(
                np.cumsum(pmf), (1 - recall) * _SIGNATURE_FALSE_NEGATIVE_RATE
            )
        )
        collision_prob = (match_counts / _NUM_PERMUTATIONS) ** _TOKENS_PER_BRANCH
        miss_prob = np.zeros(len(match_counts))
        for _ in range(_PLANNED_DEPTH):
            miss_prob = (1 - collision_prob + collision_prob * miss_prob) ** _BRANCHES
        miss_prob[:min_agreement] = 1
        for num_trees in range(1, _MAX_TREES + 1):
            if pmf @ miss_prob**num_trees <= 1 - recall:
                return cls(num_trees, min_agreement, leaf_size)
        raise ValueError(
            f"recall {recall} is out of reach at a similarity of {threshold}"
        )

    def candidates(self, signatures: DataFrame) -> Candidates:
        """Generate candidates by building the trees over rows of ``id`` and ``signature``."""
        nodes, signatures = self._grow(signatures)
        is_leaf = col("size") <= self.leaf_size
        leaves = _deduplicate_leaves(nodes.filter(is_leaf))
        dense_clusters = nodes.filter(~is_leaf)
        edges = (
            leaves.join(signatures, "id")
            .groupBy("node")
            .agg(collect_list(struct("id", "signature")).alias("members"))
            .mapInArrow(
                partial(_link_matching_signatures, least=self.min_agreement),
                EDGE_SCHEMA,
            )
            .union(
                dense_clusters.filter(col("id") != col("first")).select("id", "first")
            )
        )
        centrality = F.sum(col("size") / F.pow(lit(_BRANCHES), "depth")).alias(
            "centrality"
        )
        return Candidates(edges, leaves, dense_clusters.groupBy("id").agg(centrality))

    def _grow(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members of all terminal nodes, and the signatures of sets that share a node."""
        has_shrunk = coalesce(col("size") * _BRANCHES < col("parent_size"), lit(True))
        should_split = (col("size") > self.leaf_size) & has_shrunk
        tree_id = explode(sequence(lit(1), lit(self.trees)))
        roots = signatures.withColumns(
            {"node": tree_id, "size": lit(None).cast("long")}
        )
        level = _build_child_nodes(_expand_paths(roots))
        signatures = materialize(signatures.join(level.select("id").distinct(), "id"))
        levels = [level]
        set_count = signatures.count()
        while parent_count := (parents := level.filter(should_split)).count():
            path_count = parent_count * _BRANCHES
            paths = coalesce_for_row_count(
                _expand_paths(parents.join(signatures, "id")), set_count + path_count
            )
            level = _build_child_nodes(materialize(paths), path_count)
            levels.append(level)
        nodes = (
            level.withColumn("depth", lit(depth)) for depth, level in enumerate(levels)
        )
        return reduce(DataFrame.union, nodes).filter(~should_split), signatures


def _deduplicate_leaves(members: DataFrame) -> DataFrame:
    """Deduplicate leaves by member set, so a leaf that recurs across trees is compared once."""
    row_count = members.count()
    leaves = members.groupBy("node").agg(sort_array(collect_list("id")).alias("ids"))
    distinct = (
        coalesce_for_row_count(leaves, row_count)
        .groupBy("ids")
        .agg(F.min("node").alias("node"))
    )
    return materialize(
        coalesce_for_row_count(distinct, row_count).select(
            "node", explode("ids").alias("id")
        )
    )


def _link_matching_signatures(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Compare each leaf's signatures pairwise and connect those with ``least`` or more matches."""
    for batch in batches:
        ids, packed_tokens = batch["members"].flatten().flatten()
        tokens = (
            to_byte_buffer(packed_tokens)[0]
            .view(np.uint16)
            .reshape(len(ids), _NUM_PERMUTATIONS)
        )
        positions = positions_in_runs(np.diff(batch["members"].offsets))
        pairs = [np.empty((2, 0), np.int64)]
        for lag in range(1, positions.max(initial=0) + 1):
            right = np.flatnonzero(positions >= lag)
            right = right[(tokens[right] == tokens[right - lag]).sum(axis=1) >= least]
            pairs.append(np.stack([right - lag, right]))
        yield build_spanning_edges(ids.to_numpy(), *np.hstack(pairs))


def _expand_paths(parents: DataFrame) -> DataFrame:
    """Expand all nodes by one level, returning the child ``node`` for each member and branch."""
    child = xxhash64("node", "branch", *map(_select_token, range(_TOKENS_PER_BRANCH)))
    branches = parents.withColumn("branch", explode(lit(list(range(_BRANCHES)))))
    return branches.select("id", col("size").alias("parent_size"), child.alias("node"))


def _build_child_nodes(paths: DataFrame, path_count: int | None = None) -> DataFrame:
    """Add each node's ``size`` and minimum id (``first``). Drop singletons, which yield no pairs."""
    nodes = paths.groupBy("node").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    shared_nodes = materialize(
        coalesce_for_row_count(nodes.filter(col("size") > 1), path_count)
    )
    members = Lookup(shared_nodes, ["node"], frequency="size").join_to(paths, "inner")
    return materialize(coalesce_for_row_count(members, path_count))


def _select_token(draw: int) -> Column:
    position = pmod(xxhash64("node", "branch", lit(draw)), lit(_NUM_PERMUTATIONS)).cast(
        "int"
    )
    return substring("signature", position * _TOKEN_BYTES + 1, lit(_TOKEN_BYTES))
