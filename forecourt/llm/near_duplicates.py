"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Documents with identical shingle sets are deduplicated first. A Chosen Path forest then assigns
potentially similar sets to candidate groups, and edges are verified within each group using the
full sets. Pairs are never materialized: a task emits at most one edge per input document.

A group too large for one task is split into blocks, and its most central document is replicated to
each block. Documents that are already connected form a *cluster* and need no further comparison
with each other, so many near duplicates of one document take linear time. Documents that share too
few shingles with other clusters are pruned. As long as this keeps shrinking an oversized bucket,
the rest are reblocked around a new centre, which resolves further large clusters. Any document
still outside the largest cluster is *open*. An open document is compared with the members of its
leaves, which also keeps long chains of revisions linear. If it is in an oversized bucket, it is
also compared with every block of its group's oversized-bucket members.
"""

from dataclasses import dataclass
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import (
    apply_batch_udf,
    to_list_array,
    reduce_runs,
    run_start_mask,
    iter_slices,
    to_struct_array,
)
from forecourt.llm.chosen_path import Forest, compute_minhash_signatures
from forecourt.llm.columns import pack_row, text_or_empty, unpack_row
from forecourt.llm.linking import EDGE_SCHEMA, find_component_ids, build_spanning_edges
from forecourt.llm.words import RollingHasher, TokenizedBatch, mix64, build_shingle_sets
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.rows import collect_metrics, coalesce_for_row_count
from forecourt.sources.scratch import materialize, materialize_result

# Per-document overhead, in shingles, that limits the number of documents in a block.
_DOCUMENT_WEIGHT = 1024

# Number of distinct shingles processed at a time when computing intersection sizes.
_SHINGLES_PER_CHUNK = 2048

# With at most this many open blocks, comparing them with all others costs no more than reblocking.
_OPEN_BLOCK_THRESHOLD = 4

# Stop reblocking when more than this fraction of the open blocks remains after a round.
_STALL_RATIO = 0.9

_SET_KEY = ("n_shingles", "sum", "scrambled_sum")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing, or its whole word sequence if that is shorter. Two documents match if their Jaccard
    similarity is at least ``percent`` percent. A pair exactly at the threshold is found with
    probability at least ``recall``; more similar pairs are almost always found. Shingles are
    compared by 64-bit hash.

    ``leaf_size`` (members per leaf) and ``block_shingles`` (shingles per block) only limit the work
    per task.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 64
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"shingle length, percent or recall is out of range in {self}"
            )

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the per-text offsets."""
        words = TokenizedBatch(pc.ascii_lower(texts))
        return build_shingle_sets(
            words, RollingHasher(words.hashes()), self.shingle_words
        )


def group_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's id. A text that is null or has no words has an empty shingle set and matches
    nothing. A row with a null id also matches nothing; it is kept and has a null component. Ids
    must be integers that each identify one text; duplicate rows get the same result. Texts are
    never truncated.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    components = materialize_result(
        docs.sparkSession, lambda: _find_components(texts, config)
    )
    return components.select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows ``group_near_duplicates`` keeps, unchanged and deduplicated by non-null id."""
    rows = pack_row(docs, id=col(id_column).cast("long"))
    texts = rows.select("id", col("row")[text_column].alias("text"))
    dropped = (
        group_near_duplicates(texts, config, "id")
        .filter(~col("kept"))
        .select("id", "kept")
    )
    # Use a left join: the optimizer would push an anti join below the deduplication.
    flagged = _deduplicate_by_id(rows, col("row")[text_column]).join(
        dropped, "id", "left"
    )
    return unpack_row(flagged.filter(isnull("kept"))).union(
        unpack_row(rows.filter(isnull("id")))
    )


def _deduplicate_by_id(rows: DataFrame, text: Column) -> DataFrame:
    """Keep one row per non-null id.

    Duplicates are dropped before the shuffle, and a subsequent join on id reuses the partitioning.
    """
    rows_with_id = rows.filter(isnotnull("id"))
    return top_k_per_group(rows_with_id, ["id"], [xxhash64(text)], 1, "copy").drop(
        "copy"
    )


def _find_components(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    sketches = materialize(
        texts.select("id", _compute_sketch(config).alias("set")).select("id", "set.*")
    )
    is_eligible = isnotnull("id") & (col("n_shingles") > 0)
    distinct_sets = materialize(
        sketches.filter(is_eligible)
        .groupBy(*_SET_KEY)
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    forest = Forest.for_recall(config.percent / 100, config.recall, config.leaf_size)
    candidates = forest.candidates(distinct_sets.select("id", "signature"))
    members = (
        find_component_ids(candidates.links)
        .join(distinct_sets.select("id", "n_shingles"), "id")
        .join(candidates.crowded, "id", "left")
    )
    set_count = distinct_sets.count()
    members = materialize(coalesce_for_row_count(members, set_count))
    groups = find_component_ids(
        _verify_candidate_edges(members, candidates.leaves, texts, config)
    )

    duplicate_sets = (
        distinct_sets.join(groups, "id", "left")
        .filter(isnotnull("group") | (col("copies") > 1))
        .select(*_SET_KEY, "copies", coalesce("group", "id").alias("group"))
    )
    group_lookup = Lookup(
        materialize(coalesce_for_row_count(duplicate_sets, set_count)),
        _SET_KEY,
        frequency="copies",
    )
    component = coalesce(when(is_eligible, col("group")), "id").alias("component_id")
    return group_lookup.join_to(sketches.drop("signature")).select(
        "id", "n_shingles", component
    )


def _compute_sketch(config: NearDuplicateConfig) -> Column:
    def sketch(texts: pa.Array) -> pa.Array:
        shingles, offsets = config.sets_of(texts)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            sum=reduce_runs(np.add, shingles, offsets).view(np.int64),
            scrambled_sum=reduce_runs(np.add, mix64(shingles), offsets).view(np.int64),
            signature=compute_minhash_signatures(shingles, offsets),
        )

    return_type = "n_shingles long, sum long, scrambled_sum long, signature binary"
    return apply_batch_udf(sketch, return_type, col("text"))


def _verify_candidate_edges(
    members: DataFrame, leaves: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges with the same connected components as the true matches among the candidates."""
    members = _with_centres(members, config).join(
        _deduplicate_by_id(texts, col("text")), "id"
    )
    members = materialize(members)
    edges = _find_edges_within_blocks(members, config, deal=0)

    remaining = members.filter(col("blocks") > 1)
    if remaining.isEmpty():
        return edges
    cluster = coalesce("other", "id").alias("cluster")
    remaining = materialize(
        remaining.join(edges, "id", "left").select(*remaining.columns, cluster)
    )
    if remaining.filter(col("cluster") != col("centre")).isEmpty():
        return edges

    previous_open_blocks = inf
    for iteration in count(1):
        remaining = _prune_unlinkable(remaining, config)
        if remaining.isEmpty():
            return edges
        flagged = _with_open_flag(remaining)
        bucket_members = flagged.filter(isnotnull("centrality"))
        open_blocks = _count_large_bucket_open_blocks(bucket_members, config)
        if not 0 < open_blocks <= _STALL_RATIO * previous_open_blocks:
            tiles = _build_leaf_tiles(flagged, leaves).union(
                _crowd_tiles(bucket_members, config)
            )
            return edges.union(_compare_tiles(tiles, config))
        remaining, new_edges = _reblock_and_compare(remaining, config, iteration)
        edges = edges.union(new_edges)
        previous_open_blocks = open_blocks


def _with_centres(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Add each candidate group's ``size``, ``smallest`` set size, ``blocks`` and ``centre``."""
    aggregations = {
        "size": F.count("*"),
        "smallest": F.min("n_shingles"),
        "blocks": _block_count(lit(True), config),
        "centre": max_by("id", struct("centrality", "id")),
    }
    group_stats = members.groupBy("group").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    group_stats = materialize(coalesce_for_row_count(group_stats, members.count()))
    return Lookup(group_stats, ["group"], frequency="size").join_to(
        members.drop(*aggregations)
    )


def _find_edges_within_blocks(
    members: DataFrame, config: NearDuplicateConfig, deal: int
) -> DataFrame:
    centre_blocks = when(
        col("id") == col("centre"), sequence(lit(0), col("blocks") - 1)
    )
    tile = explode(centre_blocks.otherwise(array(_assign_block("blocks", deal))))
    return materialize(_compare_tiles(members.withColumn("tile", tile), config))


def _reblock_and_compare(
    members: DataFrame, config: NearDuplicateConfig, deal: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign blocks around new centres, salted with ``deal``, and compare within each block.

    Return the members with their merged clusters, and the new edges.
    """
    updated_centrality = col("centrality") * (col("id") != col("centre")).cast("int")
    members = _with_centres(
        members.withColumn("centrality", updated_centrality), config
    )
    edges = _find_edges_within_blocks(members, config, deal)
    clusters = find_component_ids(edges.union(members.select("id", "cluster"))).toDF(
        "id", "cluster"
    )
    return materialize(members.drop("cluster").join(clusters, "id")), edges


def _prune_unlinkable(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Drop documents that cannot match any document in another cluster.

    The upper bound on similarity assumes a set that contains every shingle the document shares
    with other clusters. Its size is the greater of that count and the group's smallest set size.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = config.sets_of(texts)
        return to_list_array(shingles.view(np.int64), np.diff(offsets))

    sets = members.withColumn(
        "set", apply_batch_udf(extract_shingles, "array<long>", col("text"))
    )
    doc_shingles = sets.select(
        "group", "cluster", "id", explode("set").alias("shingle")
    )
    cross_cluster_shingles = materialize(
        doc_shingles.groupBy("group", "shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("cluster") < F.max("cluster")).alias("spans"),
        )
        .filter("spans")
        .drop("spans")
    )
    counts = (
        Lookup(cross_cluster_shingles, ["group", "shingle"], frequency="holders")
        .join_to(doc_shingles.drop("cluster"), "inner")
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    counts = materialize(coalesce_for_row_count(counts, members.count()))
    shared = col("shared")
    min_union_size = col("n_shingles") - shared + greatest(shared, "smallest")
    can_match = 100 * shared >= config.percent * min_union_size
    return materialize(members.join(counts, "id").filter(can_match).drop("shared"))


def _with_open_flag(members: DataFrame) -> DataFrame:
    """Add ``is_open``, which is true for members outside their group's largest cluster."""
    row_count = members.count()
    cluster_sizes = coalesce_for_row_count(
        members.groupBy("group", "cluster").count(), row_count
    )
    largest = cluster_sizes.groupBy("group").agg(
        max_by("cluster", struct("count", "cluster")).alias("largest"),
        F.sum("count").alias("left"),
    )
    largest = materialize(coalesce_for_row_count(largest, row_count))
    joined = Lookup(largest, ["group"], frequency="left").join_to(members)
    return joined.select(
        *members.columns, (col("cluster") != col("largest")).alias("is_open")
    )


def _count_large_bucket_open_blocks(
    members: DataFrame, config: NearDuplicateConfig
) -> int:
    block_counts = members.groupBy("group").agg(
        _block_count(col("is_open"), config).alias("blocks")
    )
    large_groups = coalesce_for_row_count(
        block_counts.filter(col("blocks") > _OPEN_BLOCK_THRESHOLD), members.count()
    )
    return collect_metrics(large_groups, total=F.sum("blocks"))["total"]


def _build_leaf_tiles(members: DataFrame, leaves: DataFrame) -> DataFrame:
    """Build a tile per leaf with an open member, unless ``_crowd_tiles`` covers all its pairs."""
    leaf_window = Window.partitionBy("group", "node")
    has_open = bool_or("is_open").over(leaf_window)
    has_leaf_only_member = bool_or(isnull("centrality")).over(leaf_window)
    tile_assignments = (
        leaves.join(members.drop("text"), "id")
        .withColumn(
            "is_wanted",
            has_open & has_leaf_only_member & (F.count("*").over(leaf_window) > 1),
        )
        .filter("is_wanted")
        .select("id", col("node").alias("tile"))
    )
    return members.join(tile_assignments, "id").select(*members.columns, "tile")


def _crowd_tiles(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Build a tile for each pair of an open block and any block. Open blocks are numbered first."""
    is_open = col("is_open")
    counts = members.groupBy("group").agg(
        F.count("*").alias("left"),
        _block_count(is_open, config).alias("open_blocks"),
        _block_count(~is_open, config).alias("settled_blocks"),
    )
    counts = materialize(
        coalesce_for_row_count(counts.filter("open_blocks > 0"), members.count())
    )
    open_group_lookup = Lookup(counts, ["group"], frequency="left")
    n_open = col("open_blocks")
    n_resolved = col("settled_blocks")
    block_id = when(is_open, _assign_block("open_blocks")).otherwise(
        n_open + _assign_block("settled_blocks")
    )
    partner_blocks = sequence(
        lit(0), when(is_open, n_open + n_resolved).otherwise(n_open) - 1
    )
    tile = greatest(block_id, "partner") * n_open + least(block_id, "partner")
    paired = open_group_lookup.join_to(members, "inner").withColumn(
        "partner", explode(partner_blocks)
    )
    return paired.select(*members.columns, tile.alias("tile"))


def _block_count(condition: Column, config: NearDuplicateConfig) -> Column:
    weight = when(condition, col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0)
    return least(ceil(F.sum(weight) / config.block_shingles), count_if(condition))


def _assign_block(block_count_column: str, deal: int = 0) -> Column:
    return pmod(xxhash64("id", lit(deal)), block_count_column)


def _compare_tiles(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Link each member to the first member of its component in the tile. The centre sorts first."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_centre", "descending"), ("id", "ascending")])
        sets = [
            config.sets_of(texts)
            for (texts,) in iter_slices(tile["text"].combine_chunks())
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        intersections = _intersection_sizes(
            np.concatenate([shingles for shingles, _ in sets]), sizes
        )
        labels = _label_similar_sets(intersections, sizes, config.percent)
        return pa.table(
            build_spanning_edges(tile["id"].to_numpy(), labels, np.arange(len(sizes)))
        )

    is_centre = (col("id") == col("centre")).alias("is_centre")
    tiles = members.select("group", "tile", "id", is_centre, "text").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(compare, EDGE_SCHEMA)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[
        order[is_shared]
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections


def _label_similar_sets(
    intersections: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component, without an edge list."""
    labels = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        if labels[root] < 0:
            labels[root], stack = root, [root]
            while stack:
                node = stack.pop()
                shared = intersections[node].astype(np.int64)
                is_similar = 100 * shared >= percent * (sizes + sizes[node] - shared)
                neighbours = np.flatnonzero(is_similar & (labels < 0))
                labels[neighbours] = root
                stack.extend(neighbours)
    return labels
