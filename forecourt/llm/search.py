"""Exact top-k maximum inner product search over a pivot-distance index.

An extra coordinate lifts all vectors onto a sphere, where a larger inner product with a query means
a smaller distance to it. Vectors are keyed by their nearest pivot and their distance to it, and the
sorted keys are partitioned into *annuli* of bounded size. The triangle inequality gives two lower
bounds on the distance from a query to any member of an annulus: the gap between the annulus and the
query's distance to that pivot, and half the difference between that distance and the distance to
the query's nearest pivot.

A search runs in passes, starting from the *home* annulus, which contains the query's key. Each pass
tightens the radius of the current top k, and annuli beyond that radius are pruned. How many are
pruned depends on how clustered the vectors are; the result is exact either way. Queries are split
into blocks per annulus, so each annulus is replicated only as often as its query count requires.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.batches import (
    apply_batch_udf,
    list_array_to_matrix,
    matrix_to_list_array,
    to_struct_array,
)
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import add_surrogate_key, top_k_per_group
from forecourt.operators.rows import collect_metrics
from forecourt.sources.scratch import materialize, materialize_result

# Fraction of the current top-k radius searched by each pass after the first.
_PASS_RADIUS_FACTORS = (0.125, 1.0)

_PIVOT_REFINEMENTS = 5

_SAMPLE_COMPONENTS = 1 << 22
_MAX_SCORE = 2**63 - 1

# Bounds are relaxed by this fraction of the vector norms, which exceeds any rounding error.
_DISTANCE_TOLERANCE = 1e-6


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """Index of integer vectors in annuli around pivots. Its tables last until the application ends."""

    pivots: np.ndarray
    squared_radius: float
    members: DataFrame
    annuli: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        annulus_size: int = 1024,
        max_pivots: int = 1024,
        sample_size: int = 16384,
    ) -> "PivotIndex":
        """Build the index, fitting pivots to a sample of at most ``sample_size`` vectors.

        The sample is capped at 32 MB. Rows with a null id, vector or component are dropped, both
        here and in queries. Shorter vectors are zero-padded. Duplicate vectors are distributed
        across annuli like any others, and other columns are ignored.
        """
        valid_df = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
        metrics = collect_metrics(
            valid_df,
            count=F.count("*"),
            width=F.max(F.size("vector")),
            longest=F.max("squared_length"),
        )
        valid_df = valid_df.withColumn("vector", _resize_vector(metrics["width"]))
        sample_size = min(sample_size, _SAMPLE_COMPONENTS // (metrics["width"] + 1))
        sample = (
            valid_df.orderBy(xxhash64("id"), "id")
            .limit(sample_size)
            .toArrow()["vector"]
        )
        points = _lift_to_sphere(
            list_array_to_matrix(sample, metrics["width"]), metrics["longest"]
        )
        pivots = _fit_pivots(
            points, min(metrics["count"] // annulus_size + 1, max_pivots)
        )

        def find_nearest_pivot(batch: pa.Array) -> pa.Array:
            lifted = _lift_to_sphere(
                list_array_to_matrix(batch, metrics["width"]), metrics["longest"]
            )
            distances = _pairwise_distances(lifted, pivots)
            return to_struct_array(
                pivot=distances.argmin(axis=1), distance=distances.min(axis=1)
            )

        key = apply_batch_udf(
            find_nearest_pivot, "pivot long, distance double", col("vector")
        )
        keyed_df = valid_df.select("id", "vector", key.alias("key")).select(
            "id", "vector", "key.*"
        )
        ranked_df = add_surrogate_key(
            materialize(keyed_df), "place", 0, ["pivot", "distance", "id"]
        )
        members = ranked_df.withColumn(
            "annulus", expr(f"place DIV {annulus_size} + pivot")
        )
        return cls(
            pivots, metrics["longest"], members, materialize(_build_annuli(members))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        skip_own_id: bool = False,
        query_block: int = 2048,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id, and all rows are returned if there are fewer than ``k``.
        ``skip_own_id`` excludes rows with the query's id. Queries are deduplicated by id; duplicate
        indexed rows are ranked separately. Scores are clamped to the 64-bit range. The result is
        empty if either input is. Each task holds one annulus and about ``query_block`` queries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def run_passes() -> DataFrame:
            query_df = self._located(
                _filter_valid_vectors(queries, id_column, vector_column)
            )
            annulus_lookup = Lookup(self.annuli, ["pivot"])
            pairs_df = annulus_lookup.join_to(_explode_by_pivot(query_df), "inner")
            top_k_df = _top_k_per_query(
                self._scan(
                    pairs_df.filter(_is_home_annulus()), k, skip_own_id, query_block
                ),
                k,
            )
            for radius_factor in _PASS_RADIUS_FACTORS:
                query_df = materialize(
                    self._widened(query_df, top_k_df, k, radius_factor)
                )
                pairs_df = annulus_lookup.join_to(_explode_by_pivot(query_df), "inner")
                should_scan = (
                    (_distance_lower_bound() > col("reached"))
                    & (_distance_lower_bound() <= col("reach"))
                    & ~_is_home_annulus()
                )
                candidates_df = self._scan(
                    pairs_df.filter(should_scan), k, skip_own_id, query_block
                )
                top_k_df = _top_k_per_query(
                    candidates_df.unionByName(top_k_df.drop("rank")), k
                )
            return top_k_df.select("query_id", "rank", "vec_id", "score")

        return materialize_result(queries.sparkSession, run_passes)

    def _located(self, queries: DataFrame) -> DataFrame:
        """Deduplicate queries and add their distances to all pivots and initial search state."""
        pivots = self.pivots
        width = self.pivots.shape[1] - 1

        def compute_pivot_distances(batch: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                _pairwise_distances(
                    _lift_to_sphere(list_array_to_matrix(batch, width), 0), pivots
                )
            )

        grouped_df = queries.groupBy("id").agg(
            F.min(struct("vector", "squared_length")).alias("q")
        )
        distinct_df = grouped_df.select(col("id").alias("query_id"), "q.*")
        query_df = distinct_df.withColumn("vector", _resize_vector(width)).withColumns(
            {
                "distances": apply_batch_udf(
                    compute_pivot_distances, "array<double>", col("vector")
                ),
                "least_score": lit(-(2**63)),
                "reach": lit(-1.0),
            }
        )
        return materialize(query_df.withColumn("nearest", array_min("distances")))

    def _widened(
        self, query_df: DataFrame, top_k_df: DataFrame, k: int, radius_factor: float
    ) -> DataFrame:
        """Set each query's next search radius (``reach``), unbounded if it has under ``k`` results."""
        kth_score_df = top_k_df.filter(col("rank") == k).select("query_id", "score")
        squared_norms = col("squared_length") + self.squared_radius
        distance = sqrt(greatest(squared_norms - 2.0 * col("score"), lit(0.0)))
        radius = when(
            col("score") > -_MAX_SCORE,
            distance + _DISTANCE_TOLERANCE * (sqrt(squared_norms) + 1),
        )
        updated_bounds = {
            "least_score": coalesce("score", "least_score"),
            "reached": col("reach"),
            "reach": greatest(
                "reach", coalesce(radius_factor * radius, lit(float("inf")))
            ),
        }
        return (
            query_df.join(kth_score_df, "query_id", "left")
            .withColumns(updated_bounds)
            .drop("score")
        )

    def _scan(
        self, visits: DataFrame, k: int, skip_own_id: bool, block_size: int
    ) -> DataFrame:
        """Score each annulus against the queries that probe it, one query block at a time."""
        width = self.pivots.shape[1] - 1
        squared_radius = self.squared_radius

        def score_tile(queries: pa.Table, annulus: pa.Table) -> pa.Table:
            score_bound = np.sqrt(
                queries["squared_length"].to_numpy().max(initial=0) * squared_radius
            )
            exact_dtype = (
                float
                if score_bound < 2**52
                else np.int64 if score_bound < 2**62 else object
            )
            return _top_k_in_tile(
                queries, annulus.sort_by("id"), width, exact_dtype, k, skip_own_id
            )

        query_df, members_df = _in_tiles(
            visits.select(
                "annulus", "query_id", "vector", "squared_length", "least_score"
            ),
            self.members.select("annulus", "id", "vector"),
            block_size,
        )
        tiles = query_df.groupBy("annulus", "block").cogroup(
            members_df.groupBy("annulus", "block")
        )
        return tiles.applyInArrow(score_tile, "query_id long, vec_id long, score long")


def _in_tiles(
    visits: DataFrame, members: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each annulus's queries into blocks of about ``size``, replicating its members to each."""
    counts_df = materialize(
        visits.groupBy("annulus").agg(F.count("*").alias("visitors"))
    )
    count_lookup = Lookup(counts_df, ["annulus"], frequency="visitors")
    num_blocks = ceil(col("visitors") / size)
    salt = pmod(xxhash64("query_id"), num_blocks).alias("block")
    all_salts = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    return (
        count_lookup.join_to(visits, "inner").select(*visits.columns, salt),
        count_lookup.join_to(members, "inner").select(*members.columns, all_salts),
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    return typed_df.filter(is_valid).withColumn("squared_length", squared_norm)


def _resize_vector(width: int) -> Column:
    """Truncate or zero-pad the vector to ``width``. Scores are unaffected."""
    zeros = array_repeat(lit(0).cast("long"), lit(width) - F.size("vector"))
    return F.slice(concat("vector", zeros), 1, width)


def _lift_to_sphere(vectors: np.ndarray, squared_radius: float) -> np.ndarray:
    points = vectors.astype(np.float64)
    extra_coordinate = np.sqrt(np.maximum(squared_radius - (points**2).sum(axis=1), 0))
    return np.column_stack([points, extra_coordinate])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Run a few k-means iterations, seeded with the first distinct points.

    Search results are exact regardless of the pivots chosen.
    """
    if not len(points):
        return np.zeros((1, points.shape[1]))
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    pivots = points[:count]
    for _ in range(_PIVOT_REFINEMENTS):
        chunks = np.array_split(points, len(points) // 1024 + 1)
        labels = np.concatenate(
            [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.stack(
            [points[labels == pivot].mean(axis=0) for pivot in np.unique(labels)]
        )
    return pivots


def _build_annuli(members: DataFrame) -> DataFrame:
    """Compute each annulus's inner and outer radius and the half-open key range that maps to it."""
    pivot_window = Window.partitionBy("pivot").orderBy("annulus")
    return (
        members.groupBy("pivot", "annulus")
        .agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
        .withColumn("home_to", lead("inner", 1, float("inf")).over(pivot_window))
        .withColumn("home_from", lag("home_to", 1, 0.0).over(pivot_window))
    )


def _explode_by_pivot(query_df: DataFrame) -> DataFrame:
    """Return one row per query and pivot whose vectors may be within the search radius."""
    exploded_df = query_df.select(
        "*", posexplode("distances").alias("pivot", "distance")
    ).drop("distances")
    is_within_radius = (col("distance") - col("nearest")) / 2 <= greatest(
        "reach", lit(0.0)
    )
    return exploded_df.filter(is_within_radius).withColumn(
        "pivot", col("pivot").cast("long")
    )


def _is_home_annulus() -> Column:
    distance = col("distance")
    contains_key = (col("home_from") <= distance) & (distance < col("home_to"))
    return (distance == col("nearest")) & contains_key


def _distance_lower_bound() -> Column:
    """Return a lower bound on the distance from a query to any member of an annulus."""
    distance = col("distance")
    hyperplane_bound = (distance - col("nearest")) / 2
    return greatest(col("inner") - distance, distance - col("outer"), hyperplane_bound)


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    sort_order = [desc("score"), "vec_id"]
    return materialize(top_k_per_group(scored_df, ["query_id"], sort_order, k, "rank"))


def _top_k_in_tile(
    queries: pa.Table,
    members: pa.Table,
    width: int,
    exact_dtype: type,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top ``k`` members that score at least its ``least_score``.

    ``members`` must be sorted by id.
    """
    query_matrix, member_matrix = (
        list_array_to_matrix(t["vector"], width).astype(exact_dtype)
        for t in (queries, members)
    )
    scores = (
        (query_matrix @ member_matrix.T).clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    )
    query_ids = queries["query_id"].to_numpy()
    member_ids = members["id"].to_numpy()
    is_candidate = scores >= queries["least_score"].to_numpy()[:, None]
    if skip_own_id:
        is_candidate &= query_ids[:, None] != member_ids
    if len(member_ids) > k:
        scores[~is_candidate] = np.iinfo(np.int64).min
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = k - is_higher.sum(axis=1, keepdims=True)
        is_candidate &= is_higher | (
            is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
        )
    rows, columns = np.nonzero(is_candidate)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": member_ids[columns],
            "score": scores[is_candidate],
        }
    )
