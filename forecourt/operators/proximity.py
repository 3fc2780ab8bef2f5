"""Exact spatial searches that avoid all-pairs comparison, even in dense areas.

Space is divided into a hierarchical grid of cubic cells. A search starts with coarse cells and
tests the bounding box of each cell's points: a box entirely outside the radius is pruned, one
entirely inside is returned as a single row, and only the rest are subdivided. The finest cells
have side 0 and represent one exact position, however many rows share it. The grid has only as
many levels as the densest area needs.

Inputs must have their position in a ``point`` column, from ``functions.sphere.to_cartesian``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    nullif,
    sequence,
    sqrt,
    struct,
)

from forecourt.functions.sphere import AXES, arc_to_chord_km, chord_to_arc_km
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.rows import union_by_name
from forecourt.sources.scratch import materialize

# A cell with at most this many distinct positions is searched by brute force.
LEAF_POSITIONS = 64

_SUBDIVISION_FACTOR = 4
_MILLIMETRE_KM = 1e-6
_CONTINENT_KM = 4096.0
_UNBOUNDED = float("inf")


class RadiusSearch:
    """Finds, for each row of a table, the rows of its group within a great-circle distance."""

    def __init__(
        self,
        rows: DataFrame,
        radius_km: float,
        group_keys: Sequence[str] = (),
        leaf_size: int = LEAF_POSITIONS,
    ):
        self.rows = materialize(rows)
        self._groups = list(group_keys)
        self._reach = arc_to_chord_km(radius_km)
        levels = _plan_grid_levels(self.rows, group_keys, 2 * self._reach, leaf_size)
        self._sides = [level.side for level in levels] + [0.0]

    def cells_in_reach(self) -> DataFrame:
        """Pair each row with every ``cell`` that lies entirely within its search radius.

        Together, a row's cells cover each row within the radius exactly once, including itself.
        ``members`` is a cell's row count and ``low`` is the minimum corner of its bounding box.
        """
        frontier_df = self._surrounding_cells()
        match_dfs = []
        for parent_side, side in pairwise(self._sides):
            boxes_df = _expand_frontier(
                frontier_df, self.rows, self._groups, parent_side, side
            )
            boxes_df = boxes_df.filter(_min_chord_to_box() <= self._reach)
            if side:
                boxes_df = materialize(
                    boxes_df.withColumn("whole", _max_chord_to_box() <= self._reach)
                )
                frontier_df = boxes_df.filter("NOT whole").select(
                    *self.rows.columns, "cell"
                )
                boxes_df = boxes_df.filter("whole")
            match_dfs.append(
                boxes_df.select(*self.rows.columns, "cell", "members", "low")
            )
        return union_by_name(match_dfs)

    def cell_members(self) -> DataFrame:
        """Pair each row with every ``cell`` that contains it, for per-cell aggregation."""
        cells = [_point_to_cell(col("point"), side) for side in self._sides[1:]]
        return self.rows.withColumn("cell", explode(array(*cells)))

    def neighbourhood(self, point: Column) -> Column:
        """Return the point's cell at a level where a cell's rows are all within radius of each other.

        No cell from ``cells_in_reach`` spans two neighbourhoods.
        """
        return _point_to_cell(point, 2 * self._reach / _SUBDIVISION_FACTOR)

    def _surrounding_cells(self) -> DataFrame:
        side, df = self._sides[0], self.rows
        for axis in AXES:
            bounds = [
                floor((col("point")[axis] + d) / side)
                for d in (-self._reach, self._reach)
            ]
            df = df.withColumn(f"_{axis}", explode(sequence(*bounds)))
        cell = _cell_struct(side, [col(f"_{axis}") for axis in AXES])
        return df.select(*self.rows.columns, cell.alias("cell"))


def find_nearest_neighbour(
    origins_df: DataFrame,
    targets_df: DataFrame,
    id_column: str,
    leaf_size: int = LEAF_POSITIONS,
) -> DataFrame:
    """Find each origin's ``nearest`` target with a different ID, and its ``distance_km``.

    IDs must be unique within each table. Distances are compared to the millimetre, and ties go to
    the smallest ID. Origins with no other target are omitted.
    """
    # Only the two smallest IDs at a position can be the nearest neighbour, so drop the rest.
    targets_df = materialize(
        top_k_per_group(targets_df, ["point"], [id_column], 2, "_place").drop("_place")
    )
    levels = _plan_grid_levels(targets_df, (), _CONTINENT_KM, leaf_size)
    while len(levels) > 1 and levels[1].cells <= leaf_size:
        levels = levels[1:]
    sides = [_UNBOUNDED, *[level.side for level in levels], 0.0]
    id_bounds = [
        F.min(id_column).alias("first_name"),
        F.max(id_column).alias("last_name"),
    ]
    neighbour_id = coalesce(
        nullif("first_name", id_column), nullif("last_name", id_column)
    )

    frontier_df = origins_df.select(
        id_column, "point", _point_to_cell(col("point"), _UNBOUNDED).alias("cell")
    )
    for parent_side, side in pairwise(sides):
        boxes_df = _expand_frontier(
            frontier_df, targets_df, (), parent_side, side, id_bounds
        ).filter(neighbour_id.isNotNull())
        if side:
            # The distance to any box's farthest corner bounds the nearest-neighbour distance.
            upper_bound = F.min(_max_chord_to_box()).over(Window.partitionBy(id_column))
            boxes_df = boxes_df.withColumn("enough", upper_bound + 2 * _MILLIMETRE_KM)
            boxes_df = boxes_df.filter(_min_chord_to_box() <= col("enough"))
            frontier_df = materialize(boxes_df.select(id_column, "point", "cell"))

    distances_df = boxes_df.select(
        id_column,
        neighbour_id.alias("nearest"),
        chord_to_arc_km(_min_chord_to_box()).alias("distance_km"),
    )
    distance_mm = floor(col("distance_km") / _MILLIMETRE_KM + 0.5)
    best_match = F.min(struct(distance_mm, "nearest", "distance_km")).alias("best")
    return (
        distances_df.groupBy(id_column)
        .agg(best_match)
        .select(id_column, "best.nearest", "best.distance_km")
    )


def _plan_grid_levels(
    rows: DataFrame, group_keys: Sequence[str], root_side: float, leaf_size: int
) -> list[Row]:
    """Return each grid level's ``side`` and number of occupied ``cells``, from coarse to fine.

    Stops at the first level where no cell has more than ``leaf_size`` distinct positions.
    """
    sides = [root_side]
    while sides[-1] > 10 * _MILLIMETRE_KM:
        sides.append(sides[-1] / _SUBDIVISION_FACTOR)
    levels = (
        rows.select(*group_keys, "point")
        .distinct()
        .withColumn("side", explode(lit(sides)))
        .groupBy(*group_keys, _point_to_cell(col("point"), col("side")).alias("cell"))
        .count()
        .groupBy(col("cell.side").alias("side"))
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    levels.sort(key=lambda level: -level.side)
    num_dense_levels = sum(level.fullest > leaf_size for level in levels)
    return levels[: num_dense_levels + 1] or [Row(side=root_side, cells=0)]


def _expand_frontier(
    frontier_df: DataFrame,
    points_df: DataFrame,
    group_keys: Sequence[str],
    parent_side: float,
    side: float,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Replace each frontier cell with its occupied child cells and their bounding boxes."""
    point = col("point")
    child_cells_df = points_df.groupBy(
        *group_keys,
        _point_to_cell(point, parent_side).alias("outer"),
        _point_to_cell(point, side).alias("cell"),
    ).agg(
        count("*").alias("members"),
        struct(*[F.min(point[axis]).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(point[axis]).alias(axis) for axis in AXES]).alias("high"),
        *extra_aggregates,
    )
    lookup = Lookup(materialize(child_cells_df), [*group_keys, "outer"])
    return lookup.join_to(frontier_df.withColumnRenamed("cell", "outer"), "inner").drop(
        "outer"
    )


def _point_to_cell(point: Column, side: float | Column) -> Column:
    if isinstance(side, float) and not side:
        return _cell_struct(side, [point[axis] for axis in AXES])
    return _cell_struct(side, [floor(point[axis] / side) for axis in AXES])


def _cell_struct(side: float | Column, coords: Sequence[Column]) -> Column:
    fields = [coord.cast("double").alias(axis) for axis, coord in zip(AXES, coords)]
    return struct(lit(side).alias("side"), *fields)


def _min_chord_to_box() -> Column:
    return _euclidean_norm("greatest(low.{0} - point.{0}, point.{0} - high.{0}, 0D)")


def _max_chord_to_box() -> Column:
    return _euclidean_norm("greatest(point.{0} - low.{0}, high.{0} - point.{0})")


def _euclidean_norm(axis_template: str) -> Column:
    return sqrt(
        expr(" + ".join(f"pow({axis_template.format(axis)}, 2)" for axis in AXES))
    )
