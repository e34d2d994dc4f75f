"""Suggest labels for unlabelled flows using approximate nearest neighbour search.

Each flow is a point whose coordinates are the logarithms of duration, packets and bytes. Labelled flows are stored in
a hierarchical grid index with one representative per cell. The representatives of the cells containing a query point
give an initial candidate. Unless that is already within the absolute tolerance, the search descends the grid with one
join per level, pruning cells that cannot improve on the best distance by more than the tolerance. Every result is
therefore within 1.25 times the true minimum distance plus 0.05, the diagonal of the finest cell.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_true, all_not_null
from flowsieve.functions.flows import SIZE_FEATURES, is_labelled, log_size_features
from flowsieve.functions.numbers import clamp, squared_distance
from flowsieve.operators.skew import lookup_join, salted_join
from flowsieve.sources.scratch import DoubleBufferedTable, write_scratch_table

RELATIVE_TOLERANCE = 1.25
ABSOLUTE_TOLERANCE = 0.05

_POINT_COLUMNS = list(SIZE_FEATURES)
_REPRESENTATIVE_COLUMNS = [f"delegate_{feature}" for feature in SIZE_FEATURES]
_NEIGHBOUR_COLUMNS = ("neighbour_row_idx", "suggested_label")

# 2^11 of the finest cells span the logarithm of any bigint. A cell of level n is 2^n times as wide as the finest.
_FINEST_CELL_SIZE = 0.999 * ABSOLUTE_TOLERANCE / math.sqrt(len(SIZE_FEATURES))
_AXIS_BITS = 11
_TOP_LEVEL = 9
_LEVELS = (8, 6, 4, 2, 0)
_BYTES_PER_CELL = 128


def nearest_labelled_flow(flows: DataFrame) -> DataFrame:
    """Return ``neighbour_row_idx``, ``suggested_label`` and exact ``distance`` for each flow without a valid label."""
    points = flows.withColumns(log_size_features()).select(
        "row_idx", "label", *_POINT_COLUMNS
    )
    unlabelled = write_scratch_table(
        points.where(~is_true(is_labelled())).drop("label"), "unlabelled"
    )
    index = _GridIndex(
        points.where(is_labelled()).toDF(*_NEIGHBOUR_COLUMNS, *_REPRESENTATIVE_COLUMNS)
    )
    initial_candidates = write_scratch_table(
        index.guess(unlabelled.select(_POINT_COLUMNS).distinct()), "guesses"
    )
    refined_candidates = index.search(
        initial_candidates.where(F.col("distance") > ABSOLUTE_TOLERANCE)
    )
    matches = _select_nearest(
        initial_candidates.unionByName(refined_candidates).where(
            all_not_null(*_NEIGHBOUR_COLUMNS)
        )
    )
    return salted_join(unlabelled, matches, _POINT_COLUMNS).select(
        "row_idx", *_NEIGHBOUR_COLUMNS, "distance"
    )


class _GridIndex:
    """Grid index storing the ``parent`` and representative (flow with lowest row index) per ``level`` and ``cell``."""

    def __init__(self, labelled: DataFrame):
        finest_cells = labelled.groupBy(_finest_cell(_REPRESENTATIVE_COLUMNS)).agg(
            F.min(F.struct(labelled.columns)).alias("delegate")
        )
        cells = (
            finest_cells.select("delegate", _enclosing_cells())
            .groupBy("level", "cell", "parent")
            .agg(F.min("delegate").alias("delegate"))
        )
        self._cells = write_scratch_table(
            cells.select("level", "cell", "parent", "delegate.*"), "grid"
        )
        cell_counts = self._cells.groupBy("level").count().collect()
        self._bytes = {level: count * _BYTES_PER_CELL for level, count in cell_counts}

    def guess(self, points: DataFrame) -> DataFrame:
        """Return the nearest representative of each point's enclosing cells. Distance is infinite if all are empty."""
        point_cells = (
            points.select("*", _finest_cell(_POINT_COLUMNS))
            .select(*_POINT_COLUMNS, _enclosing_cells())
            .drop("parent")
        )
        candidates = lookup_join(
            point_cells,
            self._cells,
            ["level", "cell"],
            sum(self._bytes.values()),
            "left",
        )
        return _select_nearest(
            candidates.withColumn("distance", F.coalesce(_distance(), F.lit(math.inf)))
        )

    def search(self, initial_candidates: DataFrame) -> DataFrame:
        """Return more candidates per point, including one within tolerance unless the initial candidate already is."""
        frontier_table = DoubleBufferedTable(
            initial_candidates.sparkSession, "frontier"
        )
        frontier = _top_cells_within_radius(
            initial_candidates.withColumnRenamed("distance", "best")
        )
        for level in _LEVELS:
            query_points = frontier.select(*_POINT_COLUMNS, "parent", "best")
            cells = self._cells.where(F.col("level") == level)
            child_cells = lookup_join(
                query_points, cells, ["parent"], self._bytes.get(level, 0)
            )
            frontier = frontier_table.store(_prune_candidate_cells(child_cells, level))
        return frontier.select(initial_candidates.columns)


def _finest_cell(axes: list[str]) -> Column:
    cell_indices = (F.floor(F.col(axis) / _FINEST_CELL_SIZE) for axis in axes)
    return sum(
        F.shiftleft(cell_idx, axis_idx * _AXIS_BITS)
        for axis_idx, cell_idx in enumerate(cell_indices)
    ).alias("finest")


def _enclosing_cells() -> Column:
    """Generate one row per ``level`` with the ``cell`` that contains the ``finest`` cell, and its ``parent``."""

    def cell_id_at(level: int) -> Column:
        axis_mask = (1 << _AXIS_BITS) - (1 << level)
        return F.col("finest").bitwiseAND(
            sum(
                axis_mask << axis_idx * _AXIS_BITS
                for axis_idx in range(len(_POINT_COLUMNS))
            )
        )

    cells = (
        F.struct(
            F.lit(level).alias("level"),
            cell_id_at(level).alias("cell"),
            cell_id_at(parent_level).alias("parent"),
        )
        for parent_level, level in pairwise((_TOP_LEVEL, *_LEVELS))
    )
    return F.inline(F.array(*cells))


def _top_cells_within_radius(points: DataFrame) -> DataFrame:
    """Explode each point into one row per top-level cell (``parent``) within ``best`` of it on every axis."""
    cell_size = _FINEST_CELL_SIZE * 2**_TOP_LEVEL
    max_cell_idx = 2 ** (_AXIS_BITS - _TOP_LEVEL) - 1
    radius = F.col("best")
    cells = points.withColumn("parent", F.lit(0))
    for axis_idx, axis in enumerate(_POINT_COLUMNS):
        first_idx, last_idx = (
            F.floor(clamp((F.col(axis) + offset) / cell_size, 0, max_cell_idx))
            for offset in (-radius, radius)
        )
        cells = cells.withColumn("place", F.explode(F.sequence(first_idx, last_idx)))
        cells = cells.withColumn(
            "parent",
            F.col("parent") + F.shiftleft("place", _TOP_LEVEL + axis_idx * _AXIS_BITS),
        )
    return cells


def _distance(to: list[Column] | None = None) -> Column:
    """Return the Euclidean distance from the point to its representative, or to the given coordinates."""
    return F.sqrt(
        squared_distance(
            list(map(F.col, _POINT_COLUMNS)),
            to or list(map(F.col, _REPRESENTATIVE_COLUMNS)),
        )
    )


def _prune_candidate_cells(child_cells: DataFrame, level: int) -> DataFrame:
    """Keep the cells that contain a point's best representative or could improve on it by more than the tolerance."""
    cell_size = _FINEST_CELL_SIZE * 2**level
    lower_bounds = (
        F.floor(F.col(axis) / cell_size) * cell_size for axis in _REPRESENTATIVE_COLUMNS
    )
    closest_point = [
        clamp(axis, lower, lower + cell_size)
        for axis, lower in zip(_POINT_COLUMNS, lower_bounds, strict=True)
    ]
    distances = child_cells.select(
        *_POINT_COLUMNS,
        *_NEIGHBOUR_COLUMNS,
        "best",
        F.col("cell").alias("parent"),
        _distance().alias("distance"),
        (_distance(to=closest_point) * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE).alias(
            "good_enough"
        ),
    )
    is_candidate = (F.col("distance") <= F.col("best")) | (
        F.col("good_enough") < F.col("best")
    )
    best_distance = F.least(
        "best", F.min("distance").over(Window.partitionBy(_POINT_COLUMNS))
    )
    return (
        distances.where(is_candidate)
        .withColumn("best", best_distance)
        .where(is_candidate)
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    nearest = candidates.groupBy(_POINT_COLUMNS).agg(
        F.min(F.struct("distance", *_NEIGHBOUR_COLUMNS)).alias("nearest")
    )
    return nearest.select(*_POINT_COLUMNS, "nearest.*")
