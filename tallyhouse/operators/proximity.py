"""Geospatial proximity joins and clustering using a grid index.

Points must have the x, y and z columns produced by `functions.geo.to_cartesian`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.geo import AXES, chord_km, great_circle_km
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.storage import materialize

# Width of a join tile, as a multiple of the search distance. Wider tiles replicate fewer rows
# to neighbouring tiles but need more comparisons per tile.
TILE_WIDTH = 8
# Skew thresholds: tiles with more points are salted; cell pairs with more comparisons are subdivided.
POINTS_PER_SALT = 512
COMPARISONS_PER_CELL_PAIR = 16_384

_SPACE_TIME_AXES = (*AXES, "t")


def _explode_tile_range(low: str, high: str, tile_size: float) -> Column:
    return expr(
        f"explode(sequence(floor(({low}) / {tile_size}D), floor(({high}) / {tile_size}D)))"
    )


def find_nearby_pairs(
    points: DataFrame,
    id_column: str,
    join_keys: Sequence[str],
    radius_km: float,
    points_per_salt: int = POINTS_PER_SALT,
) -> DataFrame:
    """Return (a, b, distance_km) for pairs of points within the radius that match on `join_keys`.

    `a` has the smaller id. Only points in the same tile are compared, so the cost is proportional
    to the number of pairs found. Skewed tiles are salted. `points` is read several times.
    """
    margin = chord_km(radius_km) * 1.001
    tile_size = TILE_WIDTH * margin
    point = struct(*points.columns)
    # A hash sorts much faster than a composite key. Hash collisions are filtered out after the join.
    tile_key = xxhash64(*join_keys, *[f"tile_{axis}" for axis in AXES]).alias("tile")
    tiled = points.withColumns(
        {f"tile_{axis}": floor(col(axis) / tile_size) for axis in AXES}
    )
    replicated = points
    for axis in AXES:
        tiles = _explode_tile_range(
            f"{axis} - {margin}D", f"{axis} + {margin}D", tile_size
        )
        replicated = replicated.withColumn(f"tile_{axis}", tiles)
    a, b = col("a"), col("b")
    left = tiled.select(tile_key, point.alias("a"))
    right = replicated.select(tile_key, point.alias("b"))
    return (
        salted_join(left, right, ["tile"], points_per_salt)
        .filter(
            reduce(
                and_,
                [a[key] == b[key] for key in join_keys],
                a[id_column] < b[id_column],
            )
        )
        .select(a, b, great_circle_km(a, b).alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


def _filter_points_by_cell_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points in either cell of any classified pair."""
    cells = pairs.select(explode(array("cell_a", "cell_b")).alias("cell")).distinct()
    return lookup_join(points, cells, ["cell"], "left_semi")


@dataclass(frozen=True)
class _SpaceTimeGrid:
    """A spatiotemporal grid. Depth-0 cells are small enough that all points in a cell are linked."""

    chord: float
    micros: int

    def side(self, axis: str, depth: int) -> float:
        return (
            (self.micros if axis == "t" else self.chord / math.sqrt(3))
            * 0.999
            / 2**depth
        )

    def cell(self, depth: int) -> Column:
        indices = (
            f"floor({axis} / {self.side(axis, depth)}D)" for axis in _SPACE_TIME_AXES
        )
        return expr(f"concat_ws(' ', {', '.join(indices)})")

    def boxes(self, points: DataFrame, *keys: str) -> DataFrame:
        """Return one bounding `box` per cell, with the cell id, point count and bounds per axis."""
        bounds = (
            f"min({a}) AS {a}_low, max({a}) AS {a}_high" for a in _SPACE_TIME_AXES
        )
        box = expr(f"struct(cell, count(*) AS points, {', '.join(bounds)})")
        return points.groupBy(*keys, "cell").agg(box.alias("box")).drop("cell")

    def neighbours(self, boxes: DataFrame) -> DataFrame:
        """Return pairs (a, b) of depth-0 boxes that share a tile. Geometry limits boxes per tile."""
        left, right = boxes.toDF("a"), boxes.toDF("b")
        for axis in _SPACE_TIME_AXES:
            margin = (self.micros if axis == "t" else self.chord) * 1.001
            size = TILE_WIDTH * margin
            low_margin = margin + self.side(axis, 0)
            left = left.withColumn(axis, floor(col(f"a.{axis}_low") / size))
            tiles = _explode_tile_range(
                f"b.{axis}_low - {low_margin}D", f"b.{axis}_high + {margin}D", size
            )
            right = right.withColumn(axis, tiles)
        joined = left.hint("shuffle_hash").join(right, list(_SPACE_TIME_AXES))
        return joined.filter("a.cell < b.cell").select("a", "b")

    def within(self, distance: str) -> Column:
        """Check whether `distance`, a SQL template with `{0}` for the axis, is within link range."""
        squares = " + ".join(f"pow({distance.format(axis)}, 2)" for axis in AXES)
        return expr(
            f"{distance.format('t')} <= {self.micros} AND {squares} <= {self.chord**2}D"
        )

    def judge(self, pairs: DataFrame, max_comparisons: int) -> DataFrame:
        """Drop out-of-range box pairs and classify the rest as 'linked', 'compare' or 'split'."""
        min_dist = "greatest(a.{0}_low - b.{0}_high, b.{0}_low - a.{0}_high, 0)"
        max_dist = "greatest(a.{0}_high - b.{0}_low, b.{0}_high - a.{0}_low)"
        is_sparse = col("a.points").cast("double") * col("b.points") <= max_comparisons
        verdict = (
            when(self.within(max_dist), "linked")
            .when(is_sparse, "compare")
            .otherwise("split")
        )
        return pairs.filter(self.within(min_dist)).select(
            "link",
            col("a.cell").alias("cell_a"),
            col("b.cell").alias("cell_b"),
            verdict.alias("verdict"),
        )

    def confirm(self, classified: DataFrame, points: DataFrame) -> DataFrame:
        """Return the `link` of each 'linked' pair and each 'compare' pair with points in range."""
        candidates = classified.filter("verdict = 'compare'")
        coords = _filter_points_by_cell_pairs(candidates, points).select(
            "cell", struct(*_SPACE_TIME_AXES)
        )
        in_range = (col("cell_b") == col("cell")) & self.within("abs(p.{0} - q.{0})")
        left = candidates.join(coords.toDF("cell_a", "p"), "cell_a")
        matched = left.join(coords.toDF("cell", "q"), in_range, "left_semi")
        return (
            classified.filter("verdict = 'linked'")
            .select("link")
            .union(matched.select("link"))
        )


def _find_linked_cells(
    points: DataFrame, grid: _SpaceTimeGrid, max_comparisons: int
) -> DataFrame:
    """Return pairs (a, b) of depth-0 cells where a point in one is linked to a point in the other."""
    link = expr("struct(a.cell AS a, b.cell AS b)")
    pairs = grid.neighbours(grid.boxes(points)).withColumn("link", link)
    links_by_depth = []
    for depth in count(1):
        classified = materialize(grid.judge(pairs, max_comparisons), "cell_pairs")
        links_by_depth.append(
            materialize(grid.confirm(classified, points).distinct(), "cell_links")
        )
        unresolved = classified.filter("verdict = 'split'").join(
            links_by_depth[-1], "link", "left_anti"
        )
        if unresolved.isEmpty():
            break
        subcells = {"parent": col("cell"), "cell": grid.cell(depth)}
        points = materialize(
            _filter_points_by_cell_pairs(unresolved, points).withColumns(subcells),
            "points",
        )
        child_boxes = grid.boxes(points, "parent")
        pairs = unresolved.join(child_boxes.toDF("cell_a", "a"), "cell_a")
        pairs = pairs.join(child_boxes.toDF("cell_b", "b"), "cell_b")
    return union_by_name(links_by_depth).select("link.*")


def cluster_nearby_points(
    points: DataFrame,
    radius_km: float,
    window: timedelta,
    max_comparisons: int = COMPARISONS_PER_CELL_PAIR,
) -> DataFrame:
    """Add a `group` column that identifies each connected component of linked points.

    Points also need a time `t` in microseconds, and are linked if within both radius and window.
    Point-level links are never enumerated, as they grow quadratically in dense clusters. Cells
    are linked by their bounding boxes instead. If the boxes are inconclusive, sparse cells are
    compared point by point, and dense cells are subdivided until the pair is resolved.
    """
    grid = _SpaceTimeGrid(chord_km(radius_km), window // timedelta(microseconds=1))
    points = materialize(points.withColumn("cell", grid.cell(0)), "points")
    links = _find_linked_cells(
        points.select("cell", *_SPACE_TIME_AXES), grid, max_comparisons
    )
    components = connected_components(links).toDF("cell", "group")
    clustered = lookup_join(points, components, ["cell"], "left")
    return clustered.withColumn("group", coalesce("group", "cell")).drop("cell")
