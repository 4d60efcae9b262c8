"""Geospatial nearest-neighbour search using branch and bound over a hierarchical grid.

Each point starts with the few cells within its radius. Every iteration computes the distance to
one representative place per subcell and prunes subcells whose bounding box cannot contain a
better match, so the cost per point does not grow with the number of nearby places.

Points and places have the x, y and z columns produced by `functions.geo.to_cartesian`.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.geo import AXES, chord_km, great_circle_km, squared_chord
from tallyhouse.operators.columns import alias_columns, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize

# Subdivisions per axis, and the maximum number of places in a leaf cell, which is not subdivided.
_PARTS, LEAF_PLACES = 8, 64
# Beyond this depth, cells are smaller than the coordinate precision.
_MAX_DEPTH = 15


def _get_grid_cell(cell_size: float) -> Column:
    return struct(*[floor(col(axis) / cell_size).alias(axis) for axis in AXES])


def _summarize_subcells(
    places: DataFrame, cell_size: float, is_max_depth: bool
) -> DataFrame:
    """Return each subcell's place count, bounding box and place with the smallest `label`."""
    leaf_key = when(col("is_leaf") | lit(is_max_depth), struct(*AXES)).alias("alone")
    subcells = places.groupBy(
        "cell", _get_grid_cell(cell_size / _PARTS).alias("part"), leaf_key
    ).agg(
        F.count("*").alias("places"),
        struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
        F.min(struct("label", *AXES)).alias("first"),
    )
    return subcells.drop("alone")


def _prune_candidates(
    candidates: DataFrame, subcells: DataFrame, decimals: int, leaf_size: int
) -> DataFrame:
    """Return each point's `best` (distance, label) so far and its `open` subcells to search."""
    # Candidate rows are small but CPU-intensive, so Spark must not size partitions by bytes.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = candidates.repartition(num_partitions, "point")
    point = col("point")

    def get_sort_key(position: Column) -> Column:
        scaled_km = floor(great_circle_km(point, position) * 10**decimals + 0.5)
        return struct(
            (scaled_km / 10**decimals).alias("distance_km"), col("first.label")
        )

    closest_in_box = {
        a: least(greatest(point[a], f"low.{a}"), f"high.{a}") for a in AXES
    }
    # Prefilter on the cheap chord distance to drop subcells that cannot even tie (nearly all).
    min_chord = sqrt(F.min(squared_chord(point, col("first"))))
    limits = lookup_join(candidates, subcells, ["cell"]).groupBy("point")
    limits = limits.agg(((min_chord + 2 * 10**-decimals) ** 2).alias("limit"))
    with_limits = candidates.join(limits, "point")
    is_leaf = (col("places") <= leaf_size).alias("is_leaf")
    lower_bound = get_sort_key(struct(*alias_columns(closest_in_box))).alias("bound")
    subcell = struct(lower_bound, col("part").alias("cell"), is_leaf)
    best = F.min(least("best", get_sort_key(col("first"))))
    open_subcells = collect_list(when(col("places") > 1, subcell))
    return (
        lookup_join(with_limits, subcells, ["cell"])
        .filter(
            squared_chord(point, struct(*alias_columns(closest_in_box))) <= col("limit")
        )
        .groupBy("point")
        .agg(best.alias("best"), open_subcells.alias("open"))
        .withColumn("open", F.filter("open", lambda cell: cell["bound"] < col("best")))
    )


def find_nearest_places(
    points: DataFrame,
    places: DataFrame,
    radius_km: float,
    decimals: int = 3,
    leaf_size: int = LEAF_PLACES,
) -> DataFrame:
    """Return each distinct point with the `distance_km` and `label` of its nearest place.

    Points with no place within the radius are dropped. Distances are rounded to `decimals` before
    comparison, and ties go to the smallest label. Duplicate places do not affect the result.
    """
    max_chord = chord_km(radius_km + 10**-decimals)
    # Use a power of two so that subcells tile their parent cell exactly.
    cell_size = 2.0 ** math.ceil(math.log2(2 * max_chord))
    places = materialize(
        places.groupBy(*AXES).agg(F.min("label").alias("label")), "places"
    )
    places = places.withColumns(
        {"cell": _get_grid_cell(cell_size), "is_leaf": lit(False)}
    )
    match_schema = StructType().add("distance_km", "double").add(places.schema["label"])
    candidates = points.select(struct("*"), lit(None).cast(match_schema)).toDF(
        "point", "best"
    )
    for axis in AXES:
        bounds = [
            floor((col("point")[axis] + sign * max_chord) / cell_size)
            for sign in (-1, 1)
        ]
        candidates = candidates.withColumn(axis, explode(sequence(*bounds)))
    candidates = candidates.select("point", "best", struct(*AXES).alias("cell"))
    results = []

    for depth in count():
        subcells = materialize(
            _summarize_subcells(places, cell_size, depth == _MAX_DEPTH), "cell_parts"
        )
        pruned = _prune_candidates(candidates, subcells, decimals, leaf_size)
        within_radius = F.filter(
            "open", lambda cell: cell["bound"]["distance_km"] <= radius_km
        )
        pruned = materialize(pruned.withColumn("open", within_radius), "nearest_so_far")
        results.append(pruned.filter(size("open") == 0).select("point.*", "best.*"))
        frontier = pruned.select("point", "best", inline("open"))
        if frontier.isEmpty():
            return union_by_name(results).filter(col("distance_km") <= radius_km)
        cell_size /= _PARTS
        reindexed_places = places.drop("is_leaf").withColumn(
            "cell", _get_grid_cell(cell_size)
        )
        frontier_cells = frontier.select("cell", "is_leaf").distinct()
        places = materialize(
            lookup_join(reindexed_places, frontier_cells, ["cell"]), "places"
        )
        candidates = frontier.select("point", "best", "cell")
