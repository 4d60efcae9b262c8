import math
import random
from datetime import timedelta
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.geo import to_cartesian
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tallyhouse.operators.nearest import find_nearest_places
from tallyhouse.operators.proximity import cluster_nearby_points, find_nearby_pairs
from tests.helpers import assert_rows, frame, reference_components, group_by_label

HOUR = 3_600_000_000
# The equator at the prime meridian, the antimeridian, and both poles.
EDGE_CASE_COORDINATES = [(0, 0), (12, 180), (90, 0), (-89.99, 77)]


def haversine_km(point_a, point_b) -> float:
    lat_1, lon_1, lat_2, lon_2 = map(math.radians, (*point_a[1:3], *point_b[1:3]))
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_2 - lon_1) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_2 - lat_1) / 2) ** 2 + lon_term))
    )


def generate_random_points(count: int, degrees: float, hours: int) -> list[tuple]:
    rng, points = random.Random(5), []
    for point_id in range(count):
        lat, lon = (
            x + rng.uniform(-degrees, degrees)
            for x in rng.choice(EDGE_CASE_COORDINATES)
        )
        coord = (max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180)
        points.append((point_id, *coord, rng.randrange(-hours, hours) * HOUR))
    return points


def create_points_df(spark, points):
    df = frame(spark, "id bigint, latitude double, longitude double, t bigint", points)
    return df.withColumns(to_cartesian(col("latitude"), col("longitude")))


@pytest.mark.parametrize("points_per_share", [4, 1000])
def test_nearby_pairs_match_brute_force(spark, points_per_share):
    points = generate_random_points(400, degrees=0.04, hours=1)
    distances = {
        (a[0], b[0]): haversine_km(a, b)
        for a, b in combinations(points, 2)
        if a[3] == b[3]
    }
    pairs = find_nearby_pairs(
        create_points_df(spark, points), "id", ["t"], 1.0, points_per_share
    ).collect()
    expected = {pair: distance for pair, distance in distances.items() if distance <= 1}
    assert len(pairs) == len(expected) > 500
    assert {(a.id, b.id): distance for a, b, distance in pairs} == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("comparisons", [2, 10_000])
def test_clusters_match_brute_force(spark, comparisons):
    points = generate_random_points(700, degrees=0.9, hours=300)
    points += [
        (1000 + n, 40.0, 40.0, t) for n, t in enumerate([0, 48 * HOUR, 96 * HOUR + 1])
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations_with_replacement(points, 2)
        if abs(a[3] - b[3]) <= 48 * HOUR and haversine_km(a, b) <= 25
    ]
    result_df = cluster_nearby_points(
        create_points_df(spark, points), 25, timedelta(hours=48), comparisons
    )
    expected = reference_components(edges)
    assert group_by_label(result_df.select("id", "group").collect()) == expected
    assert [1000, 1001] in expected and len(expected) > 50


def test_dense_clusters_are_grouped_without_pairwise_comparison(spark):
    # Two clusters of 50,000 points, at least 26 km apart. Brute force needs five billion pairs.
    points_df = spark.range(100_000).selectExpr(
        "id",
        "rand(1) * 0.2 AS latitude",
        "rand(2) * 0.2 + id % 2 * 0.434 AS longitude",
        f"bigint(rand(3) * {HOUR} * 60) AS t",
    )
    points_df = points_df.withColumns(to_cartesian(col("latitude"), col("longitude")))
    sizes_df = (
        cluster_nearby_points(points_df, 25, timedelta(hours=48))
        .groupBy("group")
        .count()
    )
    assert [size for _, size in sizes_df.collect()] == [50_000, 50_000]


@pytest.mark.parametrize("leaf_places, broadcast_limit", [(2, 2**25), (200, 0)])
def test_nearest_places_match_brute_force(
    spark, settings, leaf_places, broadcast_limit
):
    def sample_coords(count: int, degrees: float) -> list[tuple]:
        centres = rng.choices(EDGE_CASE_COORDINATES, k=count)
        coords = [
            [value + rng.uniform(-degrees, degrees) for value in c] for c in centres
        ]
        return [
            (max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in coords
        ]

    def create_cartesian_df(id_column: str, rows: list[tuple]):
        df = frame(spark, f"{id_column} int, north double, east double", rows)
        return df.withColumns(to_cartesian(col("north"), col("east"))).drop(
            "north", "east"
        )

    settings(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    settings(ROWS_PER_SALT_SETTING, "40")
    rng = random.Random(7)
    # A third of the places lie within a few metres of each other, so rounded distances tie.
    coords = [
        *sample_coords(500, 1),
        *sample_coords(500, 0.02),
        *sample_coords(500, 0.00002),
    ]
    places = [(rng.randrange(1000), *coord) for coord in coords + coords[::5]]
    points = [
        (i, *coord)
        for i, coord in enumerate(sample_coords(150, 3) + sample_coords(100, 0.001))
    ]
    nearest = [
        (p[0], *min((round(haversine_km(p, q), 3), q[0]) for q in places))
        for p in points
    ]
    expected = [row for row in nearest if row[1] <= 100]
    assert 100 < len(expected) < len(points)
    result_df = find_nearest_places(
        create_cartesian_df("id", points),
        create_cartesian_df("label", places),
        100,
        3,
        leaf_places,
    )
    assert_rows(result_df.drop("x", "y", "z"), expected)
    assert find_nearest_places(
        create_cartesian_df("id", points), create_cartesian_df("label", []), 100
    ).isEmpty()
