"""Geospatial jobs: duplicate reports, hotspots, earthquake sequences and nearest places."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.functions.geo import to_cartesian, is_valid_coordinate
from tallyhouse.operators.columns import alias_columns
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.nearest import find_nearest_places
from tallyhouse.operators.proximity import cluster_nearby_points, find_nearby_pairs
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans.current import current_incidents, get_current_quakes
from tallyhouse.plans.datasets import checked_incidents
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

CELLS_PER_DEGREE = 2


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add Cartesian x, y and z columns."""
    latitude = col("latitude")
    longitude = col("longitude")
    return df.filter(is_valid_coordinate(latitude, longitude)).withColumns(
        to_cartesian(latitude, longitude)
    )


def incident_double_reports(
    spark: SparkSession, data_dir: str, radius_km: float = 1
) -> DataFrame:
    """Find pairs of incidents within `radius_km` that have the same date and attack type.

    These are likely duplicates under two IDs. Country names are ignored because spellings differ.
    """
    join_keys = ["iyear", "imonth", "iday", "attacktype1_txt"]
    dated_incidents = current_incidents(Inputs(spark, data_dir)).filter(
        "imonth > 0 AND iday > 0"
    )
    points = _with_cartesian_coordinates(
        dated_incidents.dropna(subset=join_keys)
    ).select("eventid", "dbsource", *join_keys, "x", "y", "z")
    return find_nearby_pairs(
        materialize(points, "incidents"), "eventid", join_keys, radius_km
    ).selectExpr(
        "a.eventid AS eventid_a",
        "b.eventid AS eventid_b",
        "distance_km",
        "(a.dbsource = b.dbsource) IS TRUE AS same_source",
    )


def incident_grid_hotspots(
    spark: SparkSession, data_dir: str, min_incidents: int = 5
) -> DataFrame:
    """Count incidents on a half-degree grid and flag local maxima with at least `min_incidents`.

    To avoid a self-join, each cell's count is exploded to its eight neighbours, wrapping at the
    antimeridian.
    """
    cells_per_180_deg = 180 * CELLS_PER_DEGREE
    grid_row, grid_column = (
        floor(col(name) * CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    offset = explode(lit([-1, 0, 1]))
    is_center = (col("north") == 0) & (col("east") == 0)
    wrapped_x = (
        pmod(col("column") + col("east") + cells_per_180_deg, 2 * cells_per_180_deg)
        - cells_per_180_deg
    )
    incident_count = F.sum(when(is_center, col("count")))
    aggregates = {
        "incidents": incident_count,
        "killed": F.sum(when(is_center, col("deaths"))),
        "nearby_incidents": F.sum("count"),
        "hotspot": (incident_count >= min_incidents)
        & (incident_count == F.max("count")),
    }
    return (
        _with_cartesian_coordinates(current_incidents(Inputs(spark, data_dir)))
        .groupBy(
            grid_row.alias("row"),
            pmod(grid_column, 2 * cells_per_180_deg).alias("column"),
        )
        .agg(count("*").alias("count"), F.sum("killed").alias("deaths"))
        .withColumn("north", offset)
        .withColumn("east", offset)
        .groupBy(
            expr("int(row + north) AS cell_y"), wrapped_x.cast("int").alias("cell_x")
        )
        .agg(*alias_columns(aggregates))
        .filter("incidents IS NOT NULL")
    )


def quake_sequences(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 25,
    window: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Cluster earthquakes into sequences by distance and time, and identify each main shock.

    The main shock is the strongest in its sequence; the others are foreshocks or aftershocks.
    """
    quakes = _with_cartesian_coordinates(
        get_current_quakes(Inputs(spark, data_dir)).filter("datetime IS NOT NULL")
    )
    event_time = epoch_micros(col("datetime")).alias("t")
    points = quakes.select("event_code", "magnitude", "x", "y", "z", event_time)
    strongest_first = expr("struct(magnitude IS NULL, -magnitude, t, event_code)")
    aggregates = {"main": (F.min, strongest_first), "sequence_size": (F.sum, lit(1))}
    clustered = cluster_nearby_points(points, radius_km, window)
    return with_group_aggregates(
        clustered, ["group"], aggregates, ["event_code"]
    ).select(
        "event_code",
        col("main.event_code").alias("main_shock"),
        "sequence_size",
        when(col("event_code") == col("main.event_code"), "main")
        .when(col("t") < col("main.t"), "fore")
        .otherwise("after")
        .alias("role"),
    )


def quake_nearest_place(
    spark: SparkSession, data_dir: str, radius_km: float = 100
) -> DataFrame:
    """Reverse geocode each earthquake to the nearest city and country, for joins to other datasets.

    Candidates are the locations of all incidents with a city and a country code. Distances are
    compared in whole metres, with ties broken by country code and then city. An earthquake with
    invalid coordinates, or with no place within the radius, gets nulls.
    """
    inputs = Inputs(spark, data_dir)
    output_columns = ["event_code", "datetime", "magnitude"]
    quakes = materialize(
        get_current_quakes(inputs).select(*output_columns, "latitude", "longitude"),
        "quakes",
    )
    incidents = accepted(checked_incidents(inputs["incidents"])).filter(
        "city IS NOT NULL"
    )
    places = _with_cartesian_coordinates(
        inputs.codes.keep_coded(incidents, "country_txt")
    )
    nearest = find_nearest_places(
        _with_cartesian_coordinates(quakes).select("event_code", "x", "y", "z"),
        places.withColumn("label", struct("country_code", "city")),
        radius_km,
    )
    return quakes.join(nearest, "event_code", "left").select(
        *output_columns, "label.*", "distance_km"
    )
