"""Incident analytics jobs. Each uses the latest record per incident unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import date_from_parts
from tallyhouse.operators.columns import alias_columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_as_of, lookup_join, with_group_aggregates
from tallyhouse.operators.latest import top_n_per_key
from tallyhouse.plans.current import current_incidents, is_known
from tallyhouse.plans.metrics import get_country_metrics
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

STABILITY_METRIC = "Political Stability/No Violence (estimate)"
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts and casualties by region, country and year.

    `level` is the number of grouping keys that apply to a row, from 0 (grand total) to 3.
    """
    inputs = Inputs(spark, data_dir)
    keys = ("region", "country_code", "year")
    sums = {name: F.sum(name) for name in ("incidents", "killed", "wounded")}
    return (
        inputs.codes.attach(current_incidents(inputs), "country_txt")
        .withColumnsRenamed({"region_txt": "region", "iyear": "year"})
        .groupBy(*keys)
        .agg(*alias_columns({**sums, "incidents": count("*")}))
        .rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("level"), *alias_columns(sums)
        )
        .select("level", *keys, *sums)
    )


def incident_top_groups(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top groups by incident count per country and year, with their share of the total.

    Incidents with an unknown group are excluded. Ties are broken by most deaths, then by name.
    """
    inputs = Inputs(spark, data_dir)
    keys = ["country_code", "year"]
    attributed = current_incidents(inputs).filter(
        is_known("gname") & col("iyear").isNotNull()
    )
    group_stats = (
        inputs.codes.keep_coded(attributed, "country_txt")
        .groupBy("country_code", col("iyear").alias("year"), "gname")
        .agg(count("*").alias("incidents"), F.sum("killed").alias("killed"))
    )
    group_stats = materialize(group_stats, "groups")
    order_by = [desc("incidents"), desc("killed"), asc("gname")]
    totals = group_stats.groupBy(*keys).agg(F.sum("incidents").alias("total"))
    share = (col("incidents") / col("total")).alias("share")
    top_groups = top_n_per_key(group_stats, keys, order_by, top_n, "position").join(
        totals, keys
    )
    return top_groups.select(*keys, "position", "gname", "incidents", "killed", share)


def incident_rolling_year(
    spark: SparkSession, data_dir: str, window_days: int = 365
) -> DataFrame:
    """Return each incident with its country's incident and death totals over a trailing window.

    The window runs over daily aggregates per country rather than individual incidents, and
    excludes the day of the incident.
    """
    inputs = Inputs(spark, data_dir)
    eventdate = date_from_parts(col("iyear"), col("imonth"), col("iday")).alias(
        "eventdate"
    )
    matched = inputs.codes.keep_coded(current_incidents(inputs), "country_txt")
    incidents = matched.select("eventid", "country_code", eventdate, "killed").dropna(
        subset="eventdate"
    )
    incidents = materialize(incidents, "incidents")
    day_keys = ["country_code", "eventdate"]
    country_window = Window.partitionBy("country_code").orderBy(unix_date("eventdate"))
    trailing_window = country_window.rangeBetween(-window_days, -1)
    window_exprs = {
        "prior_incidents": coalesce(F.sum("incidents").over(trailing_window), lit(0)),
        "prior_killed": coalesce(F.sum("killed").over(trailing_window), lit(0.0)),
        "days_since_previous": datediff(
            "eventdate", lag("eventdate").over(country_window)
        ),
    }
    daily_totals = incidents.groupBy(*day_keys).agg(
        count("*").alias("incidents"), F.sum("killed").alias("killed")
    )
    rolling_stats = materialize(
        daily_totals.select(*day_keys, *alias_columns(window_exprs)), "days"
    )
    return lookup_join(incidents, rolling_stats, day_keys).select(
        "eventid", *day_keys, *window_exprs
    )


def incident_metric_asof(
    spark: SparkSession, data_dir: str, metric: str = STABILITY_METRIC
) -> DataFrame:
    """Join each incident to its country's latest stability estimate as of the incident year.

    There is no lookback limit; `metric_year` holds the year of the matched estimate. Unmatched
    incidents are retained.
    """
    inputs = Inputs(spark, data_dir)
    estimates = get_country_metrics(inputs, metric).selectExpr(
        "country_code", "year(year) AS metric_year", "double(value) AS stability"
    )
    incidents = inputs.codes.attach(
        current_incidents(inputs), "country_txt"
    ).selectExpr("eventid", "country_code", "iyear AS year")
    metric_history = materialize(estimates, "estimates")
    return join_as_of(
        incidents, metric_history, "country_code", at="year", start="metric_year"
    )


def related_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related incidents into connected components, treating links as undirected edges.

    The cluster id is the minimum incident id. Edges to missing incidents are ignored, and an
    incident without edges forms a singleton cluster.
    """
    incidents = current_incidents(Inputs(spark, data_dir)).select(
        "eventid", "related_id", "killed"
    )
    incidents = materialize(incidents, "incidents")
    edges = incidents.filter("related_id != eventid").selectExpr(
        "eventid AS a", "related_id AS b"
    )
    edges = lookup_join(edges, incidents.selectExpr("eventid AS b"), ["b"], "left_semi")
    components = connected_components(edges).toDF("eventid", "group")
    labeled = incidents.join(components, "eventid", "left")
    aggregates = {
        "cluster_id": (F.min, col("eventid")),
        "cluster_size": (F.sum, lit(1)),
        "cluster_killed": (F.sum, col("killed")),
    }
    clustered = with_group_aggregates(
        labeled.filter("group IS NOT NULL"), ["group"], aggregates, ["eventid"]
    )
    singletons = labeled.filter("group IS NULL").withColumns(
        {name: expr for name, (_, expr) in aggregates.items()}
    )
    return clustered.unionByName(singletons).select("eventid", *aggregates)


def approx_incident_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident, group and city counts per region, by year and across all years.

    All records are counted, including corrections. The all-years row has a null `year` and is
    computed by merging the yearly HyperLogLog sketches.
    """
    distinct_columns = {
        "distinct_incidents": "eventid",
        "distinct_groups": "gname",
        "distinct_cities": "city",
    }
    # Hash values first, because HLL sketches ignore empty strings.
    sketches = {
        name: hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS
        )
        for name, column in distinct_columns.items()
    }
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in distinct_columns
    }
    return (
        Inputs(spark, data_dir)["incidents"]
        .dropna(subset=["region_txt", "iyear"])
        .groupBy(col("region_txt").alias("region"), "iyear")
        .agg(count("*").alias("row_count"), *alias_columns(sketches))
        .withColumn("year", explode(array("iyear", lit(None))))
        .groupBy("region", "year")
        .agg(F.sum("row_count").alias("row_count"), *alias_columns(estimates))
    )
