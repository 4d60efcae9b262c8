"""Jobs that each create or replace a reporting view and return it.

With a `warehouse`, a persistent view is published over its tables. Otherwise, a temporary view is
created over the stored inputs, loading and adding country codes to only the rows it returns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.documents import may_contain_any
from tallyhouse.operators.cubes import unpivot_blocks
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans import datasets, views
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs

# Above this many metrics, prefiltering a response costs as much as parsing it.
_MAX_SEARCHED_METRICS = 32


def _build_incidents(inputs: Inputs) -> DataFrame:
    # Filter early: Spark cannot push the view's predicate down through the country name cleanup.
    regional = inputs["incidents"].filter(col("country_txt").isin(*views.GULF_STATES))
    return inputs.codes.attach(
        accepted(datasets.checked_incidents(regional)), "country_txt"
    )


def _build_cubes(inputs: Inputs) -> DataFrame:
    return inputs.codes.attach(
        accepted(unpivot_blocks(inputs["cube_blocks"])), "country"
    )


def _build_feed(inputs: Inputs) -> DataFrame:
    """Build the feed, prefiltering responses by region and selected metrics before parsing."""
    responses = inputs.files("feed_responses").filter(
        may_contain_any(col("body"), views.GULF_STATES)
    )
    feed_indicators = inputs["mart_indicators"].filter("dataset = 'feed'").dropna()
    metrics = [row.indicator for row in feed_indicators.take(_MAX_SEARCHED_METRICS + 1)]
    if len(metrics) <= _MAX_SEARCHED_METRICS:
        responses = responses.filter(may_contain_any(col("body"), metrics))
    return inputs.codes.attach(
        accepted(datasets.checked_feed(responses)), "country", by="name"
    )


# Builders that derive each source dataset directly from the inputs when there is no warehouse.
_SOURCE_BUILDERS: dict[str, Callable[[Inputs], DataFrame]] = {
    datasets.COUNTRIES.name: lambda inputs: inputs.codes.dimension,
    datasets.COUNTRY_ALIASES.name: lambda inputs: inputs.codes.aliases,
    datasets.MART_INDICATORS.name: lambda inputs: inputs["mart_indicators"],
    datasets.STATISTICS.name: lambda inputs: datasets.dated_statistics(
        inputs["crime_stats"]
    ),
    datasets.INCIDENTS.name: _build_incidents,
    datasets.CUBES.name: _build_cubes,
    datasets.FEED.name: _build_feed,
}


def _publish(
    view: views.View, inputs: Inputs, warehouse: Warehouse | None
) -> DataFrame:
    if warehouse:
        return view.publish(warehouse)
    return view.publish_in_session(
        *[_SOURCE_BUILDERS[source.name](inputs) for source in view.sources]
    )


def country_lookup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the full outer join of countries and their aliases."""
    view = views.lookup_view()
    if warehouse:
        warehouse.drop_view(view.full_name)
    else:
        spark.catalog.dropTempView(view.name)
    return _publish(view, Inputs(spark, data_dir), warehouse)


def indicator_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the regional history of selected indicators: one whole number per series and date.

    If measures, frequencies or exports conflict for a date, the maximum value is used.
    """
    return _publish(views.history_view(), Inputs(spark, data_dir), warehouse)


def indicator_latest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the latest reading of each selected indicator, per source and country in the region.

    Nulls are dropped first, so they never mask an older reading.
    """
    return _publish(views.latest_view(), Inputs(spark, data_dir), warehouse)


def indicator_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the indicator history pivoted by country, with the regional mean."""
    return _publish(views.scorecard_view(), Inputs(spark, data_dir), warehouse)


def incident_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the region's incidents with columns renamed for reporting."""
    return _publish(views.incident_view(), Inputs(spark, data_dir), warehouse)


def crime_stats_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the region's yearly statistics as one view, rounded and tagged by dataset.

    Values are rounded to whole numbers, half away from zero. Revisions and nulls are retained.
    """
    return _publish(views.statistics_view(), Inputs(spark, data_dir), warehouse)


def metric_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the region's selected feed metrics to two decimal places, excluding nulls and zeros.

    Zeros are dropped after rounding, so 0.004 is also excluded.
    """
    return _publish(views.metric_view(), Inputs(spark, data_dir), warehouse)


def metric_latest_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each selected feed metric for its latest year in the region, filling nulls with zero.

    The latest year is selected before nulls are handled, so a metric may contain only zeros.
    """
    return _publish(views.metric_latest_year_view(), Inputs(spark, data_dir), warehouse)
