"""The current state of each source after applying corrections, refetches and re-exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from tallyhouse.functions.documents import may_contain_any
from tallyhouse.functions.numbers import missing_to_zero, nan_to_null, to_reading
from tallyhouse.operators.cubes import unpivot_blocks
from tallyhouse.operators.latest import first_per_key, max_per_key
from tallyhouse.operators.rankings import PARSED_STATUSES
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans import datasets
from tallyhouse.sinks.warehouse import EXTERNAL, Warehouse
from tallyhouse.sources.feed import yearly_observations
from tallyhouse.sources.tables import Inputs

# If these tables exist in the warehouse, jobs can read them instead of parsing the raw inputs.
CURRENT_READINGS = f"{EXTERNAL}.current_readings"
CURRENT_FEED = f"{EXTERNAL}.current_feed"

ANNUAL_SERIES_KEY = ("dataset", "country", "indicator", "measure")
SERIES_KEY = (*ANNUAL_SERIES_KEY, "frequency")
READING_KEY = (*SERIES_KEY, "date")

OBSERVATION_KEY = ("metric", "country", "year")
# Deduplication keeps the observation or earthquake version that sorts highest on these columns.
OBSERVATION_PRECEDENCE = ("fetched_at", "response_id", "value")
QUAKE_PRECEDENCE = ("landed_at", "file_id", "record_no")


def current_incidents(inputs: Inputs) -> DataFrame:
    """Return the last received row per incident, with `killed` and `wounded` defaulting to zero."""
    latest_df = first_per_key(inputs["incidents"], ["eventid"], [desc("received_at")])
    return with_casualties(latest_df)


def with_casualties(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {
            "killed": missing_to_zero(col("nkill")),
            "wounded": missing_to_zero(col("nwound")),
        }
    )


def is_known(column: str) -> Column:
    """Check that an incident's group or type is neither null nor 'Unknown'."""
    return col(column).isNotNull() & (col(column) != "Unknown")


def get_exported_readings(inputs: Inputs) -> DataFrame:
    """Return all exported cells that have a country, indicator and date; `value` is a double."""
    readings = accepted(unpivot_blocks(inputs.files("cube_blocks")))
    return readings.filter(
        "country IS NOT NULL AND indicator IS NOT NULL AND date IS NOT NULL"
    )


def current_readings(inputs: Inputs, warehouse: Warehouse | None = None) -> DataFrame:
    """Return the most recently exported non-null reading for each series and date."""
    if warehouse and warehouse.names(CURRENT_READINGS):
        return warehouse.read(CURRENT_READINGS)
    non_null_df = get_exported_readings(inputs).filter("value IS NOT NULL")
    latest_df = max_per_key(
        non_null_df, READING_KEY, ["exported_at", "block_id", "value"]
    )
    return latest_df.select(
        *READING_KEY, to_reading(col("value")), "exported_at", "block_id"
    )


def get_keyed_observations(responses: DataFrame) -> DataFrame:
    """Return all fetched observations that have a metric, country and year."""
    return accepted(yearly_observations(responses)).dropna(subset=list(OBSERVATION_KEY))


def get_current_observations(
    inputs: Inputs, metric: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest value per metric, country and year, treating a null as a deletion.

    If `metric` is given, responses that cannot contain it are filtered out before parsing.
    """
    metric_filter = col("metric") == metric if metric else lit(True)
    if warehouse and warehouse.names(CURRENT_FEED):
        latest_df = warehouse.read(CURRENT_FEED).filter(metric_filter)
    else:
        responses = inputs.files("feed_responses")
        if metric:
            responses = responses.filter(may_contain_any(col("body"), [metric]))
        observations = get_keyed_observations(responses).filter(metric_filter)
        latest_df = max_per_key(observations, OBSERVATION_KEY, OBSERVATION_PRECEDENCE)
    return latest_df.filter("value IS NOT NULL").select(*OBSERVATION_KEY, "value")


def latest_statistic(among: Column) -> Column:
    """Aggregate the yearly statistics matching `among` to their latest (received_at, value).

    Ties on `received_at` are broken by the largest value. NaN is treated as null.
    """
    return F.max(
        when(among, struct("received_at", nan_to_null(col("value")).alias("value")))
    )


def get_current_quakes(inputs: Inputs) -> DataFrame:
    """Return the most recently delivered record for each earthquake."""
    records = accepted(datasets.checked_packed_quakes(inputs.files("quake_files")))
    keyed_records = records.filter("event_code IS NOT NULL")
    return first_per_key(
        keyed_records, ["event_code"], [desc(name) for name in QUAKE_PRECEDENCE]
    )


def ranking_entries(inputs: Inputs) -> DataFrame:
    """Return the parsed lines of the extracted ranking pages, including multi-word countries."""
    lines = datasets.parse_extracted_pages(inputs["report_pages"])
    return lines.filter(col("status").isin(*PARSED_STATUSES))
