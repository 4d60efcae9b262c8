"""Jobs that handle data revisions: upserts, version history and snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, struct, when

from tallyhouse.functions.dates import epoch_micros, utc_literal
from tallyhouse.functions.numbers import to_reading
from tallyhouse.operators.batches import split_by_arrival
from tallyhouse.operators.cubes import explode_series
from tallyhouse.operators.joins import broadcast_if_small, crowded_keys
from tallyhouse.operators.latest import max_per_key
from tallyhouse.operators.timelines import (
    build_value_history,
    build_value_history_bucketed,
)
from tallyhouse.plans import current
from tallyhouse.plans.datasets import STATISTICS_KEY
from tallyhouse.sinks.merge import upsert
from tallyhouse.sinks.warehouse import EXTERNAL, Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

CURRENT_INCIDENTS = f"{EXTERNAL}.current_incidents"
CUBE_HISTORY = f"{EXTERNAL}.cube_history"

INCIDENT_SUMMARY_COLUMNS = """
    eventid received_at iyear imonth iday country_txt city attacktype1_txt gname nkill nwound
    summary related_id
""".split()

# A series with more exports than this is skewed, so its history is built in hourly buckets.
EXPORTS_PER_TASK = 100_000
_HOUR_MICROS = 3_600_000_000


def merge_incidents(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert raw incident rows, keeping the most recently received row for each incident."""
    upsert(warehouse, CURRENT_INCIDENTS, batch, ["eventid"], ["received_at"])


def merge_feed(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert feed responses, keeping the latest value for each observation."""
    keys = current.OBSERVATION_KEY
    observations = current.get_keyed_observations(responses)
    batch = observations.select(*keys, "value", "fetched_at", "response_id")
    upsert(warehouse, current.CURRENT_FEED, batch, keys, current.OBSERVATION_PRECEDENCE)


def incident_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the raw incidents, batch by batch, into a table with one row per incident.

    The table keeps all raw columns; only the summary columns are returned.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    for batch in split_by_arrival(
        Inputs(spark, data_dir)["incidents"], "received_at", batches
    ):
        merge_incidents(warehouse, batch)
    return warehouse.read(CURRENT_INCIDENTS).select(*INCIDENT_SUMMARY_COLUMNS)


def feed_revision_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the feed responses, batch by batch, keeping one value per metric, country and year.

    A newer null overwrites an older value; observations missing from a later fetch are retained.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = Inputs(spark, data_dir).files("feed_responses")
    for batch in split_by_arrival(responses, "fetched_at", batches):
        merge_feed(warehouse, batch)
    return warehouse.read(current.CURRENT_FEED)


def cube_current_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate overlapping series exports to one current reading per series and date.

    Precedence is latest export, then highest block, then largest value. A missing cell never
    overwrites an older reading. Given a warehouse, the readings are saved for the series jobs.
    """
    readings = current.current_readings(Inputs(spark, data_dir))
    return (
        warehouse.replace(current.CURRENT_READINGS, readings) if warehouse else readings
    )


def build_reading_history(
    inputs: Inputs, exports_per_task: int = EXPORTS_PER_TASK
) -> DataFrame:
    """Build the SCD Type 2 history of each reading, using export times as validity bounds."""
    non_null_readings = current.get_exported_readings(inputs).filter(
        "value IS NOT NULL"
    )
    exports = max_per_key(
        non_null_readings, [*current.READING_KEY, "exported_at"], ["block_id", "value"]
    )
    exports = exports.withColumn("value", to_reading(col("value")))
    series_key = struct(*current.SERIES_KEY).alias("series")
    exported_series = explode_series(inputs["cube_blocks"]).select(series_key)
    skewed_keys = crowded_keys(exported_series, ["series"], exports_per_task)
    if skewed_keys.isEmpty():
        return build_value_history(exports, current.READING_KEY, "exported_at")

    exports, skewed_keys = materialize(exports, "exports").select(
        "*", series_key
    ), broadcast_if_small(skewed_keys)
    unskewed_df, skewed_df = (
        exports.join(skewed_keys, "series", how) for how in ("left_anti", "left_semi")
    )
    hour_bucket = floor(epoch_micros(col("exported_at")) / _HOUR_MICROS)
    return build_value_history(
        unskewed_df, current.READING_KEY, "exported_at"
    ).unionByName(
        build_value_history_bucketed(
            skewed_df, current.READING_KEY, "exported_at", hour_bucket
        )
    )


def cube_revision_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every published version of each series reading with its validity interval.

    An unchanged re-export adds no version, but reverting to an earlier value does. The current
    version has a null `valid_to`.
    """
    versions = build_reading_history(Inputs(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).replace(CUBE_HISTORY, versions)


def stats_refresh_diff(
    spark: SparkSession, data_dir: str, since: str = "2022-01-01"
) -> DataFrame:
    """List the yearly statistics added, revised or withdrawn by rows received on or after `since`.

    Both snapshots are computed in one aggregation to avoid a join.
    """
    previous, latest = col("before"), col("now")
    change_type = when(previous.isNull(), "added").when(
        latest["value"].isNull(), "withdrawn"
    )
    return (
        Inputs(spark, data_dir)["crime_stats"]
        .groupBy(*STATISTICS_KEY)
        .agg(
            current.latest_statistic(col("received_at") < utc_literal(since)).alias(
                "before"
            ),
            current.latest_statistic(lit(True)).alias("now"),
        )
        .filter(previous.isNull() | ~previous["value"].eqNullSafe(latest["value"]))
        .select(
            *STATISTICS_KEY,
            change_type.otherwise("revised").alias("change"),
            previous["value"].alias("old_value"),
            latest["value"].alias("new_value"),
        )
    )
