"""Streaming job for the time series exports, which arrive as `cube_blocks` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_first, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.cubes import unpivot_blocks
from tallyhouse.operators.latest import first_per_key
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans.datasets import CUBES
from tallyhouse.plans.views import GULF_STATES, rounded_reading_sql
from tallyhouse.sinks.merge import merge_into_summary
from tallyhouse.sinks.warehouse import EXTERNAL, Warehouse
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.runner import foreach_batch_writer

SCHEMA = SCHEMAS["cube_blocks"]

LATEST_READINGS = f"{EXTERNAL}.latest_readings"


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    order_by = [desc_nulls_first("date"), desc("value")]
    latest = first_per_key(rows, ["table_name", "country", "variable"], order_by)
    return latest.withColumn("value", expr(rounded_reading_sql("value")))


def maintain_latest_readings(
    blocks: DataFrame,
    warehouse: Warehouse,
    codes: CountryCodes,
    mart_indicators: DataFrame,
    states: Sequence[str] = GULF_STATES,
) -> DataStreamWriter:
    """Incrementally materialize the `indicator_latest` view without rereading old exports.

    Each batch is merged with the stored readings, so the target table is the only state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart_readings = batch_df.join(
            mart_indicators, ["dataset", "indicator"], "left_semi"
        )
        updates = mart_readings.selectExpr(
            "dataset AS table_name",
            "country_code",
            "country",
            "indicator AS variable",
            "date",
            "value",
        )
        merge_into_summary(
            warehouse, LATEST_READINGS, updates, _get_latest_readings, batch_id
        )

    in_scope = col("dataset").isin(*CUBES.expected) & col("country").isin(*states)
    readings = (
        accepted(unpivot_blocks(blocks)).filter(in_scope).filter("value IS NOT NULL")
    )
    return foreach_batch_writer(
        codes.attach(readings, "country"), warehouse, LATEST_READINGS, process_batch
    )
