"""Streaming jobs for the earthquake exports, which arrive as `quake_files` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.rejects import accepted, rejected
from tallyhouse.plans.current import QUAKE_PRECEDENCE
from tallyhouse.plans.datasets import checked_packed_quakes
from tallyhouse.sinks.merge import append_batch, merge_into_summary, upsert
from tallyhouse.sinks.warehouse import EXTERNAL, QUARANTINE, Warehouse
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import cached
from tallyhouse.streaming.runner import foreach_batch_writer

SCHEMA = SCHEMAS["quake_files"]

CATALOGUE = f"{EXTERNAL}.quake_catalogue"
REJECTED_RECORDS = f"{QUARANTINE}.quake_catalogue"
DAILY_TOTALS = f"{EXTERNAL}.quake_daily"


def maintain_catalogue(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the most recently sent record for each earthquake and quarantine invalid records."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(warehouse, REJECTED_RECORDS, rejected(batch_df), batch_id)
            valid_records = accepted(batch_df).filter("event_code IS NOT NULL")
            upsert(
                warehouse, CATALOGUE, valid_records, ["event_code"], QUAKE_PRECEDENCE
            )

    return foreach_batch_writer(
        checked_packed_quakes(files), warehouse, CATALOGUE, process_batch
    )


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(
        F.max("records").alias("records"),
        F.sum("quakes").alias("quakes"),
        F.max("max_magnitude").alias("max_magnitude"),
        F.max("late_records").alias("late_records"),
    )


def maintain_daily_totals(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain record, distinct earthquake and late record counts and max magnitude per UTC day.

    A record is late if its file landed more than 24 hours after the earthquake.

    Structured Streaming does not support distinct counts, so each record is aggregated twice: by
    day, for the running totals, and by earthquake, which increments the day's `quakes` in the
    batch where that earthquake first appears.
    """
    updates = (
        accepted(checked_packed_quakes(files))
        .filter("datetime IS NOT NULL AND event_code IS NOT NULL")
        .withColumn("quake", explode(array("event_code", lit(None))))
        .groupBy(col("datetime").cast("date").alias("day"), "quake")
        .agg(
            count("*").alias("records"),
            expr("bigint(quake IS NOT NULL AND min(now()) = max(now())) AS quakes"),
            F.max("magnitude").alias("max_magnitude"),
            expr("count_if(landed_at > datetime + INTERVAL 24 HOURS) AS late_records"),
        )
        .drop("quake")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_summary(
            warehouse, DAILY_TOTALS, batch_df, _aggregate_by_day, batch_id
        )

    return foreach_batch_writer(updates, warehouse, DAILY_TOTALS, process_batch)
