"""Streaming jobs for records from the incident sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    date_sub,
    desc,
    exists,
    explode,
    expr,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import calendar_date
from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import first_per_key
from tallyhouse.operators.timelines import sessionize_dates
from tallyhouse.plans.current import is_known, with_casualties
from tallyhouse.sinks.layout import build_range_filter
from tallyhouse.sinks.merge import add_run, append_to_partitions, merge_into_summary
from tallyhouse.sinks.versions import partition_values
from tallyhouse.sinks.warehouse import EXTERNAL, STATE, Warehouse
from tallyhouse.storage import materialize
from tallyhouse.streaming.corrections import signed_changes
from tallyhouse.streaming.runner import foreach_batch_writer

# The subset of sheet columns that these jobs read.
SCHEMA = (
    "eventid bigint, iyear bigint, imonth bigint, iday bigint, country_txt string, gname string,"
    " nkill double, nwound double, received_at timestamp_ntz"
)

MONTHLY_TOTALS = f"{EXTERNAL}.incident_monthly"
WAVES = f"{EXTERNAL}.incident_waves"
_CASUALTY_TALLY = f"{STATE}.incident_monthly"
_CONTRIBUTIONS = f"{STATE}.incident_contributions"
_SIGHTINGS = f"{STATE}.incident_waves"


def _sum_incidents(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("country_code", "month", "killed", "wounded")
    return grouped.agg(F.sum("incidents").alias("incidents")).filter("incidents != 0")


def _read_prior_contributions(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Read stored contributions in the batch's ID range. Sorting by ID enables data skipping."""
    current_version = warehouse.current(_CONTRIBUTIONS)
    if not current_version:
        return updates.limit(0)
    return warehouse.scan(current_version).filter(
        build_range_filter(updates, "eventid")
    )


def maintain_monthly_totals(
    incidents: DataFrame, warehouse: Warehouse, codes: CountryCodes
) -> DataStreamWriter:
    """Maintain incident and casualty totals by country code and month, applying corrections.

    A correction retracts the incident's previous contribution, which is tracked in a narrow state
    table. Floating-point sums cannot be retracted exactly, so incidents are counted per combination
    of casualty values and the sums are derived from those counts.
    """
    month = calendar_date(col("iyear"), col("imonth"), lit(1))
    contributions = with_casualties(codes.attach(incidents, "country_txt")).select(
        "eventid",
        "received_at",
        "country_code",
        month.alias("month"),
        "killed",
        "wounded",
    )
    sums = [
        F.sum(col(name) * col("incidents")).alias(name)
        for name in ("killed", "wounded")
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            first_per_key(batch_df, ["eventid"], [desc("received_at")]), "incidents"
        )
        changes = signed_changes(
            updates,
            _read_prior_contributions(warehouse, updates),
            "eventid",
            "received_at",
        )
        # A version with a null month is excluded from totals but still retracts the prior version.
        changes = changes.filter("month IS NOT NULL").selectExpr(
            "country_code", "month", "killed", "wounded", "change AS incidents"
        )
        merge_into_summary(
            warehouse, _CASUALTY_TALLY, changes, _sum_incidents, batch_id
        )
        # Write after the merge: if the batch fails before then, a retry must see its rows as new.
        add_run(warehouse, _CONTRIBUTIONS, updates, ["eventid"], ["received_at"])
        grouped = warehouse.read(_CASUALTY_TALLY).groupBy("country_code", "month")
        warehouse.replace(
            MONTHLY_TOTALS, grouped.agg(F.sum("incidents").alias("incidents"), *sums)
        )

    return foreach_batch_writer(contributions, warehouse, MONTHLY_TOTALS, process_batch)


def sessionize_waves(events: DataFrame, quiet_days: int) -> DataFrame:
    """Sessionize (gname, date, eventid) rows into activity waves per group, counting incidents."""
    waves = sessionize_dates(events, "gname", "eventid", quiet_days)
    return waves.withColumnRenamed("members", "incidents")


def _find_affected_spans(
    warehouse: Warehouse, updates: DataFrame, quiet_days: int
) -> DataFrame:
    """Return (gname, year, spans): date ranges where waves may change, for each year they cover.

    These are the batch's own sessions plus any stored waves within `quiet_days` of them.
    """
    dates = updates.select("gname", "date").distinct().repartition("gname")
    sessions = sessionize_waves(dates.withColumn("eventid", lit(0)), quiet_days)
    spans = materialize(sessions.drop("incidents"), "fresh_spans")
    current_version = warehouse.current(WAVES)
    (min_year,) = spans.agg(F.year(date_sub(F.min("first_date"), quiet_days))).first()
    if current_version and min_year is not None:
        years = [int(partition_values(folder)[0]) for folder in current_version.folders]
        waves = warehouse.scan(
            current_version.only([year for year in years if year >= min_year])
        )
        within_gap = expr(
            f"gname = name AND datediff(first_date, last) <= {quiet_days}"
            f" AND datediff(first, last_date) <= {quiet_days}"
        )
        affected_waves = waves.join(
            spans.toDF("name", "first", "last"), within_gap, "left_semi"
        )
        spans = spans.unionByName(affected_waves.drop("incidents"))
    exploded_year = explode(sequence(F.year("first_date"), F.year("last_date")))
    spans_agg = collect_list(struct("first_date", "last_date")).alias("spans")
    return (
        spans.withColumn("year", exploded_year).groupBy("gname", "year").agg(spans_agg)
    )


def _within_spans(date: str) -> Column:
    in_span = exists(
        "spans", lambda s: col(date).between(s["first_date"], s["last_date"])
    )
    return in_span.eqNullSafe(True)


def maintain_waves(
    incidents: DataFrame, warehouse: Warehouse, quiet_days: int = 30
) -> DataStreamWriter:
    """Maintain each group's activity waves; a gap of more than `quiet_days` ends a wave.

    Every row is counted under its own group and date. A late event can merge two existing waves,
    so the event history is retained. Events are partitioned by year, and waves by their end year.
    Each batch recomputes only the waves within `quiet_days` of its dates, and reads and writes only
    the affected partitions.
    """
    date = calendar_date(col("iyear"), col("imonth"), col("iday")).alias("date")
    events = (
        incidents.filter(is_known("gname")).select("gname", date, "eventid").dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            batch_df.distinct().withColumn("year", F.year("date")), "sightings"
        )
        append_to_partitions(warehouse, _SIGHTINGS, updates, "year")
        spans = materialize(
            _find_affected_spans(warehouse, updates, quiet_days), "reopened"
        )
        (years,) = spans.agg(collect_set("year")).first()
        history = lookup_join(
            warehouse.read(_SIGHTINGS, years), spans, ["gname", "year"]
        )
        waves = sessionize_waves(history.filter(_within_spans("date")), quiet_days)
        waves = waves.withColumn("year", F.year("last_date"))
        if warehouse.current(WAVES):
            existing_waves = warehouse.read(WAVES, years).withColumn(
                "year", F.year("last_date")
            )
            joined = existing_waves.join(spans, ["gname", "year"], "left")
            waves = waves.unionByName(
                joined.filter(~_within_spans("last_date")).drop("spans")
            )
        rebalanced = waves.hint("rebalance", col("year"))
        warehouse.replace_partitions(
            WAVES, rebalanced, ["year"], hidden=["year"], emptied=years
        )

    return foreach_batch_writer(events, warehouse, WAVES, process_batch)
