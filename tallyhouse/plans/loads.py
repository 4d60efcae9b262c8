"""Load jobs, one per dataset.

Each load overwrites the dataset's tables, writes rejected records to `quarantine.<dataset>` with a
reason, then reads the tables back and returns their rows. An empty table is reported as a failure.

Country codes and ids are regenerated for tables that had them, so dependent views keep working.
Incidents and yearly statistics arrive both as pre-extracted tables and as workbooks; loading one
source preserves the rows from the other.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyhouse.operators.countries import country_dimension
from tallyhouse.operators.numbering import number_rows, with_unique_id
from tallyhouse.plans import datasets
from tallyhouse.plans.manifest import SURROGATE_KEY_COLUMN, configure_for_sort
from tallyhouse.plans.storing import store_delivery
from tallyhouse.session import changed_settings, run_concurrently
from tallyhouse.sinks.loading import (
    LOAD_SETTINGS,
    load_and_read,
    publish_tables,
    read_dataset,
    stage_tables,
)
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.pdf import Decoder, decode_pages
from tallyhouse.sources.sheets import sheet_table
from tallyhouse.sources.tables import Inputs

_FROM_WORKBOOKS = "file_id IS NOT NULL"
_UNPACKED = "file_id IS NULL"

# Sort order for assigning surrogate keys to the yearly statistics. It covers every column, so
# only identical rows can tie.
STATISTICS_ORDER = (
    "received_at",
    "country",
    "indicator",
    "dimension",
    "category",
    "sex",
    "year",
    "measurement",
    "iso3_code",
    "value",
)


def seed_countries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the title-cased, validated country dimension and the country alias table.

    Nothing is published unless ids are unique, only `iso3` and `numcode` contain nulls, and codes
    and names satisfy their length constraints.
    """
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    aliases = inputs["country_aliases"]
    existing = warehouse.current(datasets.COUNTRY_ALIASES.full_name)
    key = (
        SURROGATE_KEY_COLUMN
        if existing and SURROGATE_KEY_COLUMN in existing.columns
        else None
    )
    seed_tables = [
        (datasets.COUNTRIES, country_dimension(inputs["countries"])),
        (
            datasets.COUNTRY_ALIASES,
            with_unique_id(aliases, key) if key else aliases,
            key,
        ),
    ]
    with changed_settings(spark, LOAD_SETTINGS):
        staged_countries, staged_aliases = run_concurrently(
            spark, lambda args: stage_tables(warehouse, *args), seed_tables
        )
    publish_tables(warehouse, staged_countries | staged_aliases)
    return warehouse.read(datasets.COUNTRIES.full_name)


def load_event_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the earthquake CSV exports: cast types, drop the index column and convert times to UTC.

    A record is rejected if it does not have ten fields, or if a field cannot be cast to its
    column's type. Only empty fields become null: the place "NA" remains a string.
    """
    inputs = Inputs(spark, data_dir)
    quakes = datasets.checked_quakes(inputs)
    return store_delivery(warehouse, inputs, datasets.EARTHQUAKES, quakes)


def load_incidents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the incident sheet: drop unused columns, set blanks to null and derive the event date.

    An unknown month or day, encoded as 0, defaults to 1. Rows with invalid dates are rejected.
    Corrections and duplicates are retained; `incident_upsert` merges them.
    """
    inputs = Inputs(spark, data_dir)
    incidents = datasets.checked_incidents(configure_for_sort(inputs)["incidents"])
    return store_delivery(
        warehouse, inputs, datasets.INCIDENTS, incidents, _FROM_WORKBOOKS
    )


def load_incident_workbooks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load incidents from XLSX files.

    Columns are matched by header in the first worksheet, and rows are cleaned as in
    `load_incidents`. Each keeps its `file_id` and `row_no`. Unreadable files are rejected by path.
    """
    inputs = Inputs(spark, data_dir)
    incidents = datasets.checked_incident_workbooks(
        configure_for_sort(inputs).files("workbooks")
    )
    return store_delivery(warehouse, inputs, datasets.INCIDENTS, incidents, _UNPACKED)


def load_yearly_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the yearly crime statistics from XLSX files into one table per dataset.

    Columns are matched by header, and each year is stored as 1 January of that year. Unreadable
    files are rejected, as are rows whose year is not four digits or whose value is not numeric.
    """
    inputs = Inputs(spark, data_dir)
    stats = datasets.checked_statistics_workbooks(
        configure_for_sort(inputs).files("workbooks")
    )
    return store_delivery(warehouse, inputs, datasets.STATISTICS, stats, _UNPACKED)


def load_ranking_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decoder: Decoder = decode_pages,
) -> DataFrame:
    """Load country rankings from the listed pages of PDF reports into one table per edition.

    Each line after the header must contain exactly a rank, a one-word country, a score and a
    change. Other lines, missing pages and unreadable files are rejected; use
    `report_layout_extract` for lenient parsing.
    """
    inputs = Inputs(spark, data_dir)
    rankings = datasets.checked_report_rankings(
        inputs.files("report_files"), decoder=decoder
    )
    return store_delivery(warehouse, inputs, datasets.RANKINGS, rankings)


def load_indicator_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the indicator service's JSON responses into one table by metric, country and year.

    Every page of every fetch is loaded without deduplication. Malformed and error responses are
    rejected in full; non-annual observations, such as 2020Q3, are rejected individually.
    """
    inputs = Inputs(spark, data_dir)
    observations = datasets.checked_feed(
        configure_for_sort(inputs).files("feed_responses")
    )
    return store_delivery(warehouse, inputs, datasets.FEED, observations)


def load_series_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpivot and load the wide series exports, each table with its dataset's own dimensions.

    Each export yields one row per series and date, including missing cells. Values have ten
    decimal places. Rows with malformed dates are rejected.
    """
    inputs = Inputs(spark, data_dir)
    readings = datasets.storable_cubes(inputs.files("cube_blocks"))
    return store_delivery(warehouse, inputs, datasets.CUBES, readings)


def load_acronym_sheets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load glossary ranges from online spreadsheets, storing every cell as a string.

    The three header rows and the first column are skipped. Blank cells remain empty strings, and
    missing trailing cells become null. Payloads that are not JSON objects are rejected.
    """
    inputs = Inputs(spark, data_dir)
    terms = sheet_table(inputs.files("sheet_payloads"), datasets.ACRONYM_LAYOUT)
    return store_delivery(warehouse, inputs, datasets.ACRONYMS, terms)


def load_asset_sheets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load asset lists from online spreadsheets, storing every cell as a string.

    Parsing follows `load_acronym_sheets`, but skips only one header row.
    """
    inputs = Inputs(spark, data_dir)
    assets = sheet_table(inputs.files("sheet_payloads"), datasets.ASSET_LAYOUT)
    return store_delivery(warehouse, inputs, datasets.PROJECT_ASSETS, assets)


def surrogate_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each statistics dataset with a validated, deterministic `id` starting at 1.

    Ids follow `STATISTICS_ORDER`, so they do not depend on input order or partitioning. If the
    statistics tables exist in the warehouse, ids are assigned there, preserving all rows and types.
    Otherwise ids are added to the raw pre-extracted input, written as `delivered_stats_<dataset>`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = datasets.STATISTICS
    stats = read_dataset(warehouse, target)
    if stats is None:
        stats = Inputs(spark, data_dir)["crime_stats"]
        target = replace(target, name=f"delivered_{target.name}")
    stats = stats.drop(SURROGATE_KEY_COLUMN)
    sort_columns = dict.fromkeys([*STATISTICS_ORDER, *stats.drop("dataset").columns])
    order_by = [asc_nulls_last(name) for name in sort_columns if name in stats.columns]
    return load_and_read(
        warehouse,
        target,
        number_rows(stats, order_by, SURROGATE_KEY_COLUMN, ["dataset"]),
        SURROGATE_KEY_COLUMN,
    )
