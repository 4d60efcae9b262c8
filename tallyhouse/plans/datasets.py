"""Cleaning rules and target tables for each dataset.

The functions turn raw inputs into validated rows (see `operators.rejects`) and write nothing.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import date_from_parts, date_from_year, parse_year
from tallyhouse.functions.numbers import PLAIN_DECIMAL, to_reading
from tallyhouse.functions.text import matches
from tallyhouse.operators.checks import MaxLength, NotNull
from tallyhouse.operators.columns import (
    Transform,
    apply_steps,
    drop_by_name,
    drop_by_position,
    with_pushdown_barrier,
    missing_to_null,
)
from tallyhouse.operators.cubes import repartition_blocks, unpivot_blocks
from tallyhouse.operators.rankings import (
    BANNER_LINES,
    RANKING_COLUMNS,
    parse_ranking_lines,
)
from tallyhouse.operators.rejects import to_json_record, rejection
from tallyhouse.sinks.loading import Target
from tallyhouse.sinks.warehouse import INTERNAL, SETTINGS
from tallyhouse.sources.delimited import read_csv_files, read_packed_csv, typed_records
from tallyhouse.sources.feed import yearly_observations
from tallyhouse.sources.pdf import Decoder, decode_pages, report_pages
from tallyhouse.sources.sheets import SheetLayout
from tallyhouse.sources.tables import Inputs
from tallyhouse.sources.xlsx import bind_columns, sheet_rows

# Countries

COUNTRY_RULES = (
    *map(NotNull, ("id", "iso", "name", "nicename", "phonecode")),
    MaxLength("iso", 2),
    MaxLength("iso3", 3),
    MaxLength("name", 80),
    MaxLength("nicename", 80),
)

COUNTRIES = Target("countries", rules=COUNTRY_RULES, key="id")
COUNTRY_ALIASES = Target("country_aliases")
MART_INDICATORS = Target("mart_indicators", SETTINGS)

# Earthquakes

EARTHQUAKES = Target("earthquakes")

QUAKE_SCHEMA = (
    StructType()
    .add("datetime", "timestamp_ntz")
    .add("event_code", "string")
    .add("latitude", "double")
    .add("longitude", "double")
    .add("depth_km", "double")
    .add("magnitude", "double")
    .add("stations", "long")
    .add("reviewed", "boolean")
    .add("place", "string")
)
# The first column of each export is an unnamed row index.
QUAKE_HEADER = ("row_index", *QUAKE_SCHEMA.names)


def checked_packed_quakes(files: DataFrame) -> DataFrame:
    """Parse one CSV export per row into typed earthquakes with their `record_no` in the export."""
    return typed_records(
        read_packed_csv(files, QUAKE_HEADER), QUAKE_SCHEMA, skipped_fields=1
    )


def checked_quakes(inputs: Inputs) -> DataFrame:
    """Read typed earthquakes with their `file_id`. Large standalone CSVs are split across tasks."""
    if folder := inputs.loose_folder("quake_files"):
        records = read_csv_files(inputs.spark, folder, QUAKE_HEADER)
        return typed_records(records, QUAKE_SCHEMA, skipped_fields=1)
    return checked_packed_quakes(inputs.files("quake_files")).drop(
        "landed_at", "record_no"
    )


# Incidents

INCIDENTS = Target("incidents", cluster_by="country_txt")

# The sheet's id, approximate date and end date columns, dropped by zero-based position.
UNUSED_POSITIONS = {0: "eventid", 4: "approxdate", 6: "resolution"}
# Numeric code columns that no report uses, in sheet order.
UNUSED_CODES = """
    extended alternative attacktype2 attacktype3 targtype2 targsubtype2 natlty2 targtype3
    targsubtype3 natlty3 guncertain2 guncertain3 nperps nperpcap claimed claimmode claim2
    claimmode2 claim3 claimmode3 compclaim
""".split()
# Descriptive columns to keep, in sheet order.
INCIDENT_COLUMNS = """
    country_txt region_txt provstate city latitude longitude location summary attacktype1_txt
    attacktype2_txt targtype1_txt targsubtype1_txt corp1 target1 natlty1_txt targsubtype2_txt
    corp2 target2 gname motive weaptype1_txt weapdetail nkill nwound propcomment addnotes scite1
    scite2 scite3 dbsource
""".split()
DATE_PARTS = ("iyear", "imonth", "iday")
INCIDENT_NUMBERS = ("latitude", "longitude", "nkill", "nwound", *DATE_PARTS)


def add_event_date(incidents: DataFrame) -> DataFrame:
    event_date = date_from_parts(*map(col, DATE_PARTS))
    return incidents.withColumn("eventdate", with_pushdown_barrier(event_date))


def _check_event_date() -> Column:
    year, month, day = map(col, DATE_PARTS)
    has_all_parts = year.isNotNull() & month.isNotNull() & day.isNotNull()
    has_integer_parts = (year % 1 == 0) & (month % 1 == 0) & (day % 1 == 0)
    is_valid_date = has_integer_parts & date_from_parts(year, month, day).isNotNull()
    return when(has_all_parts & ~is_valid_date, "impossible date")


INCIDENT_STEPS: tuple[Transform, ...] = (
    partial(drop_by_position, positions=tuple(UNUSED_POSITIONS)),
    missing_to_null,
    add_event_date,
    partial(drop_by_name, names=(*DATE_PARTS, *UNUSED_CODES)),
)


def checked_incidents(
    sheet: DataFrame, steps: Sequence[Transform] = INCIDENT_STEPS
) -> DataFrame:
    """Apply the cleaning steps to the extracted incident sheet and reject invalid dates."""
    actual_positions = {
        index: name
        for index, name in enumerate(sheet.columns)
        if index in UNUSED_POSITIONS
    }
    if actual_positions != UNUSED_POSITIONS:
        raise ValueError(
            f"the columns to drop by position have moved or gone: found {actual_positions}"
        )
    validated_df = sheet.withColumn(
        "_reason", with_pushdown_barrier(_check_event_date())
    )
    rejection_column = rejection(
        col("_reason"), col("eventid"), to_json_record(expr("* EXCEPT (_reason)"))
    )
    return apply_steps(
        validated_df.select("*", rejection_column).drop("_reason"), steps
    )


def checked_incident_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse the incident workbooks and clean their rows in the same way as the extracted sheet."""
    files = workbooks.filter(col("dataset") == INCIDENTS.name).drop("dataset")
    text_columns = [name for name in INCIDENT_COLUMNS if name not in INCIDENT_NUMBERS]
    df = bind_columns(
        sheet_rows(files), text_columns, {name: name for name in INCIDENT_NUMBERS}
    )
    return apply_steps(df, [missing_to_null, add_event_date]).select(
        "file_id",
        "row_no",
        *INCIDENT_COLUMNS,
        "eventdate",
        rejection(
            coalesce("problem", _check_event_date()),
            col("file_path"),
            to_json_record("row_no", *DATE_PARTS),
        ),
    )


# Yearly statistics

STATISTICS = Target(
    "stats",
    split_by="dataset",
    expected=("homicide", "violent_crime", "corruption"),
    cluster_by="country",
)

STATISTICS_COLUMNS = (
    "iso3_code",
    "country",
    "indicator",
    "dimension",
    "category",
    "sex",
    "year",
    "measurement",
    "value",
)
# Natural key of a statistics record.
STATISTICS_KEY = ("dataset", *STATISTICS_COLUMNS[1:-1])


def filter_statistics_workbooks(workbooks: DataFrame) -> DataFrame:
    return workbooks.filter(col("dataset").isin(*STATISTICS.expected))


def dated_statistics(figures: DataFrame) -> DataFrame:
    """Convert `year` in the extracted statistics to a date (1 January of that year)."""
    return figures.withColumn("year", date_from_year(col("year")))


def checked_statistics_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse statistics workbooks, rejecting years such as '2015/16' and values such as '..'."""
    df = bind_columns(
        sheet_rows(filter_statistics_workbooks(workbooks)),
        STATISTICS_COLUMNS,
        {"year_number": "year", "value_number": "value"},
    )
    year_text = col("year")
    value_text = col("value")
    year_number = col("year_number")
    year_digits = when(year_number % 1 == 0, year_number.try_cast("int").cast("string"))
    year = parse_year(coalesce(year_digits, year_text))
    value_from_text = when(
        matches(value_text, PLAIN_DECIMAL), value_text.try_cast("double")
    )
    value = coalesce("value_number", value_from_text)
    reason = when((year_text != "") & year.isNull(), "invalid year").when(
        (value_text != "") & value.isNull(), "invalid value"
    )
    typed_columns = {"year": year.alias("year"), "value": value.alias("value")}
    record = to_json_record("row_no", *STATISTICS_COLUMNS)
    return df.select(
        "file_id",
        "row_no",
        "dataset",
        *[typed_columns.get(name, name) for name in STATISTICS_COLUMNS],
        rejection(coalesce("problem", reason), col("file_path"), record),
    )


# Rankings

RANKINGS = Target("ranking", split_by="edition", expected=("2022", "2023"))


def checked_report_rankings(
    reports: DataFrame, accept: Sequence[str] = ("ok",), decoder: Decoder = decode_pages
) -> DataFrame:
    """Parse and validate the ranking lines on the listed pages of PDF reports.

    Only lines of exactly four tokens are accepted by default; add 'multi_word' to `accept` to
    keep countries such as Saudi Arabia.
    """
    # Give unreadable pages a placeholder line below the banner so they produce a rejected row.
    text = coalesce("page_text", concat(lit("\n" * BANNER_LINES), "status"))
    pages = report_pages(reports, decoder).withColumn("page_text", text).drop("status")
    line_error = when(~col("status").isin(*accept), concat(lit("line is "), "status"))
    return parse_ranking_lines(pages).select(
        "file_id",
        "edition",
        "page_no",
        "line_no",
        *RANKING_COLUMNS,
        rejection(
            coalesce("problem", line_error),
            col("file_path"),
            when(col("problem").isNull(), to_json_record("page_no", "line_no", "line")),
        ),
    )


def parse_extracted_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate extracted pages, then parse and classify their lines."""
    return parse_ranking_lines(pages.distinct())


def checked_page_rankings(pages: DataFrame) -> DataFrame:
    """Parse extracted pages, accepting only four-token ranking lines."""
    line_error = when(col("status") != "ok", concat(lit("line is "), "status"))
    return parse_extracted_pages(pages).select(
        "report_id",
        "edition",
        "page_no",
        "line_no",
        *RANKING_COLUMNS,
        rejection(
            line_error, col("report_id"), to_json_record("page_no", "line_no", "line")
        ),
    )


# Indicator feed

FEED = Target("indicator_feed", cluster_by="country")


def checked_feed(responses: DataFrame) -> DataFrame:
    return yearly_observations(responses).drop("fetched_at")


# Series cubes

CUBES = Target(
    "cube",
    split_by="dataset",
    expected=("burglary", "crime", "homicide"),
    renames={"cube_burglary": {"country": "location", "indicator": "variable"}},
    optional=("measure",),
    cluster_by="country",
)


def checked_cubes(blocks: DataFrame) -> DataFrame:
    readings = unpivot_blocks(blocks).drop("exported_at")
    return readings.withColumn("value", to_reading(col("value")))


def storable_cubes(blocks: DataFrame) -> DataFrame:
    """Return `checked_cubes` in partitions small enough for the load's per-partition sort."""
    return checked_cubes(repartition_blocks(blocks))


# Project spreadsheets

ACRONYMS = Target("acronyms", INTERNAL)
ACRONYM_LAYOUT = SheetLayout(
    "Acronyms!A1:ZZ",
    ("term", "overview", "description", "selected", "notes"),
    banner_rows=3,
)

PROJECT_ASSETS = Target("project_assets", INTERNAL)
ASSET_LAYOUT = SheetLayout(
    "Project Assets!A1:ZZ",
    ("master_asset_list", "scope", "hotel", "notes"),
    banner_rows=1,
)
