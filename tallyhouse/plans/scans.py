"""Jobs that inspect source files before loading: their cells, pages, shape and data types."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_union,
    col,
    explode,
    lit,
    nullif,
    size,
    substring_index,
    to_json,
    when,
)

from tallyhouse.operators.columns import alias_columns, union_by_name, union_with_source
from tallyhouse.operators.cubes import DIMENSIONS, transpose_blocks
from tallyhouse.operators.grids import get_grid_shape, explode_padded_cells
from tallyhouse.operators.layouts import extract_ranking_tables
from tallyhouse.operators.profiling import infer_column_types
from tallyhouse.operators.rejects import to_json_record, rejection
from tallyhouse.plans import datasets
from tallyhouse.sinks.loading import Target, load_and_read
from tallyhouse.sinks.warehouse import QUARANTINE, Warehouse
from tallyhouse.sources.delimited import untyped_records
from tallyhouse.sources.pdf import Decoder, decode_pages, report_pages
from tallyhouse.sources.sheets import parse_payloads
from tallyhouse.sources.tables import Inputs
from tallyhouse.sources.xlsx import sheet_rows, typed_cells
from tallyhouse.storage import materialize

log = logging.getLogger(__name__)

REPORT_INPUTS = ("report_files", "layout_reports")
ENTRY_COLUMNS = """
    source file_id edition page_no line_no table_no rank country score change change_in_percent
    doubtful
""".split()


def _quarantine_unreadable_files(
    warehouse: Warehouse, table_name: str, decoded_df: DataFrame
) -> None:
    errors = decoded_df.filter(col("problem").isNotNull())
    failed_files = errors.selectExpr(
        "file_path AS origin", "problem AS reason"
    ).distinct()
    if example := warehouse.replace(f"{QUARANTINE}.{table_name}", failed_files).first():
        log.warning(
            "%s.%s lists unusable files, such as %s (%s)",
            QUARANTINE,
            table_name,
            *example,
        )


def xlsx_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read every cell below the header of each workbook's first worksheet, with its stored type.

    Files that cannot be read are listed by path in `quarantine.workbooks`.
    """
    files = Inputs(spark, data_dir).files("workbooks").drop("dataset")
    rows = materialize(sheet_rows(files), "sheet_rows")
    _quarantine_unreadable_files(
        warehouse or Warehouse.scratch(spark), "workbooks", rows
    )
    return typed_cells(rows).drop("file_path")


def pdf_page_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decoder: Decoder = decode_pages,
) -> DataFrame:
    """Return the text and extraction status of each requested page of the PDF reports.

    Files that cannot be read are listed by path in `quarantine.report_files`.
    """
    files = Inputs(spark, data_dir).files("report_files").drop("edition")
    pages = materialize(report_pages(files, decoder), "pages")
    unreadable = pages.filter(col("status") == "unreadable")
    _quarantine_unreadable_files(
        warehouse or Warehouse.scratch(spark), "report_files", unreadable
    )
    requested_pages = pages.filter(col("page_no").isNotNull())
    return requested_pages.select("file_id", "page_no", "status", "page_text")


def report_layout_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decoder: Decoder = decode_pages,
) -> DataFrame:
    """Extract the ranking tables from all pages of the PDF reports, regardless of layout.

    Reads `report_files` and `layout_reports`, and needs no page list or page header height. The
    entries are stored in `ranking_entries`, with the cells of unknown columns as JSON; see
    `extract_ranking_tables`. Unreadable files and pages, and table rows that are not valid entries,
    are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    all_pages = lit(None).cast("array<int>")
    input_names = [name for name in REPORT_INPUTS if name in inputs] or REPORT_INPUTS
    files = union_with_source(
        {name: inputs.files(name) for name in input_names}, "source"
    )
    files = files.withColumn("table_pages", all_pages)
    pages = materialize(report_pages(files, decoder).drop("status"), "pages")
    entries = extract_ranking_tables(pages.drop("problem"), "source", "file_id")
    entries_and_errors = union_by_name(
        [entries, pages.filter("problem IS NOT NULL").drop("page_text")]
    )
    record = to_json_record("page_no", "line_no", "line")
    rejection_column = rejection(col("problem"), col("file_path"), record)
    validated = entries_and_errors.withColumn(
        "other_cells", to_json("other_cells")
    ).select("*", rejection_column)
    stored_df = load_and_read(
        warehouse or Warehouse.scratch(spark),
        Target("ranking_entries"),
        validated.drop("file_path", "problem", "line"),
    )
    return stored_df.select(*ENTRY_COLUMNS)


def text_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ranking lines of extracted pages, including multi-word countries; flag other lines.

    Every non-blank line below the page header gets a `status`: 'ok', 'multi_word', 'short' or
    'not_numeric'. Pages are deduplicated.
    """
    pages = Inputs(spark, data_dir)["report_pages"].select(
        "report_id", "page_no", "page_text"
    )
    return datasets.parse_extracted_pages(pages)


def series_cube_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide series exports as one row per series, with its dates and values as arrays."""
    series = transpose_blocks(Inputs(spark, data_dir).files("cube_blocks"))
    return series.select(
        "block_id", "series_no", "dataset", *DIMENSIONS, "date_labels", "values"
    )


def sheet_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every spreadsheet range into one row per cell, with numbered columns.

    A range is as wide as its longest row. Shorter rows are padded with nulls.
    """
    grids = parse_payloads(Inputs(spark, data_dir).files("sheet_payloads"))
    sheet = substring_index("range_name", "!", 1).alias("sheet")
    return explode_padded_cells(grids.select("payload_id", sheet, "grid"))


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions of every spreadsheet range to detect empty, invalid or overly wide ones."""
    grid = col("grid")
    status = (
        when(grid.isNull(), "invalid").when(size(grid) == 0, "empty").otherwise("ok")
    )
    return parse_payloads(Inputs(spark, data_dir).files("sheet_payloads")).select(
        "payload_id",
        "range_name",
        status.alias("status"),
        *alias_columns(get_grid_shape(grid)),
    )


def schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each CSV export, and its merged type across all exports.

    Where the two differ, another export contains a value that requires a wider type.
    """
    files = Inputs(spark, data_dir).files("quake_files")
    return infer_column_types(untyped_records(files, blank_record=True), "file_id")


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column positions in each statistics workbook with the declared schema.

    Any status other than 'ok' marks a file that would load incorrectly if mapped by position.
    """
    workbooks = datasets.filter_statistics_workbooks(
        Inputs(spark, data_dir).files("workbooks")
    )
    headers = (
        sheet_rows(workbooks)
        .filter(col("problem").isNull())
        .select("file_id", "headers")
    )
    expected_columns = lit(list(datasets.STATISTICS_COLUMNS))
    expected_position, actual_position = (
        nullif(array_position(names, col("column_name")), lit(0)).cast("int")
        for names in (expected_columns, col("headers"))
    )
    status = (
        when(actual_position.isNull(), "missing")
        .when(expected_position.isNull(), "extra")
        .when(expected_position == actual_position, "ok")
        .otherwise("moved")
    )
    return (
        headers.distinct()
        .withColumn(
            "column_name",
            explode(array_union(expected_columns, array_compact("headers"))),
        )
        .select(
            "file_id",
            "column_name",
            expected_position.alias("declared_position"),
            actual_position.alias("found_position"),
            status.alias("status"),
        )
    )
