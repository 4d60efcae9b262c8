"""Readers that map raw files in the landing zone to the columns of their input tables.

Metadata that is not in the files comes from the partition directory names:

    workbooks/dataset=homicide/2021.xlsx
    report_files/edition=2023/pages=83_84/index.pdf
    layout_reports/edition=2023/review.pdf
    quake_files/january.csv
    csv_files/dataset=court_cases/march.csv
    feed_responses/indicator_id=SEC.01/fetch_id=7/page_1.json
    cube_blocks/dataset=crime/export.json            (one block per line)
    sheet_payloads/spreadsheet=project/range_name=Acronyms!A1%3AZZ/monday.json

IDs are hashes of the file paths, and arrival times are the file modification times.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from tallyhouse.functions.dates import utc_of_instant

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BLOCK_SCHEMA = (
    "dims array<string>, headers array<array<string>>, date_labels array<string>,"
    " cells array<array<double>>"
)


def read_landing_files(
    spark: SparkSession, folder: str, *partition_fields: str
) -> DataFrame:
    """Return one row per file. Files are only opened if `content` or `text` is used."""
    files = (
        spark.read.format("binaryFile")
        .schema(", ".join([_FILE_SCHEMA, *partition_fields]))
        .load(folder)
    )
    return files.withColumns(
        {
            "file_id": xxhash64("path"),
            "file_path": col("path"),
            "landed_at": utc_of_instant(col("modificationTime")),
            "text": make_valid_utf8(col("content").cast("string")),
        }
    )


def _read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_files(spark, folder, "dataset string")


def _read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_landing_files(spark, folder, "edition int", "pages string")
    pages = regexp_extract_all("pages", lit(r"\d+"), 0).cast("array<int>")
    return files.withColumn("table_pages", pages)


def _read_layout_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_files(spark, folder, "edition int")


def _read_quake_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_files(spark, folder).withColumnRenamed("text", "csv_text")


def _read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_files(spark, folder, "dataset string").withColumnRenamed(
        "text", "csv_text"
    )


def _read_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_files(
        spark, folder, "indicator_id string", "fetch_id bigint"
    ).withColumnsRenamed(
        {"file_id": "response_id", "landed_at": "fetched_at", "text": "body"}
    )


def _read_sheet_payloads(spark: SparkSession, folder: str) -> DataFrame:
    files = read_landing_files(spark, folder, "spreadsheet string", "range_name string")
    return files.withColumnsRenamed(
        {"file_id": "payload_id", "landed_at": "fetched_at", "text": "body"}
    )


def _read_cube_blocks(spark: SparkSession, folder: str) -> DataFrame:
    blocks = spark.read.json(
        folder, f"{_BLOCK_SCHEMA}, dataset string", mode="FAILFAST"
    )
    return blocks.withColumns(
        {
            "block_id": xxhash64("_metadata.file_path", "headers", "date_labels"),
            "exported_at": utc_of_instant(col("_metadata.file_modification_time")),
        }
    )


LANDING_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "workbooks": _read_workbooks,
    "report_files": _read_report_files,
    "layout_reports": _read_layout_reports,
    "quake_files": _read_quake_files,
    "csv_files": _read_csv_files,
    "feed_responses": _read_feed_responses,
    "cube_blocks": _read_cube_blocks,
    "sheet_payloads": _read_sheet_payloads,
}
