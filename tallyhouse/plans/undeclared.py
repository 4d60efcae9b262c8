"""Load files with no declared schema into one typed table per dataset.

Each load also publishes `settings.<name>_columns`, which lists the inferred type of every column.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from tallyhouse.operators.profiling import find_type_mismatches
from tallyhouse.operators.rejects import accepted, rejection
from tallyhouse.operators.untyped import (
    MAX_TOP_LEVEL_COLUMNS,
    infer_columns,
    lacks_header,
    select_columns,
    make_unique_names,
    with_typed_columns,
)
from tallyhouse.sinks.loading import RESERVED_COLUMNS, Target, load_and_read
from tallyhouse.sinks.warehouse import SETTINGS, Warehouse
from tallyhouse.sources import xlsx
from tallyhouse.sources.csv_pieces import csv_records
from tallyhouse.sources.delimited import pad_short_records
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

_LINEAGE_COLUMNS = ("file_id", "row_no", "dataset")


def _columns_table_name(load_name: str) -> str:
    return f"{SETTINGS}.{load_name}_columns"


def _with_column_names(rows: DataFrame, guess_header: bool) -> DataFrame:
    is_headerless = lacks_header(col("names")) if guess_header else lit(False)
    names = make_unique_names(col("names"), [*_LINEAGE_COLUMNS, *RESERVED_COLUMNS])
    return rows.withColumns({"headless": is_headerless, "names": names})


def _validate_records(df: DataFrame) -> DataFrame:
    reason = coalesce("problem", when(col("headless"), "no header row"))
    rejection_col = rejection(reason, col("file_path"), to_json("texts"))
    return materialize(
        df.select(*_LINEAGE_COLUMNS, "names", "texts", rejection_col), "untyped_records"
    )


def _read_validated_csv(
    inputs: Inputs, code_page: str | None, pad_short: bool, guess_header: bool = False
) -> DataFrame:
    name_columns = partial(_with_column_names, guess_header=guess_header)
    records_df = csv_records(inputs, "csv_files", [name_columns], code_page)
    return _validate_records(pad_short_records(records_df) if pad_short else records_df)


def _load_with_inferred_types(
    validated_df: DataFrame,
    warehouse: Warehouse | None,
    table: str,
    plain_columns: int,
    missing: Sequence[str],
    dates: bool,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(validated_df.sparkSession)
    target = Target(table, split_by="dataset")
    columns_df = infer_columns(
        validated_df, target.table_of_row(), dates, plain_columns, missing
    )
    staged_version = warehouse.stage(_columns_table_name(table), columns_df)
    columns_df = warehouse.scan(staged_version)
    typed_df, renames = with_typed_columns(
        validated_df, target.table_of_row(), columns_df, missing
    )
    all_columns = {column for mapping in renames.values() for column in mapping}
    omitted = {name: all_columns - set(mapping) for name, mapping in renames.items()}
    loaded_df = load_and_read(
        warehouse, replace(target, renames=renames, omitted=omitted), typed_df
    )
    warehouse.publish(_columns_table_name(table), staged_version)
    return loaded_df


def load_untyped_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "export",
    guess_header: bool = False,
    plain_columns: int = MAX_TOP_LEVEL_COLUMNS,
    missing: Sequence[str] = (),
    code_page: str | None = None,
    pad_short: bool = False,
) -> DataFrame:
    """Load CSV exports with no declared schema into one typed table per dataset.

    The first row is always treated as the header; with `guess_header`, a file is rejected if that
    row looks like data. Columns are matched by name, and types are inferred across all files of a
    dataset. No column is dropped: empty names become 'unnamed', duplicate names get a numeric
    suffix, and columns beyond a table's `plain_columns` limit are available via `read_columns`.

    `missing` lists null markers, such as 'NA', for numeric and boolean columns. String columns
    keep them, since NA is also Namibia's code. Use `csv_stray_values` to find the markers in use.

    Quoted fields may contain line breaks, and large standalone files are split across tasks. Other
    file types are rejected, as are records that are truncated, have the wrong field count or are
    not valid UTF-8. `pad_short` accepts records with too few fields, and `code_page` sets a
    single-byte fallback encoding, such as cp1252 or cp1256, for lines that are not valid UTF-8.
    """
    validated_df = _read_validated_csv(
        Inputs(spark, data_dir), code_page, pad_short, guess_header
    )
    return _load_with_inferred_types(
        validated_df, warehouse, table, plain_columns, missing, dates=False
    )


def load_untyped_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "sheet",
    guess_header: bool = False,
    plain_columns: int = MAX_TOP_LEVEL_COLUMNS,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Load workbooks with no declared schema into one typed table per dataset.

    Columns are named and typed as in `load_untyped_csv`, and date cells become dates or timestamps.
    """
    records_df = xlsx.untyped_records(
        xlsx.sheet_rows(Inputs(spark, data_dir).files("workbooks"))
    )
    validated_df = _validate_records(_with_column_names(records_df, guess_header))
    return _load_with_inferred_types(
        validated_df, warehouse, table, plain_columns, missing, dates=True
    )


def csv_column_types(
    spark: SparkSession,
    data_dir: str,
    missing: Sequence[str] = (),
    code_page: str | None = None,
    pad_short: bool = False,
) -> DataFrame:
    """List each column of the untyped CSV exports with the type that a load would infer.

    Run this before loading to find empty columns and columns that a single mismatched value forces
    to string. `position` is the column's lowest zero-based index in any file.
    """
    validated_df = _read_validated_csv(Inputs(spark, data_dir), code_page, pad_short)
    columns_df = infer_columns(
        validated_df, col("dataset"), dates=False, missing=missing
    )
    return columns_df.withColumnRenamed("table_name", "dataset").drop("is_plain")


def csv_stray_values(
    spark: SparkSession,
    data_dir: str,
    code_page: str | None = None,
    pad_short: bool = False,
) -> DataFrame:
    """List the values that cause a numeric or boolean CSV column to be inferred as string.

    `usual_kind` is the type of more than half of the column's non-empty values. Each mismatched
    `text` is reported with its `occurrences` and the first file and row containing it, so it can
    be raised with the provider or passed to the load in `missing`.
    """
    validated_df = _read_validated_csv(Inputs(spark, data_dir), code_page, pad_short)
    return find_type_mismatches(
        accepted(validated_df), "dataset", ["file_id", "row_no"]
    )


def read_columns(warehouse: Warehouse, name: str, names: Sequence[str]) -> DataFrame:
    """Read the given columns, with inferred types, from a table published by an untyped load."""
    table_df = warehouse.read(name)
    load_name = warehouse.current(name).base.split(".")[1]
    columns_df = warehouse.read(_columns_table_name(load_name)).filter(
        col("table_name") == name.split(".")[1]
    )
    return select_columns(table_df, columns_df, names)
