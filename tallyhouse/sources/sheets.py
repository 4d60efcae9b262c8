"""Parsing of online spreadsheet ranges in JSON: `{"range": ..., "values": [[cell, ...], ...]}`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, when

from tallyhouse.functions.documents import (
    document_field,
    exceeds_variant_limits,
    parse_document,
    parse_json_as,
)
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.grids import explode_grid_rows, cells_to_columns, skip_banner
from tallyhouse.operators.rejects import rejection

PAYLOAD_SCHEMA = "struct<values: array<array<string>>>"


@dataclass(frozen=True)
class SheetLayout:
    """Position and column names of a table within a spreadsheet range."""

    range_name: str
    columns: tuple[str, ...]
    banner_rows: int
    margin_columns: int = 1


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add a `grid` column: null if the body is not a JSON object, empty if `values` is missing."""
    body, document = col("body"), col("_document")
    payload = when(
        exceeds_variant_limits(body, document) & body.rlike(r"\A\s*\{"),
        parse_json_as(body, PAYLOAD_SCHEMA),
    ).otherwise(document_field(document, "", PAYLOAD_SCHEMA))
    grid = when(col("_payload").isNotNull(), coalesce("_payload.values", array()))
    return (
        payloads.withColumn("_document", parse_document(body))
        .withColumn("_payload", with_pushdown_barrier(payload))
        .withColumn("grid", grid)
        .drop("_document", "_payload")
    )


def sheet_table(payloads: DataFrame, layout: SheetLayout) -> DataFrame:
    """Extract the table in the layout's range as strings, marking invalid payloads as rejected."""
    is_invalid = col("grid").isNull()
    # Give each invalid payload one empty row below the banner to hold its rejection.
    placeholder_grid = array_repeat(array(), layout.banner_rows + 1)
    grids = parse_payloads(
        payloads.filter(col("range_name") == layout.range_name)
    ).select(
        "payload_id",
        coalesce("grid", placeholder_grid).alias("grid"),
        rejection(when(is_invalid, "invalid payload"), col("payload_id"), col("body")),
    )
    table_rows = skip_banner(
        explode_grid_rows(grids), layout.banner_rows, layout.margin_columns
    )
    return cells_to_columns(table_rows, layout.columns)
