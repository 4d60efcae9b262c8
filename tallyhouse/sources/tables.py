"""Schemas and readers for the warehouse's raw inputs."""

from collections.abc import Callable, Mapping
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import Transform, apply_steps, conform_to_schema
from tallyhouse.operators.countries import CountryCodes, country_dimension
from tallyhouse.sources.landing import LANDING_READERS
from tallyhouse.storage import exists

Reader = Callable[[SparkSession], DataFrame]

# The incident sheet is omitted. It is read with its source schema because its load must detect
# schema drift (reordered or missing columns).
SCHEMAS = {
    "countries": (
        "id bigint, iso string, name string, nicename string, iso3 string, numcode smallint,"
        " phonecode int"
    ),
    "country_aliases": "canonical_name string, alias_name string",
    "mart_indicators": "dataset string, indicator string",
    "crime_stats": (
        "dataset string, iso3_code string, country string, indicator string, dimension string,"
        " category string, sex string, year bigint, measurement string, value double,"
        " received_at timestamp_ntz"
    ),
    "workbooks": "file_id bigint, file_path string, dataset string, content binary",
    "report_files": (
        "file_id bigint, file_path string, edition int, table_pages array<int>, content binary"
    ),
    "report_pages": (
        "report_id bigint, index_name string, edition int, page_no int, page_text string"
    ),
    "feed_responses": (
        "response_id bigint, fetch_id bigint, indicator_id string, fetched_at timestamp_ntz,"
        " body string"
    ),
    "cube_blocks": (
        "block_id bigint, dataset string, exported_at timestamp_ntz, dims array<string>,"
        " headers array<array<string>>, date_labels array<string>, cells array<array<double>>"
    ),
    "sheet_payloads": (
        "payload_id bigint, spreadsheet string, range_name string, fetched_at timestamp_ntz,"
        " body string"
    ),
    "quake_files": "file_id bigint, file_path string, landed_at timestamp_ntz, csv_text string",
    "csv_files": "file_id bigint, file_path string, dataset string, csv_text string",
    "layout_reports": "file_id bigint, file_path string, edition int, content binary",
    "provider_series": (
        "source string, indicator string, measure string, country string, year bigint, value double"
    ),
}


class Inputs:
    """Provides access by name to the raw inputs under a root folder.

    An input is either a Parquet table `<name>.parquet`, with one whole file per row for file-based
    inputs, or a folder `<name>/` of raw files. Folders use the layout described in
    `sources.landing`, or hold CSV with a header for plain tables. `readers` overrides how
    individual inputs are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        readers: Mapping[str, Reader] | None = None,
    ):
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._readers = readers or {}
        self._table_steps: tuple[Transform, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._readers:
            return self._readers[name](self.spark)
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        folder = self.loose_folder(name)
        if not folder:
            return apply_steps(
                reader.parquet(self._table_path(name)), self._table_steps
            )
        if name not in LANDING_READERS:
            return reader.csv(
                folder, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
            )
        return conform_to_schema(
            LANDING_READERS[name](self.spark, folder), StructType.fromDDL(SCHEMAS[name])
        )

    def __contains__(self, name: str) -> bool:
        """Return whether an input is available from a custom reader, a table or a folder."""
        has_reader_or_table = name in self._readers or exists(
            self.spark, self._table_path(name)
        )
        return has_reader_or_table or bool(self.loose_folder(name))

    def with_table_step(self, step: Transform) -> Self:
        """Return a copy that also applies `step` when reading the folder's Parquet tables."""
        clone = copy(self)
        clone._table_steps = (*self._table_steps, step)
        return clone

    def loose_folder(self, name: str) -> str | None:
        """Return an input's folder of raw files, or None if it is not read from raw files."""
        folder = f"{self._folder}/{name}"
        if (
            name in self._readers
            or name not in SCHEMAS
            or not exists(self.spark, folder)
        ):
            return None
        return None if exists(self.spark, self._table_path(name)) else folder

    def files(self, name: str) -> DataFrame:
        """Read an input with one file, response or block per row, repartitioned across all cores.

        Spark splits scans by size, but a few compressed megabytes of this data take seconds to
        decode. The shuffle is skipped if the scan already has at least one partition per core.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        if name in self._readers or df.rdd.getNumPartitions() >= parallelism:
            return df
        return df.repartition(parallelism, df.columns[0])

    @cached_property
    def codes(self) -> CountryCodes:
        return CountryCodes(
            country_dimension(self["countries"]), self["country_aliases"]
        )

    def _table_path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
