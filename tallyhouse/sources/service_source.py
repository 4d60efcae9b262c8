"""Spark data source for the paginated indicator service, with filter pushdown.

    pages = read_service(spark, service, ids, "indicator_id LIKE 'SEC.%'")

`register_service_source` also exposes it as the `indicator_service` format. Its options are the
fields of `Service` plus `ids`, a JSON list of the available indicators. Spark 4.1 reuses the last
pushed filters of a loaded Python source for all later scans, which would then miss rows. Filters
therefore only prune requests with the `single_scan` option, which `read_service` sets.

A single task fetches all pages of an indicator. To fetch a whole table of IDs, with the pages of
large indicators distributed across tasks, use `service.download`.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.service import Service, fetch_page
from tallyhouse.storage import materialize

FORMAT = "indicator_service"

_PAGE_SCHEMA = pa.schema(
    {"indicator_id": "string", "page": "int32", "body": "string", "error": "string"}
)
_OPTION_TYPES = {
    "template": str,
    "connections": int,
    "attempts": int,
    "timeout_seconds": float,
}
_COMPARISONS = {
    api.EqualTo: lambda actual, value: actual == value,
    api.EqualNullSafe: lambda actual, value: actual == value,
    api.In: lambda actual, values: actual in values,
    api.LessThan: lambda actual, value: actual < value,
    api.LessThanOrEqual: lambda actual, value: actual <= value,
    api.GreaterThan: lambda actual, value: actual > value,
    api.GreaterThanOrEqual: lambda actual, value: actual >= value,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: lambda actual, value: value in actual,
}


def _filter_to_predicate(pushed_filter: api.Filter, column: str) -> Callable | None:
    """Convert a filter on `column` to a predicate; return None if unsupported or on another column."""
    if isinstance(pushed_filter, api.Not):
        child_predicate = _filter_to_predicate(pushed_filter.child, column)
        return child_predicate and (lambda actual: not child_predicate(actual))
    if type(pushed_filter) in _COMPARISONS and tuple(pushed_filter.attribute) == (
        column,
    ):
        return lambda actual: _COMPARISONS[type(pushed_filter)](
            actual, pushed_filter.value
        )
    return None


def parse_page_count(body: str) -> int | None:
    """Return a response's page count (1 if not reported), or None if the response is unusable."""
    try:
        envelope = json.loads(body, parse_int=str, parse_float=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    match envelope:
        case [{"pages": str(pages)}, list(), *_] if pages.partition(".")[0].isdecimal():
            return int(pages.partition(".")[0])
        case [_, list(), *_]:
            return 1
    return None


class _PageReader(api.DataSourceReader):
    def __init__(self, service: Service, ids: Sequence[str], single_scan: bool):
        self._service = service
        self._ids = list(dict.fromkeys(ids))
        self._single_scan = single_scan
        self._page_tests: list[Callable] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Prune requests using the pushed filters. Spark still applies every filter after the scan."""
        for pushed_filter in filters if self._single_scan else ():
            if predicate := _filter_to_predicate(pushed_filter, "indicator_id"):
                self._ids = list(filter(predicate, self._ids))
            elif predicate := _filter_to_predicate(pushed_filter, "page"):
                self._page_tests.append(predicate)
        return filters

    def partitions(self) -> list[api.InputPartition]:
        num_partitions = (
            min(len(self._ids), self._service.connections or len(self._ids)) or 1
        )
        return [
            api.InputPartition(self._ids[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        for indicator_id in partition.value:
            for page in self._pages_of(indicator_id):
                yield pa.record_batch(
                    [[value] for value in (indicator_id, *page)], _PAGE_SCHEMA
                )

    def _pages_of(
        self, indicator_id: str
    ) -> Iterator[tuple[int, str | None, str | None]]:
        """Yield (page, body, error) tuples. Page 1 is always fetched to get the page count."""
        page, last_page = 0, 1
        while (page := page + 1) <= last_page:
            if page == 1 or all(predicate(page) for predicate in self._page_tests):
                body, error = fetch_page(self._service, indicator_id, page)
                page_count = None if error else parse_page_count(body)
                yield page, body, error or (
                    "unusable response" if page_count is None else None
                )
                last_page = max(last_page, page_count or 0)


class ServiceSource(api.DataSource):
    """Data source with one (indicator_id, page, body, error) row per page.

    `error` holds the failure reason for an unusable page.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(_PAGE_SCHEMA)

    def reader(self, schema: StructType) -> api.DataSourceReader:
        names = [name for name in _OPTION_TYPES if name in self.options]
        settings = {name: _OPTION_TYPES[name](self.options[name]) for name in names}
        single_scan = self.options.get("single_scan", "").lower() == "true"
        return _PageReader(
            Service(**settings), json.loads(self.options["ids"]), single_scan
        )


def register_service_source(spark: SparkSession) -> None:
    """Register the data source and enable filter pushdown for the session's Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ServiceSource)


def read_service(
    spark: SparkSession,
    service: Service,
    ids: Sequence[str],
    condition: Column | str = "true",
) -> DataFrame:
    """Fetch and materialize the pages matching `condition`; `explode_observations` flattens them."""
    register_service_source(spark)
    settings = {
        name: value for name, value in asdict(service).items() if value is not None
    }
    reader = spark.read.format(FORMAT).options(ids=json.dumps(list(ids)), **settings)
    return materialize(reader.load(single_scan=True).where(condition), "responses")
