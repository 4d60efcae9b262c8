"""Client for a paginated indicator service. Executors send requests; Spark parses the responses."""

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.sources.feed import observation_fields, parse_responses
from tallyhouse.storage import materialize


@dataclass(frozen=True)
class Service:
    """Connection settings for the indicator service.

    `template` is a URL with `{indicator_id}` and `{page}` placeholders. It can use HTTP(S) or any
    file system that the executors can read. `connections` limits concurrent requests.
    """

    template: str
    connections: int | None = None
    attempts: int = 3
    timeout_seconds: float = 60.0

    def address(self, indicator_id: str, page: int) -> str:
        return self.template.format(
            indicator_id=quote(indicator_id, safe=""), page=page
        )


@dataclass(frozen=True)
class Download:
    """Download result: `responses` for fully fetched indicators and `failures` for failed pages."""

    responses: DataFrame
    failures: DataFrame


def locate_file(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL or absolute path to a file system and path, for use inside a Python task."""
    if local_match := re.fullmatch(r"(?:file:/*)?(/.*)", url):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", url).replace("%", "%25"))


def _read_url(url: str, timeout_seconds: float) -> bytes:
    if url.startswith(("http://", "https://")):
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.read()
    filesystem, path = locate_file(url)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
    return not isinstance(error, FileNotFoundError)


def fetch_page(
    service: Service, indicator_id: str, page: int
) -> tuple[str | None, str | None]:
    """Return (body, error) for one page, retrying transient errors with exponential backoff."""
    url = service.address(indicator_id, page)
    for attempt in range(1, service.attempts + 1):
        try:
            return (
                _read_url(url, service.timeout_seconds).decode("utf-8-sig", "replace"),
                None,
            )
        except (OSError, HTTPException) as error:
            if attempt == service.attempts or not _is_retryable(error):
                return None, str(error)
            time.sleep(2**attempt)
    return None, "not requested"


def _request_batches(
    batches: Iterator[pa.RecordBatch], service: Service
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, request in enumerate(
            batch.select(["indicator_id", "page"]).to_pylist()
        ):
            body, error = (
                pa.array([text], pa.string()) for text in fetch_page(service, **request)
            )
            yield batch.slice(index, 1).append_column("body", body).append_column(
                "error", error
            )


def _fetch(requests: DataFrame, service: Service) -> DataFrame:
    """Send the requests and materialize the responses so that later steps do not refetch them."""
    connections = (
        service.connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType(
        [*requests.schema, *StructType.fromDDL("body string, error string")]
    )
    responses = requests.repartition(connections, "indicator_id", "page").mapInArrow(
        partial(_request_batches, service=service), schema
    )
    parsed_df = parse_responses(
        responses.withColumnRenamed("page", "requested")
    ).withColumns(
        {
            "page": col("requested"),
            "error": coalesce("error", when(~col("usable"), "unusable response")),
        }
    )
    return materialize(parsed_df.select(*schema.names, "pages"), "responses")


def download(indicators: DataFrame, service: Service) -> Download:
    """Fetch page 1 of each `indicator_id`, then all pages up to its highest reported page count.

    Later pages are distributed individually across tasks to avoid skew from large indicators.
    Any other columns of `indicators` are passed through.
    """
    keys = indicators.columns
    responses = _fetch(indicators.distinct().withColumn("page", lit(1)), service)
    while True:
        progress = responses.groupBy(*keys).agg(
            F.max("page").alias("fetched"),
            F.max("pages").try_cast("int").alias("announced"),
        )
        pending_df = progress.filter(col("announced") > col("fetched"))
        if pending_df.isEmpty():
            break
        pages = explode(sequence(col("fetched") + 1, "announced")).alias("page")
        responses = responses.unionByName(
            _fetch(pending_df.select(*keys, pages), service)
        )
    failures = responses.filter(col("error").isNotNull()).select(*keys, "page", "error")
    complete_df = responses.join(failures, "indicator_id", "left_anti")
    return Download(complete_df.select(*keys, "page", "body"), failures)


def explode_observations(responses: DataFrame) -> DataFrame:
    """Explode each `body` into unvalidated observations with their 1-based `position` in the page."""
    observations = posexplode("observations").alias("position", "observation")
    fields = observation_fields(col("observation"))
    value = fields.pop("number").try_cast("double")
    return (
        parse_responses(
            responses.select(struct("*").dropFields("body").alias("request"), "body")
        )
        .select("request.*", observations)
        .withColumns({"position": col("position") + 1, **fields, "value": value})
        .drop("observation")
    )
