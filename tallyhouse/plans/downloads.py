"""Download indicators from the paginated API."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import now, unix_micros, xxhash64

from tallyhouse.functions.dates import utc_of_instant
from tallyhouse.sinks.warehouse import QUARANTINE, Warehouse
from tallyhouse.sources.service import Service, download, explode_observations

log = logging.getLogger(__name__)

INCOMPLETE_DOWNLOADS = f"{QUARANTINE}.downloads"


def fetch_complete_responses(
    warehouse: Warehouse, indicators: DataFrame, service: Service
) -> DataFrame:
    """Return all response pages for each `indicator_id` that downloads completely.

    Incomplete ids are recorded in `quarantine.downloads` with their failed pages and reasons.
    """
    result = download(indicators, service)
    if sample_failure := warehouse.replace(
        INCOMPLETE_DOWNLOADS, result.failures
    ).first():
        log.warning(
            "%s lists incomplete indicators: %s",
            INCOMPLETE_DOWNLOADS,
            sample_failure.asDict(),
        )
    return result.responses


def scan_indicators(
    warehouse: Warehouse, indicators: DataFrame, service: Service
) -> DataFrame:
    """Read deduplicated observations from the service using `fetch_complete_responses`."""
    return explode_observations(
        fetch_complete_responses(warehouse, indicators, service)
    )


def land_indicators(
    warehouse: Warehouse, indicators: DataFrame, service: Service, data_dir: str
) -> None:
    """Append complete responses to the feed's input table as a new fetch for the next refresh."""
    responses = fetch_complete_responses(
        warehouse, indicators.select("indicator_id"), service
    )
    fetch_id = unix_micros(now())
    responses.select(
        xxhash64(fetch_id, "indicator_id", "page").alias("response_id"),
        fetch_id.alias("fetch_id"),
        "indicator_id",
        utc_of_instant(now()).alias("fetched_at"),
        "body",
    ).write.parquet(f"{data_dir}/feed_responses.parquet", mode="append")
