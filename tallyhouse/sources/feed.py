"""Parsing of paginated indicator service responses: `[{paging}, [observation, ...]]`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    to_json,
    transform,
    when,
)

from tallyhouse.functions.dates import parse_year
from tallyhouse.functions.documents import (
    extract_field_text,
    document_field,
    array_elements_as_json,
    exceeds_variant_limits,
    extract_number_text,
    parse_document,
    parse_json_as,
    quote_json_numbers,
    unquote_json_numbers,
)
from tallyhouse.functions.numbers import parse_reading
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.rejects import rejection
from tallyhouse.storage import materialize

OBSERVATION_SCHEMA = """struct<
    indicator: struct<value: string>,
    country: struct<value: string>,
    date: string,
    value: string
>"""

DOWNLOAD_KEY = ("fetch_id", "indicator_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add `usable` and, for usable responses, their `page`, `pages` and `observations`.

    A response is usable if its body is valid JSON whose second element is an array. Values keep
    full precision regardless of body size. For duplicate keys, the last value is used.
    """
    body = quote_json_numbers(col("body"), "value")
    document = col("_document")
    items = col("_items")
    raw_observations = col("_listed")

    def get_paging_field(name: str) -> Column:
        fallback = parse_json_as(get(items, 0), f"{name} string")[name].try_cast(
            "bigint"
        )
        value = coalesce(document_field(document, f"[0].{name}", "bigint"), fallback)
        return when(col("usable"), value)

    def parse_observation(item: Column) -> Column:
        return when(item.startswith("{"), parse_json_as(item, OBSERVATION_SCHEMA))

    observations = coalesce(
        document_field(document, "[1]", f"array<{OBSERVATION_SCHEMA}>"),
        transform(raw_observations, parse_observation),
    )
    fallback_items = when(
        exceeds_variant_limits(body, document), array_elements_as_json(body)
    )
    is_usable = (
        document_field(document, "[1]", "array<boolean>").isNotNull()
        | raw_observations.isNotNull()
    )
    return (
        responses.withColumn("_document", with_pushdown_barrier(parse_document(body)))
        .withColumn("_items", with_pushdown_barrier(fallback_items))
        .withColumn(
            "_listed", with_pushdown_barrier(array_elements_as_json(get(items, 1)))
        )
        .withColumn("usable", is_usable)
        .withColumns(
            {"page": get_paging_field("page"), "pages": get_paging_field("pages")}
        )
        .withColumn("observations", observations)
        .drop("_document", "_items", "_listed")
    )


def observation_fields(observation: Column) -> dict[str, Column]:
    """Flatten an observation to strings; `number` is null unless the value is a JSON number."""
    return {
        "metric": extract_field_text(observation["indicator"]["value"]),
        "country": extract_field_text(observation["country"]["value"]),
        "date_label": observation["date"],
        "number": extract_number_text(observation["value"]),
    }


def yearly_observations(responses: DataFrame) -> DataFrame:
    """Return one row per observation, marking unusable responses and non-year dates as rejected."""
    observations = (
        parse_responses(responses)
        .withColumn("body", when(~col("usable"), col("body")))
        .withColumn("observation", explode(coalesce("observations", array(lit(None)))))
        .withColumns(observation_fields(col("observation")))
        .withColumn("year", parse_year(col("date_label")))
    )
    reject_reason = when(~col("usable"), "unusable response").when(
        col("date_label").isNotNull() & col("year").isNull(), "date is not a year"
    )
    raw_record = coalesce("body", unquote_json_numbers(to_json("observation")))
    return observations.select(
        "response_id",
        "metric",
        "country",
        "year",
        parse_reading(col("number")).alias("value"),
        "fetched_at",
        rejection(reject_reason, col("response_id"), raw_record),
    )


def paging_audit(responses: DataFrame) -> DataFrame:
    """Summarize each download's response counts, expected and received pages, and completeness."""
    page_stats = (
        parse_responses(responses)
        .groupBy(*DOWNLOAD_KEY, "page")
        .agg(
            count("*").alias("responses"),
            count_if("usable").alias("usable"),
            F.max("pages").alias("pages"),
        )
    )
    aggregates = {"pages_expected": (F.max, col("pages"))}
    expected = col("pages_expected")
    received = count_if(col("page").between(1, expected))
    return (
        with_group_aggregates(
            materialize(page_stats, "pages"), DOWNLOAD_KEY, aggregates, ["page"]
        )
        .groupBy(*DOWNLOAD_KEY, "pages_expected")
        .agg(
            F.sum("responses").alias("responses"),
            (F.sum("responses") - F.sum("usable")).alias("failed_responses"),
            received.alias("pages_received"),
            (F.sum("usable") - received).alias("surplus_responses"),
            (expected.eqNullSafe(received) & (received > 0)).alias("complete"),
        )
        .select(
            *DOWNLOAD_KEY,
            "responses",
            "failed_responses",
            "pages_expected",
            "pages_received",
            "surplus_responses",
            "complete",
        )
    )
