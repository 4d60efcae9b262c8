"""Write datasets to a live warehouse without breaking its views."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.operators.checks import require_key
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.numbering import with_unique_id
from tallyhouse.plans.datasets import COUNTRIES, COUNTRY_ALIASES
from tallyhouse.plans.manifest import (
    SURROGATE_KEY_COLUMN,
    Dataset,
    Manifest,
    standard_manifest,
)
from tallyhouse.session import changed_settings
from tallyhouse.sinks.loading import (
    LOAD_SETTINGS,
    MATCHED,
    Target,
    load_and_read,
    load_tables,
    read_dataset,
    read_rejected,
    stored_tables,
)
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs

LOOKUP_TABLES = (COUNTRIES.full_name, COUNTRY_ALIASES.full_name)


def load_country_codes(warehouse: Warehouse, inputs: Inputs) -> CountryCodes:
    """Load the country lookup from the warehouse, or from the inputs if either table is missing."""
    if all(map(warehouse.current, LOOKUP_TABLES)):
        return CountryCodes(*map(warehouse.read, LOOKUP_TABLES))
    return inputs.codes


def _add_codes_and_ids(
    dataset: Dataset, df: DataFrame, codes: CountryCodes | None
) -> DataFrame:
    if dataset.country:
        df = codes.attach(df, dataset.country, dataset.match, MATCHED)
    return with_unique_id(df, SURROGATE_KEY_COLUMN) if dataset.keyed else df


def reload_dataset(
    warehouse: Warehouse,
    inputs: Inputs,
    dataset: Dataset,
    codes: CountryCodes | None = None,
    skip_tables: Collection[str] = (),
) -> None:
    """Fully reload one dataset from all of its deliveries.

    Decoding, country code lookup and surrogate key generation run in the same pass as the write.
    Other datasets and the tables in `skip_tables` are left unchanged.
    """
    if dataset.country:
        codes = codes or load_country_codes(warehouse, inputs)
    df = _add_codes_and_ids(dataset, dataset.read_for_load(inputs), codes)
    load_tables(warehouse, dataset.target, df, dataset.key, skip_tables)


def store_delivery(
    warehouse: Warehouse | None,
    inputs: Inputs,
    target: Target,
    validated_df: DataFrame,
    retain_where: str | None = None,
) -> DataFrame:
    """Overwrite a dataset with validated rows and return the stored rows.

    Country codes and surrogate keys are added only if the existing dataset has them.

    A dataset may also contain rows from another delivery type. Existing rows and rejects that
    match the SQL predicate `retain_where` are preserved.
    """
    existing_df = read_dataset(warehouse, target) if warehouse else None
    if existing_df is None:
        return load_and_read(
            warehouse or Warehouse.scratch(inputs.spark), target, validated_df
        )
    dataset = standard_manifest().dataset(target.name)
    dataset = replace(
        dataset,
        country=dataset.country if "country_code" in existing_df.columns else None,
        keyed=dataset.keyed and SURROGATE_KEY_COLUMN in existing_df.columns,
    )
    if retain_where:
        previous_df = union_by_name(
            filter(None, [existing_df, read_rejected(warehouse, target)])
        )
        aligned_df = union_by_name(
            [
                previous_df.drop("country_code", MATCHED, SURROGATE_KEY_COLUMN),
                validated_df.limit(0),
            ]
        )
        validated_df = union_by_name([aligned_df.filter(retain_where), validated_df])
    codes = load_country_codes(warehouse, inputs) if dataset.country else None
    return load_and_read(
        warehouse, target, _add_codes_and_ids(dataset, validated_df, codes), dataset.key
    )


def add_surrogate_keys(warehouse: Warehouse, manifest: Manifest) -> None:
    """Add a verified unique `id` to the stored tables of the manifest's keyed datasets.

    Sources are not read, and all rows, columns and types are preserved. Existing ids are validated
    and left unchanged.
    """
    for dataset in (*manifest.lists, *manifest.datasets):
        tables = stored_tables(warehouse, dataset.target) if dataset.keyed else {}
        keyed_tables = [
            name
            for name, version in tables.items()
            if SURROGATE_KEY_COLUMN in version.columns
        ]
        with changed_settings(warehouse.spark, LOAD_SETTINGS):
            for name in keyed_tables:
                require_key(warehouse.scan(tables[name]), [SURROGATE_KEY_COLUMN])
        if len(keyed_tables) < len(tables):
            df = with_unique_id(
                read_dataset(warehouse, dataset.target), SURROGATE_KEY_COLUMN
            )
            load_tables(
                warehouse, dataset.target, df, SURROGATE_KEY_COLUMN, keyed_tables
            )
