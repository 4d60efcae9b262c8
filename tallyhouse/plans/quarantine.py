"""Reprocess quarantined rows under relaxed validation rules, without rereading the sources."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    get_json_object,
    lit,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from tallyhouse.operators.columns import Transform, with_pushdown_barrier, union_by_name
from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.rejects import REJECTION
from tallyhouse.plans import datasets
from tallyhouse.plans.manifest import SURROGATE_KEY_COLUMN, Dataset, standard_manifest
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.storing import LOOKUP_TABLES
from tallyhouse.session import changed_settings, run_concurrently
from tallyhouse.sinks.loading import (
    LOAD_SETTINGS,
    MATCHED,
    Target,
    read_dataset,
    read_rejected,
)
from tallyhouse.sinks.recovery import recover_rows
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import rejected_fields, typed_records
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

# Placeholders that providers use for missing numeric values.
NOT_AVAILABLE_MARKERS = ("n/a", "..")

# Rejection reasons that apply to a whole file or page rather than to a row.
_FILE_ERROR_PATTERN = "^(unsupported file type|unreadable |absent page)"


def _clear_rejection(rejects: DataFrame, condition: Column) -> DataFrame:
    return rejects.withColumn(
        REJECTION, when(condition, None).otherwise(col(REJECTION))
    )


def quakes_with_gaps(
    rejects: DataFrame, markers: Sequence[str] = NOT_AVAILABLE_MARKERS
) -> DataFrame:
    """Revalidate earthquake records, treating missing-value markers in numeric fields as null."""
    numeric_columns = {
        f.name for f in datasets.QUAKE_SCHEMA if isinstance(f.dataType, NumericType)
    }
    is_numeric = lit([name in numeric_columns for name in datasets.QUAKE_HEADER])

    def clear_marker(text: Column, index: Column) -> Column:
        return when(get(is_numeric, index) & text.isin(*markers), "").otherwise(text)

    fields = rejected_fields(col(f"{REJECTION}.record"), datasets.QUAKE_HEADER)
    records = rejects.select(
        "file_id",
        col(f"{REJECTION}.origin").alias("file_path"),
        col(f"{REJECTION}.record").alias("line"),
        with_pushdown_barrier(transform(fields, clear_marker)).alias("fields"),
    )
    return typed_records(records, datasets.QUAKE_SCHEMA, skipped_fields=1)


def figures_with_gaps(
    rejects: DataFrame, markers: Sequence[str] = NOT_AVAILABLE_MARKERS
) -> DataFrame:
    """Accept statistics rejected only for a missing-value marker, leaving their value null."""
    raw_value = get_json_object(f"{REJECTION}.record", "$.value")
    only_value_invalid = col(f"{REJECTION}.reason") == "invalid value"
    return _clear_rejection(rejects, only_value_invalid & raw_value.isin(*markers))


def rankings_with_long_names(rejects: DataFrame) -> DataFrame:
    """Accept ranking lines with a multi-word country name, such as Saudi Arabia."""
    return _clear_rejection(rejects, col(f"{REJECTION}.reason") == "line is multi_word")


RELAXED_RULES: Mapping[str, Transform] = {
    datasets.EARTHQUAKES.name: quakes_with_gaps,
    datasets.STATISTICS.name: figures_with_gaps,
    datasets.RANKINGS.name: rankings_with_long_names,
}


def replay_dataset(warehouse: Warehouse, dataset: Dataset, rule: Transform) -> int:
    """Recover rows that pass `rule`, adding country codes and keys as on load; return the count."""
    stored_df = read_dataset(warehouse, dataset.target)
    if stored_df is None:
        return 0

    def revalidate(rejects: DataFrame) -> DataFrame:
        validated = rule(rejects.drop("country_code", MATCHED, SURROGATE_KEY_COLUMN))
        if "country_code" not in stored_df.columns:
            return validated
        codes = CountryCodes(*map(warehouse.read, LOOKUP_TABLES))
        return codes.attach(validated, dataset.country, dataset.match, MATCHED)

    return recover_rows(warehouse, dataset.target, revalidate, dataset.key)


def replay_all(
    warehouse: Warehouse, rules: Mapping[str, Transform] = RELAXED_RULES
) -> dict[str, int]:
    """Apply each dataset's rule to its quarantine; return the recovered row count per dataset."""

    def replay(name: str) -> int:
        return replay_dataset(warehouse, standard_manifest().dataset(name), rules[name])

    with changed_settings(warehouse.spark, LOAD_SETTINGS):
        return dict(zip(rules, run_concurrently(warehouse.spark, replay, rules)))


def _get_reconciliation_counts(
    warehouse: Warehouse, targets: Sequence[Target]
) -> DataFrame:
    """Count each table's stored rows, rejected rows, rows with a country code and distinct IDs."""
    dfs = []
    for target in targets:
        stored_df, table_name = read_dataset(
            warehouse, target
        ), target.table_of_row().alias("table_name")
        count_columns = [
            name
            for name in ("country_code", SURROGATE_KEY_COLUMN)
            if name in stored_df.columns
        ]
        tables_df = warehouse.spark.range(1).select(
            explode(lit(target.tables)).alias("table_name")
        )
        dfs.append(
            tables_df.withColumn("keyed", lit(SURROGATE_KEY_COLUMN in count_columns))
        )
        dfs.append(
            stored_df.select(table_name, lit(True).alias("accepted"), *count_columns)
        )
        if (rejects := read_rejected(warehouse, target)) is not None:
            row_rejects = rejects.filter(
                ~col(f"{REJECTION}.reason").rlike(_FILE_ERROR_PATTERN)
            )
            dfs.append(row_rejects.select(table_name, lit(False).alias("accepted")))
    schema_template = warehouse.spark.sql(
        f"SELECT string(NULL) country_code, bigint(NULL) {SURROGATE_KEY_COLUMN} LIMIT 0"
    )
    return (
        union_by_name([*dfs, schema_template])
        .filter(
            col("table_name").isin(
                [name for target in targets for name in target.tables]
            )
        )
        .groupBy("table_name")
        .agg(
            count_if("accepted").alias("row_count"),
            count_if(~col("accepted")).alias("quarantined"),
            count("country_code").alias("coded_rows"),
            when(bool_or("keyed"), count_distinct(SURROGATE_KEY_COLUMN)).alias(
                "distinct_ids"
            ),
        )
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover quarantined earthquakes, statistics and rankings that pass the relaxed rules.

    The rules treat 'n/a' and '..' as missing numbers and allow multi-word countries in rankings.
    Each table is counted before the replay (step 0), after it (1), and after a second replay (2)
    that shows it is idempotent. Without a `warehouse`, these datasets are loaded first.
    """
    manifest = standard_manifest()
    selected_datasets = [manifest.dataset(name) for name in RELAXED_RULES]
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        refresh(
            warehouse,
            Inputs(spark, data_dir),
            replace(manifest, datasets=selected_datasets, views=()),
        )
    snapshots = []
    for step in range(3):
        if step:
            replay_all(warehouse)
        counts = _get_reconciliation_counts(
            warehouse, [dataset.target for dataset in selected_datasets]
        )
        snapshots.append(
            materialize(counts, "balance").select(lit(step).alias("step"), "*")
        )
    return union_by_name(snapshots)
