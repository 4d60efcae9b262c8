"""Load validated rows into a dataset's tables and its quarantine table in a single write."""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    least,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BinaryType, StringType

from tallyhouse.functions.sql import quoted
from tallyhouse.functions.text import as_identifier
from tallyhouse.operators.checks import ConstraintViolation, Rule
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.rejects import REJECTION, REJECTION_FIELDS
from tallyhouse.session import changed_settings
from tallyhouse.sinks.layout import Layout
from tallyhouse.sinks.versions import Version
from tallyhouse.sinks.warehouse import EXTERNAL, QUARANTINE, Warehouse

log = logging.getLogger(__name__)

# Country matching may add this flag column; it is counted but not published.
MATCHED = "country_matched"
_TABLE_COLUMN = "target_table"
_REJECTED = "rejected"
# Column names reserved for internal use when writing a table.
RESERVED_COLUMNS = (REJECTION, MATCHED, _TABLE_COLUMN, "write")

LOAD_SETTINGS = {
    # Keep one writer open per table so that tasks need not sort rows by table before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Each task sorts its entire input (by country to write, by key to validate), and during the
    # sort rows take dozens of times their on-disk size.
    "spark.sql.files.maxPartitionBytes": "16m",
}

BYTES_PER_TASK_SETTING = "spark.tallyhouse.bytesPerTask"
BYTES_PER_TASK = 256 * 1024 * 1024
# Maximum number of tasks that read the same row group, to limit read amplification.
_MAX_SPLITS = 8
# Binary columns hold compressed files, such as workbooks, which expand by about this factor.
_DECOMPRESSION_FACTOR = 10


@dataclass(frozen=True)
class Target:
    """Configuration for a dataset's output tables.

    With `split_by`, each value of that column gets a table `<name>_<value>`; tables for the
    `expected` values are created even if empty. `renames` holds per-table column renames. A table
    excludes the columns listed for it in `omitted`, and any `optional` column that is all null.
    The whole load fails if a table violates one of the `rules`, or if the integer column `key` is
    not a valid primary key. Files are sorted by the `cluster_by` column, so that filters on it
    skip most row groups and pages.
    """

    name: str
    namespace: str = EXTERNAL
    split_by: str | None = None
    expected: tuple[str, ...] = ()
    renames: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    omitted: Mapping[str, Collection[str]] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    key: str | None = None
    cluster_by: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def tables(self) -> list[str]:
        return (
            [f"{self.name}_{value}" for value in self.expected]
            if self.split_by
            else [self.name]
        )

    @property
    def full_names(self) -> list[str]:
        return [f"{self.namespace}.{table}" for table in self.tables]

    def table_of_row(self) -> Column:
        if not self.split_by:
            return lit(self.name)
        value = col(self.split_by).cast("string")
        suffix = when(value.isin(*self.expected), value).otherwise(as_identifier(value))
        return concat_ws("_", lit(self.name), suffix)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, excluding the elements of nested columns."""
    factors = {StringType: 1, BinaryType: _DECOMPRESSION_FACTOR}
    size_exprs = [
        f"{factor}L * coalesce(octet_length({quoted(column.name)}), 0)"
        for column in rows.schema
        if (factor := factors.get(type(column.dataType)))
    ]
    return expr(" + ".join([f"{8 * len(rows.columns) + 8}L", *size_exprs]))


def in_small_tasks(rows: DataFrame) -> DataFrame:
    """Split a Parquet scan into tasks small enough for a load to sort, regardless of compression.

    Spark assigns each row group to one task, whatever its size. If it is too large, several tasks
    each read the group and keep a subset of its rows, which uses no extra disk. Groups that would
    need too many splits are shuffled instead. Measuring the row sizes takes one extra scan.
    """
    spark = rows.sparkSession
    limit = int(spark.conf.get(BYTES_PER_TASK_SETTING, str(BYTES_PER_TASK)))
    sizes_df = rows.groupBy(spark_partition_id()).agg(
        F.sum(_estimate_row_bytes(rows)).alias("bytes")
    )
    with changed_settings(spark, LOAD_SETTINGS):
        total_bytes, max_bytes = sizes_df.agg(F.sum("bytes"), F.max("bytes")).first()
    num_splits = math.ceil((max_bytes or 0) / limit)
    if num_splits <= 1:
        return rows
    if num_splits > _MAX_SPLITS:
        return rows.repartition(math.ceil(total_bytes / limit))
    row_index = rows.metadataColumn("_metadata")["row_index"]
    return union_by_name(
        rows.filter(row_index % num_splits == split) for split in range(num_splits)
    )


def stage_tables(
    warehouse: Warehouse,
    target: Target,
    validated_df: DataFrame,
    key: str | None = None,
) -> dict[str, Version]:
    """Stage the target's tables, plus `quarantine.<name>` if the input has a rejection column.

    The written files are read back and validated, which yields each table's `notes`: `row_count`,
    `matched_rows` and `status` ('failed' for an empty table). `key` overrides `target.key`.
    Returns the versions keyed by qualified table name, for use with `publish_tables`.
    """
    table_col = target.table_of_row()
    key = key or target.key
    if REJECTION in validated_df.columns:
        table_col = when(col(REJECTION).isNull(), table_col).otherwise(_REJECTED)
    routed_df = validated_df.withColumn(_TABLE_COLUMN, table_col)
    layout = Layout([target.cluster_by] if target.cluster_by else [])
    with changed_settings(validated_df.sparkSession, LOAD_SETTINGS):
        staged = warehouse.stage(
            target.full_name, routed_df, [_TABLE_COLUMN], layout=layout
        )
        table_counts = _collect_table_counts(warehouse.scan(staged), target, key)
        versions = {}

    if REJECTION in validated_df.columns:
        rejection_columns = {
            field_name: f"{REJECTION}.{field_name}" for field_name in REJECTION_FIELDS
        }
        rejected_count = table_counts.pop(_REJECTED, Counter())["row_count"]
        quarantine_version = staged.as_table(
            _REJECTED, rejection_columns, row_count=rejected_count
        )
        versions[f"{QUARANTINE}.{target.name}"] = quarantine_version
    for name in dict.fromkeys([*target.tables, *table_counts]):
        counts = table_counts[name]
        violations = [
            f"{r.name} on {r.column} ({counts[r]} rows)"
            for r in target.rules
            if counts[r]
        ]
        if violations:
            raise ConstraintViolation(
                f"{name} breaks the rules {', '.join(violations)}"
            )
        if key and counts["keys"] != counts["row_count"]:
            raise ConstraintViolation(f"{key} is not a primary key of {name}")
        versions[f"{target.namespace}.{name}"] = _build_table_version(
            staged, target, name, counts
        )
    return versions


def publish_tables(warehouse: Warehouse, versions: Mapping[str, Version]) -> None:
    for name, version in versions.items():
        warehouse.publish(name, version)
        if version.notes.get("status") == "failed":
            log.error("%s: load failed, the table is empty", name)
        else:
            log.info("%s: %s", name, version.notes)


def load_tables(
    warehouse: Warehouse,
    target: Target,
    validated_df: DataFrame,
    key: str | None = None,
    skip_tables: Collection[str] = (),
) -> dict[str, Version]:
    """Stage the tables, publish all but `skip_tables`, and return those by unqualified name."""
    prefix = f"{target.namespace}."
    staged = stage_tables(warehouse, target, validated_df, key)
    versions = {
        name: staged[name]
        for name in staged
        if name.removeprefix(prefix) not in skip_tables
    }
    publish_tables(warehouse, versions)
    return {
        n.removeprefix(prefix): versions[n] for n in versions if n.startswith(prefix)
    }


def load_and_read(
    warehouse: Warehouse,
    target: Target,
    validated_df: DataFrame,
    key: str | None = None,
) -> DataFrame:
    """Like `load_tables`, but return all published rows with the dataset's common column names."""
    versions = load_tables(warehouse, target, validated_df, key)
    empty_df = validated_df.drop(REJECTION, MATCHED).limit(0)
    return union_by_name(
        [empty_df, *_scan_with_common_names(warehouse, target, versions)]
    )


def stored_tables(warehouse: Warehouse, target: Target) -> dict[str, Version]:
    """Return every published table loaded for the target, expected or not, by unqualified name."""
    names = (
        warehouse.names(f"{target.full_name}_*")
        if target.split_by
        else [target.full_name]
    )
    versions = {name.split(".")[1]: warehouse.current(name) for name in names}
    return {name: v for name, v in versions.items() if v and v.base == target.full_name}


def read_dataset(warehouse: Warehouse, target: Target) -> DataFrame | None:
    """Union the target's tables using its common column names, or return None if it has none."""
    versions = stored_tables(warehouse, target)
    # Put the widest table first to preserve column order.
    widest_first = dict(
        sorted(versions.items(), key=lambda item: -len(item[1].columns))
    )
    return (
        union_by_name(_scan_with_common_names(warehouse, target, widest_first))
        if versions
        else None
    )


def read_rejected(warehouse: Warehouse, target: Target) -> DataFrame | None:
    """Return the quarantined rows with all stored columns, or None if no quarantine exists."""
    version = warehouse.current(f"{QUARANTINE}.{target.name}")
    if version is None:
        return None
    stored_columns = [column["name"] for column in version.schema["fields"]]
    return warehouse.scan(
        replace(version, columns={name: quoted(name) for name in stored_columns})
    )


def _scan_with_common_names(
    warehouse: Warehouse, target: Target, versions: Mapping[str, Version]
) -> Iterator[DataFrame]:
    for table, version in versions.items():
        inverse_renames = {
            alias: name for name, alias in target.renames.get(table, {}).items()
        }
        yield warehouse.scan(version).withColumnsRenamed(inverse_renames)


def _collect_table_counts(
    df: DataFrame, target: Target, key: str | None
) -> dict[str, Counter]:
    """Collect the counts for each written table in a single scan of a few narrow columns."""
    aggs = {"row_count": count("*")}
    aggs |= {
        f"{c}_values": count(quoted(c)) for c in target.optional if c in df.columns
    }
    aggs |= {rule: count_if(rule.broken()) for rule in target.rules}
    if MATCHED in df.columns:
        aggs["matched_rows"] = count_if(MATCHED)
    if key:
        # Count distinct keys with bitmaps, so only one bit per row is shuffled.
        distinct_count = bitmap_count(bitmap_construct_agg(bitmap_bit_position(key)))
        aggs["keys"] = least(distinct_count, count(key))
        by_bucket = df.groupBy(_TABLE_COLUMN, bitmap_bucket_number(key))
        df = by_bucket.agg(array(*aggs.values()).alias("counts"))
        aggs = {name: F.sum(col("counts")[i]) for i, name in enumerate(aggs)}
    results = df.groupBy(_TABLE_COLUMN).agg(array(*aggs.values())).collect()
    return defaultdict(
        Counter, {name: Counter(dict(zip(aggs, counts))) for name, counts in results}
    )


def _build_table_version(
    staged: Version, target: Target, name: str, counts: Counter
) -> Version:
    excluded = [column for column in target.optional if not counts[f"{column}_values"]]
    excluded += target.omitted.get(name, ())
    visible = [
        c
        for c in staged.columns
        if c not in (REJECTION, MATCHED, _TABLE_COLUMN, *excluded)
    ]
    notes = {
        "row_count": counts["row_count"],
        "status": "ok" if counts["row_count"] else "failed",
    }
    if MATCHED in staged.columns:
        notes["matched_rows"] = counts["matched_rows"]
    renames = target.renames.get(name, {})
    return staged.as_table(
        name, {renames.get(c, c): quoted(c) for c in visible}, **notes
    )
