"""Incremental updates to warehouse tables. Every operation is safe to retry after a failure."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.latest import first_per_key
from tallyhouse.session import changed_settings
from tallyhouse.sinks.layout import Layout
from tallyhouse.sinks.versions import Version, partition_values
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import folder_bytes

_RUN_COLUMN = "run"
_BATCH_COLUMN = "batch"

# Compaction is triggered when a table, or one of its partitions, has more folders than this.
MAX_FOLDERS = 16
# One task reads a bucket across all runs. The maximum bucket count is Spark's limit.
MAX_BUCKET_BYTES = 1024**3
_MAX_BUCKETS = 100_000
_SHUFFLE_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def runs_table_name(name: str) -> str:
    """Return the name of the backing table for the merged table `name`."""
    return f"{name}_runs"


def _write_run(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    layout: Layout,
    precedence: Sequence[str],
    replaced_runs: Sequence[int] = (),
) -> None:
    current = warehouse.current(name)
    run_id = current.notes["last_run"] + 1 if current else 0
    deduped_df = first_per_key(
        df, layout.keys, [desc_nulls_last(column) for column in precedence]
    )
    notes = {
        "last_run": run_id,
        "keys": list(layout.keys),
        "precedence": list(precedence),
    }
    run_df = deduped_df.withColumn(_RUN_COLUMN, lit(run_id).cast("bigint"))
    # Align the deduplication shuffle with the buckets, so each bucket is written as one file.
    settings = dict.fromkeys(
        _SHUFFLE_PARTITION_SETTINGS if layout.buckets else (), str(layout.buckets)
    )
    with changed_settings(df.sparkSession, settings):
        warehouse.replace_partitions(
            name, run_df, [_RUN_COLUMN], emptied=replaced_runs, layout=layout, **notes
        )


def _run_bytes(warehouse: Warehouse, version: Version) -> dict[int, int]:
    """Return the size in bytes of each run, oldest first."""
    base_path = warehouse.path(version.base)
    run_paths = {
        int(partition_values(f)[0]): f"{base_path}/{f}" for f in version.folders
    }
    return {
        run_id: folder_bytes(warehouse.spark, run_paths[run_id])
        for run_id in sorted(run_paths)
    }


def _merge_runs(
    warehouse: Warehouse, name: str, run_ids: Sequence[int], num_buckets: int
) -> None:
    version = warehouse.current(name)
    # Bucketing metadata is only available when reading through the catalog.
    stored_df = (
        warehouse.spark.table(warehouse.register(name))
        if num_buckets
        else warehouse.scan(version)
    )
    df = stored_df.filter(col(_RUN_COLUMN).isin(*run_ids)).drop(_RUN_COLUMN)
    notes = version.notes
    if num_buckets != version.buckets:
        df = df.repartition(num_buckets, *notes["keys"])
    _write_run(
        warehouse,
        name,
        df,
        Layout(notes["keys"], num_buckets),
        notes["precedence"],
        run_ids,
    )


def add_run(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    num_buckets: int = 0,
) -> None:
    """Deduplicate a batch by key, keeping the highest `precedence`, and append it as a new run.

    Runs are sorted by key. When there are too many, the newest ones are compacted. An older run is
    included only once the later runs add up to its size, so each row is rewritten a logarithmic
    number of times. `num_buckets` is the initial bucket count of a new table; a table that
    outgrows its buckets is rewritten with at least four times as many.
    """
    if current := warehouse.current(name):
        if current.notes["keys"] != list(keys):
            raise ValueError(
                f"{name} is merged by {current.notes['keys']}, not by {list(keys)}"
            )
        num_buckets = current.buckets
    _write_run(warehouse, name, batch_df, Layout(keys, num_buckets), precedence)
    bytes_by_run = _run_bytes(warehouse, warehouse.current(name))
    run_ids = list(bytes_by_run)
    sizes = list(bytes_by_run.values())
    if (
        num_buckets
        and sum(sizes) > num_buckets * MAX_BUCKET_BYTES
        and num_buckets < _MAX_BUCKETS
    ):
        _merge_runs(
            warehouse,
            name,
            run_ids,
            min(4 * sum(sizes) // MAX_BUCKET_BYTES, _MAX_BUCKETS),
        )
    elif len(run_ids) > MAX_FOLDERS:
        merge_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        _merge_runs(warehouse, name, run_ids[next(merge_starts, -2) :], num_buckets)


def _publish_merged_view(warehouse: Warehouse, name: str, settled: bool) -> None:
    """Publish a merged table's view. If `settled`, keys are unique and need no deduplication."""
    version = warehouse.current(runs_table_name(name))

    def format_columns(columns: Sequence[str], suffix: str = "") -> str:
        return ", ".join(
            quoted(c).replace("{", "{{").replace("}", "}}") + suffix for c in columns
        )

    source = f"{{{runs_table_name(name).split('.')[1]}}}"
    if not settled:
        order_by = format_columns(version.notes["precedence"], " DESC NULLS LAST")
        row_number = f"row_number() OVER (PARTITION BY {format_columns(version.notes['keys'])} ORDER BY {order_by})"
        source = f"(SELECT *, {row_number} AS _place FROM {source}) WHERE _place = 1"
    select_list = format_columns(
        [column for column in version.columns if column != _RUN_COLUMN]
    )
    warehouse.create_view(
        name, f"SELECT {select_list} FROM {source}", [runs_table_name(name)]
    )


def upsert(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    num_buckets: int | None = None,
) -> None:
    """Upsert a batch into a table, keeping the row with the highest `precedence` for each key.

    Nulls rank lowest in the precedence columns, and rows that tie must be exact duplicates. A
    late-arriving older row never replaces a newer one, replaying a batch is idempotent, and batch
    order does not matter.

    This is merge-on-read: existing rows are neither read nor rewritten. The batch is appended as a
    run, and `name` is a view that deduplicates the runs. All runs share the same bucketing, so
    reads need no shuffle and a key lookup opens one bucket. A new table gets `num_buckets`
    buckets, by default one per core.
    """
    is_new = warehouse.current(runs_table_name(name)) is None
    if not is_new:
        _publish_merged_view(warehouse, name, settled=False)
    num_buckets = num_buckets or warehouse.spark.sparkContext.defaultParallelism
    add_run(warehouse, runs_table_name(name), batch_df, keys, precedence, num_buckets)
    if is_new:
        _publish_merged_view(warehouse, name, settled=True)


def compact(warehouse: Warehouse, name: str) -> None:
    """Rewrite a merged table as a single run, so that reading it is a plain scan."""
    version = warehouse.current(runs_table_name(name))
    if len(version.folders) > 1:
        num_buckets = version.buckets or warehouse.spark.sparkContext.defaultParallelism
        _merge_runs(
            warehouse,
            runs_table_name(name),
            list(_run_bytes(warehouse, version)),
            num_buckets,
        )
    _publish_merged_view(warehouse, name, settled=True)


def append_batch(warehouse: Warehouse, name: str, df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table as one partition. Replaying the batch overwrites that partition."""
    batch_df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
    warehouse.replace_partitions(
        name, batch_df, [_BATCH_COLUMN], hidden=[_BATCH_COLUMN], emptied=[batch_id]
    )


def append_to_partitions(
    warehouse: Warehouse, name: str, df: DataFrame, partition_column: str
) -> None:
    """Append rows to the partitions of a state table that tolerates duplicates."""
    current = warehouse.current(name)
    staged = warehouse.stage(
        name, df.hint("rebalance", col(partition_column)), [partition_column]
    )
    folders = [*(current.folders if current else ()), *staged.folders]
    warehouse.publish(name, replace(staged, folders=folders))
    folder_counts = Counter(partition_values(folder)[0] for folder in folders)
    if fragmented := [
        value for value, count in folder_counts.items() if count > MAX_FOLDERS
    ]:
        compacted_df = warehouse.read(name, fragmented).hint(
            "rebalance", col(partition_column)
        )
        warehouse.replace_partitions(name, compacted_df, [partition_column])


def merge_into_summary(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Overwrite a summary table with `aggregate` applied to its rows plus a batch's changes.

    Intended for tables whose size does not grow with the input. The batch ID is committed together
    with the rows, so a replayed batch is not counted twice, and a stream that has lost its
    checkpoint fails before it can corrupt the table.
    """
    current = warehouse.current(name)
    last_batch_id = current.notes["batch_id"] if current else -1
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise ValueError(
            f"{name} is at batch {last_batch_id} and cannot take batch {batch_id}"
        )
    if batch_id == last_batch_id:
        # A streaming query only commits its state if the batch is fully consumed.
        changes_df.write.format("noop").mode("append").save()
        return
    combined_df = (
        warehouse.scan(current).unionByName(changes_df) if current else changes_df
    )
    warehouse.replace(name, aggregate(combined_df), batch_id=batch_id)
