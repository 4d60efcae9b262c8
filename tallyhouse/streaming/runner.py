"""Read a landing directory as a stream and run streaming jobs from their checkpoints."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import changed_settings
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import working_tables

BYTES_PER_BATCH = 64 * 1024**3
# Number of state store partitions, fixed when a query first starts. Defaults to one per core.
STATE_PARTITIONS_SETTING = "spark.tallyhouse.statePartitions"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_QUERY_START_LOCK = Lock()


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a landing directory, splitting any backlog into bounded batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def foreach_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows to `process_batch`.

    The checkpoint is stored under the path of `table`. A failed batch is replayed with the same ID,
    so `process_batch` must be idempotent. Its temporary tables are deleted after every batch.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        working_tables()(process_batch)
    )
    return writer.option("checkpointLocation", f"{warehouse.path(table)}/progress")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with its state in RocksDB rather than on the heap, since state never expires.

    A query copies the session config at startup, so the overrides are applied only while it starts.
    """
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    overrides = {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_SETTING, default_parallelism
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with _QUERY_START_LOCK, changed_settings(spark, overrides):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
