"""Register warehouse tables and views in the Spark catalog for SQL clients."""

from threading import RLock

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal, quoted
from tallyhouse.sinks.versions import Version, partition_values
from tallyhouse.storage import make_folder, unique_name

_WRITE_COLUMN = "write"


class Catalog:
    """Maps namespaces to databases, and each table to a view over its version's external table.

    Repointing a view is an atomic catalog operation, so clients see either the old version or
    the new one. Dropping an external table does not delete its data files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._lock = RLock()
        self._databases: set[str] = set()
        self._shown: dict[str, str] = {}

    def database(self, namespace: str) -> str:
        """Return the quoted database name for a namespace, creating the database if needed."""
        database = quoted(self._prefix + namespace)
        with self._lock:
            if database not in self._databases:
                location = literal(f"{self._root}/{namespace}")
                self._spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )
                self._databases.add(database)
        return database

    def name_of(self, name: str) -> str:
        namespace, table_name = name.split(".")
        return f"{self.database(namespace)}.{quoted(table_name)}"

    def show_table(self, name: str, version: Version, base_path: str) -> None:
        if self._shown.get(name) == version.label:
            return
        external_table = self._external_table(name, version)
        partition_cols = _partition_columns(version)
        schema = StructType.fromJson(version.schema)
        clauses = [
            f"USING parquet LOCATION {literal(self._location(version, base_path))}"
        ]
        if partition_cols:
            schema = (
                schema if version.partition_by else schema.add(_WRITE_COLUMN, "string")
            )
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})")
        if version.buckets:
            keys = f"({', '.join(map(quoted, version.sorted_by))})"
            clauses.append(
                f"CLUSTERED BY {keys} SORTED BY {keys} INTO {version.buckets} BUCKETS"
            )
        definition = f"{external_table} ({schema.toDDL()}) {' '.join(clauses)}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")
        if partition_cols and version.folders:
            partitions = " ".join(
                _partition_clause(version, f, base_path) for f in version.folders
            )
            self._spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partitions}"
            )
        query = f"SELECT {', '.join(version.select_list())} FROM {external_table}"
        self.show_view(
            name, query if version.folders else f"{query} LIMIT 0", version.label
        )

    def show_view(self, name: str, query: str, label: str) -> None:
        view = self.name_of(name)
        with self._lock:
            if self._shown.get(name) != label:
                # CREATE OR REPLACE drops the view first, whereas ALTER replaces it atomically.
                command = "ALTER" if self._spark.catalog.tableExists(view) else "CREATE"
                self._spark.sql(f"{command} VIEW {view} AS {query}")
                self._shown[name] = label

    def write_bucketed(self, name: str, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed files via a temporary external table, since Spark only buckets tables."""
        temp_table = self.name_of(f"{name}__{unique_name()}")
        writer.option("path", path).saveAsTable(temp_table)
        self._spark.sql(f"DROP TABLE {temp_table}")

    def drop_view(self, name: str) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name_of(name)}")

    def retire(self, name: str, version: Version) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._external_table(name, version)}")

    def _location(self, version: Version, base_path: str) -> str:
        """Return the version's data directory, or an empty one if it has none or is partitioned."""
        if version.folders and not _partition_columns(version):
            return f"{base_path}/{version.folders[0]}"
        make_folder(self._spark, f"{base_path}/no_files")
        return f"{base_path}/no_files"

    def _external_table(self, name: str, version: Version) -> str:
        return self.name_of(f"{name}__{version.label}")


def _partition_columns(version: Version) -> list[str]:
    """Return the partition columns of the version's external table.

    An unpartitioned table with multiple writes is registered with one partition per write.
    """
    return version.partition_by or ([_WRITE_COLUMN] if len(version.folders) > 1 else [])


def _partition_clause(version: Version, folder: str, base_path: str) -> str:
    values = (
        partition_values(folder)
        if version.partition_by
        else [folder.split("/")[0].split("=")[1]]
    )
    column_values = zip(_partition_columns(version), values)
    spec = ", ".join(
        f"{quoted(column)} = {literal(value)}" for column, value in column_values
    )
    return f"PARTITION ({spec}) LOCATION {literal(f'{base_path}/{folder}')}"
