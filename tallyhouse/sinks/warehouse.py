"""Parquet tables and SQL views that are replaced atomically.

Every write goes to a new folder. Only once it is complete and validated does a journal record
commit it as the table's current version. A failed write is therefore never visible, a table can
be rebuilt from its own data, and no file is ever overwritten or deleted.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import quoted
from tallyhouse.sinks.catalog import Catalog
from tallyhouse.sinks.layout import Layout
from tallyhouse.sinks.versions import Version, partition_values
from tallyhouse.storage import Journal, glob, new_temp_path, qualify_path, unique_name

EXTERNAL = "external_data"
INTERNAL = "internal_data"
SETTINGS = "settings"
QUARANTINE = "quarantine"
# State tables of incremental jobs change with every batch and are not published to the catalog.
STATE = "state"


class Warehouse:
    """Tables and views named `namespace.name`, under one root folder.

    Each table supports one writer at a time. Namespaces appear in Spark's catalog as databases,
    prefixed with `catalog_prefix`.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.catalog = Catalog(spark, self.root, catalog_prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared temp folder, with a unique catalog prefix."""
        return cls(
            spark, new_temp_path(spark, "warehouse"), f"scratch_{unique_name()}_"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        hidden: Collection[str] = (),
        layout: Layout = Layout(),
    ) -> Version:
        """Write a DataFrame to a new folder without publishing it.

        Partition columns in `hidden` appear only in folder names and are not exposed to readers.
        """
        if "write" in df.columns:
            raise ValueError(
                f"{name} cannot have a column 'write', which names its folders"
            )
        base_path = self.path(name)
        write_folder = f"write={unique_name()}"
        writer = layout.writer(df, partition_by).format("parquet")
        if layout.buckets:
            self.catalog.write_bucketed(name, writer, f"{base_path}/{write_folder}")
        else:
            writer.save(f"{base_path}/{write_folder}")
        partition_glob = "".join(f"/{column}=*" for column in partition_by)
        output_folders = glob(self.spark, f"{base_path}/{write_folder}{partition_glob}")
        return Version(
            base=name,
            folders=[folder[folder.index(write_folder) :] for folder in output_folders],
            schema=df.schema.toNullable().jsonValue(),
            partition_by=list(partition_by),
            columns={
                column: quoted(column) for column in df.columns if column not in hidden
            },
            sorted_by=list(layout.keys),
            buckets=layout.buckets,
        )

    def scan(self, version: Version) -> DataFrame:
        base_path = self.path(version.base)
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        if version.folders:
            reader = reader.option("basePath", base_path)
        top_level_folders = {
            "/".join(folder.split("/")[:2]) for folder in version.folders
        }
        df = reader.parquet(
            *[f"{base_path}/{folder}" for folder in sorted(top_level_folders)]
        )
        return df.selectExpr(*version.select_list())

    def publish(self, name: str, version: Version) -> None:
        """Commit a staged version as the table's current version."""
        previous = self.current(name)
        self._journal(name).append({"table": asdict(version)})
        if not name.startswith(f"{STATE}."):
            self.catalog.show_table(name, version, self.path(version.base))
            if previous:
                self.catalog.retire(name, previous)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        hidden: Collection[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Overwrite a whole table and return a scan of the new version."""
        version = replace(self.stage(name, df, partition_by, hidden), notes=notes)
        self.publish(name, version)
        return self.scan(version)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        hidden: Collection[str] = (),
        emptied: Collection[Any] = (),
        layout: Layout = Layout(),
        **notes: Any,
    ) -> None:
        """Overwrite only the top-level partitions present in `df` or listed in `emptied`."""
        version = self.stage(name, df, partition_by, hidden, layout)
        folders = set(version.folders)
        if current := self.current(name):
            replaced_partitions = [
                *emptied,
                *(partition_values(folder)[0] for folder in folders),
            ]
            folders |= set(current.folders) - set(
                current.only(replaced_partitions).folders
            )
        self.publish(name, replace(version, folders=sorted(folders), notes=notes))

    def current(self, name: str) -> Version | None:
        """Return the published version of a table, or None if there is none."""
        record = self._journal(name).latest()
        return Version(**record["table"]) if "table" in record else None

    def read(self, name: str, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current table or view, optionally pruning a table to top-level `partitions`."""
        version = self.current(name)
        if version is None:
            return self.spark.table(self.register(name))
        return self.scan(version if partitions is None else version.only(partitions))

    def create_view(self, name: str, query: str, relations: Sequence[str]) -> DataFrame:
        """Create or replace a view. `query` refers to its `relations` as `{unqualified_name}`."""
        view = {"query": query, "relations": list(relations), "label": unique_name()}
        self._register_view(name, **view)
        self._journal(name).append({"view": view})
        return self.spark.table(self.catalog.name_of(name))

    def drop_view(self, name: str) -> None:
        if "view" in self._journal(name).latest():
            self._journal(name).append({})
            self.catalog.drop_view(name)

    def names(self, pattern: str = "*.*") -> list[str]:
        """List the published tables and views whose qualified names match a glob pattern."""
        journal_paths = glob(self.spark, f"{self.path(pattern)}/versions")
        candidates = [".".join(path.split("/")[-3:-1]) for path in journal_paths]
        return [name for name in candidates if self._journal(name).latest()]

    def unused_folders(self) -> list[str]:
        """List write folders no current table references, for a retention job to delete when idle."""
        versions = filter(None, map(self.current, self.names()))
        referenced = {
            folder.split("/")[0] for version in versions for folder in version.folders
        }
        write_paths = glob(self.spark, f"{self.root}/*/*/write=*")
        return [
            path for path in write_paths if path.rpartition("/")[2] not in referenced
        ]

    def register(self, name: str) -> str:
        """Register a table or view in this session's (possibly new) catalog; return its name there."""
        record = self._journal(name).latest()
        if not record:
            raise LookupError(f"{name} has not been published in {self.root}")
        if "table" in record:
            version = Version(**record["table"])
            self.catalog.show_table(name, version, self.path(version.base))
        else:
            self._register_view(name, **record["view"])
        return self.catalog.name_of(name)

    def _register_view(
        self, name: str, query: str, relations: Sequence[str], label: str
    ) -> None:
        catalog_names = {
            relation.split(".")[1]: self.register(relation) for relation in relations
        }
        self.catalog.show_view(name, query.format(**catalog_names), label)

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.path(name)}/versions")
