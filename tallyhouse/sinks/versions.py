"""Table version metadata: the data folders a version contains and the columns it exposes."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

from tallyhouse.functions.sql import quoted
from tallyhouse.storage import unique_name


def partition_values(folder: str) -> list[str]:
    """Parse a folder's partition values: `write=1/source=feed/year=2020` gives feed and 2020."""
    return [unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]]


@dataclass(frozen=True)
class Version:
    """A snapshot of the Parquet files that make up a table.

    `folders` are relative to the folder of table `base` and are named `write=<id>`, followed by
    one level per partition column. `columns` maps each visible column to its expression over the
    stored `schema`. `notes` holds writer-defined metadata, such as the row count. If `buckets` is
    set, the table is bucketed by the `sorted_by` columns.
    """

    base: str
    folders: list[str]
    schema: dict[str, Any]
    partition_by: list[str]
    columns: dict[str, str]
    notes: dict[str, Any] = field(default_factory=dict)
    label: str = field(default_factory=unique_name)
    sorted_by: list[str] = field(default_factory=list)
    buckets: int = 0

    def only(self, partitions: Collection[Any]) -> Self:
        """Return a copy pruned to the given top-level partitions."""
        selected = set(map(str, partitions))
        return replace(
            self,
            folders=[f for f in self.folders if partition_values(f)[0] in selected],
        )

    def showing(self, column: str) -> Self:
        """Return a copy that exposes a hidden partition column."""
        return replace(self, columns={**self.columns, column: quoted(column)})

    def as_table(
        self, partition: str, columns: Mapping[str, str], **notes: Any
    ) -> Self:
        """Return one partition of a staged write as a standalone table."""
        data_fields = [
            f for f in self.schema["fields"] if f["name"] not in self.partition_by
        ]
        return replace(
            self.only([partition]),
            schema={**self.schema, "fields": data_fields},
            partition_by=[],
            columns=dict(columns),
            notes=notes,
        )

    def extended(self, other: Self, **notes: Any) -> Self:
        """Return a new version that appends the folders of another write with the same columns."""
        folders = [*self.folders, *other.folders]
        return replace(
            self, folders=folders, notes=self.notes | notes, label=unique_name()
        )

    def select_list(self) -> list[str]:
        return [
            f"{expression} AS {quoted(name)}"
            for name, expression in self.columns.items()
        ]
