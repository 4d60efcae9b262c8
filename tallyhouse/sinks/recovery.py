"""Move quarantined rows into a dataset's tables once they pass validation.

Only the quarantine is read and rewritten; recovered rows are appended to their tables as a new
folder. The tables and the quarantine cannot be published atomically, so the commit is written to
a journal first, and the next recovery completes it if it was interrupted.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.checks import require_key
from tallyhouse.operators.numbering import with_unique_id
from tallyhouse.sinks.loading import Target, read_dataset, read_rejected, stage_tables
from tallyhouse.sinks.versions import Version
from tallyhouse.sinks.warehouse import QUARANTINE, Warehouse
from tallyhouse.storage import Journal

_COUNTS = ("row_count", "matched_rows")


def _recovery_journal(warehouse: Warehouse, target: Target) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.path(target.full_name)}/recoveries")


def _current_version_label(warehouse: Warehouse, name: str) -> str | None:
    return version.label if (version := warehouse.current(name)) else None


def _publish_pending_versions(warehouse: Warehouse, target: Target) -> None:
    """Publish the latest commit's pending versions, with the quarantine last to mark completion."""
    commit = _recovery_journal(warehouse, target).latest()
    quarantine = f"{QUARANTINE}.{target.name}"
    if (
        not commit
        or _current_version_label(warehouse, quarantine)
        != commit[quarantine]["replaces"]
    ):
        return
    for name, change in commit.items():
        if _current_version_label(warehouse, name) not in (
            change["replaces"],
            change["version"]["label"],
        ):
            raise RuntimeError(f"{name} changed in the midst of a recovery; reload it")
    for name in sorted(commit, key=lambda name: name == quarantine):
        if _current_version_label(warehouse, name) == commit[name]["replaces"]:
            warehouse.publish(name, Version(**commit[name]["version"]))


def _build_appended_versions(
    warehouse: Warehouse, staged: Mapping[str, Version]
) -> dict[str, Version]:
    """Build a version from the existing and staged folders of each table that gains rows."""
    versions = {
        name: version for name, version in staged.items() if version.notes["row_count"]
    }
    for name, added in versions.items():
        if current := warehouse.current(name):
            metrics = [
                metric
                for metric in _COUNTS
                if metric in current.notes and metric in added.notes
            ]
            totals = {
                metric: current.notes[metric] + added.notes[metric]
                for metric in metrics
            }
            versions[name] = current.extended(added, status="ok", **totals)
    return versions


def recover_rows(
    warehouse: Warehouse,
    target: Target,
    revalidate: Callable[[DataFrame], DataFrame],
    key: str | None = None,
) -> int:
    """Move rows whose rejection `revalidate` clears into their tables, and return their count.

    If the tables have the column `key`, recovered rows get new IDs and the key is validated.
    Existing rows are unchanged. Retrying a recovery, even an interrupted one, never loses or
    duplicates rows.
    """
    _publish_pending_versions(warehouse, target)
    stored_df = read_dataset(warehouse, target)
    rejected_df = read_rejected(warehouse, target)
    if rejected_df is None:
        return 0
    validated_df = revalidate(rejected_df)
    key = key if key in stored_df.columns else None
    if key:
        (max_id,) = stored_df.agg(coalesce(F.max(key), lit(0))).first()
        validated_df = with_unique_id(validated_df, key).withColumn(
            key, col(key) + max_id
        )
    staged = stage_tables(warehouse, target, validated_df)
    quarantine = f"{QUARANTINE}.{target.name}"
    quarantine_version = staged.pop(quarantine)
    if versions := _build_appended_versions(warehouse, staged):
        for version in versions.values() if key else ():
            require_key(warehouse.scan(version), [key])
        _recovery_journal(warehouse, target).append(
            {
                name: {
                    "replaces": _current_version_label(warehouse, name),
                    "version": asdict(version),
                }
                for name, version in {
                    **versions,
                    quarantine: quarantine_version,
                }.items()
            }
        )
        _publish_pending_versions(warehouse, target)
    return sum(version.notes["row_count"] for version in staged.values())
