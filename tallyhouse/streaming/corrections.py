"""Convert a batch of versioned rows into signed deltas for correcting aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, desc, inline, lit, struct

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.latest import first_per_key


def signed_changes(
    updates: DataFrame, history: DataFrame, id_column: str, version_column: str
) -> DataFrame:
    """Add a `change` column: 1 for each ID's new latest version, -1 for the version it supersedes.

    `updates` must have one row per ID and should be materialized; `history` holds any prior
    versions. Duplicate and stale rows produce no output. If the batch's IDs are small enough to
    broadcast, `history` is only scanned and just its matching rows are shuffled.
    """
    matched = history.join(
        broadcast_if_small(updates.select(id_column)), id_column, "left_semi"
    )
    latest_prior = first_per_key(matched, [id_column], [desc(version_column)])
    old, new = (
        df.select(
            id_column, struct(*updates.columns, lit(sign).alias("change")).alias(name)
        )
        for df, sign, name in ((latest_prior, -1, "old"), (updates, 1, "new"))
    )
    return (
        new.join(old, id_column, "left")
        .filter(f"old IS NULL OR new.{version_column} > old.{version_column}")
        .select(inline(array_compact(array("old", "new"))))
    )
