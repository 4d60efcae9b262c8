"""Helpers for checked DataFrames, where a `rejection` column flags the invalid rows.

Readers flag invalid records instead of dropping them, so a single pass over the input populates
both the target table and its quarantine table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

REJECTION = "rejection"
REJECTION_FIELDS = ("origin", "reason", "record")


def rejection(reason: Column, origin: Column, record: Column) -> Column:
    """Build the `rejection` struct (origin, reason, record), or null if `reason` is null."""
    fields = (origin.cast("string"), reason, record)
    details = struct(
        *[field.alias(name) for field, name in zip(fields, REJECTION_FIELDS)]
    )
    return when(reason.isNotNull(), details).alias(REJECTION)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the invalid values as JSON for a rejection's `record` field."""
    return to_json(struct(*columns))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(col(REJECTION).isNull()).drop(REJECTION)


def rejected(checked: DataFrame) -> DataFrame:
    """Return one (origin, reason, record) row per rejected file or row."""
    return checked.filter(col(REJECTION).isNotNull()).select(f"{REJECTION}.*")
