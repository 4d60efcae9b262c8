"""Table constraint checks, implemented as queries that find violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold before the table is published."""


@dataclass(frozen=True)
class NotNull:
    column: str
    name = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """Limits a column to `limit` code points, including trailing spaces. Nulls are allowed."""

    column: str
    limit: int
    name = "max_length"

    def broken(self) -> Column:
        return length(self.column) > self.limit


Rule = NotNull | MaxLength


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one (column_name, rule, checked_rows, violations) row per rule, in a single scan."""
    rule_results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count("*").alias("checked_rows"),
            count_if(rule.broken()).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain nulls. An empty result means the key is valid."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.withColumns(
        {
            "repeated": col("row_count") > 1,
            "has_null": reduce(or_, [col(key).isNull() for key in keys]),
        }
    ).filter(col("repeated") | col("has_null"))


def require_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    failed_rules = (
        count_rule_violations(df, rules).filter(col("violations") > 0).take(len(rules))
    )
    if failed_rules:
        messages = (
            f"{row.rule} on {row.column_name} ({row.violations} rows)"
            for row in failed_rules
        )
        raise ConstraintViolation(f"broken rules: {', '.join(messages)}")


def require_key(df: DataFrame, keys: Sequence[str]) -> None:
    violation = find_key_violations(df, keys).first()
    if violation:
        raise ConstraintViolation(f"not a primary key: {violation.asDict()}")
