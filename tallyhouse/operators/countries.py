"""Resolve country names and aliases to standard country codes."""

from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyhouse.functions.text import title_case
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import get_rows_per_salt, fits_broadcast, salted_join

MatchMode = Literal["alias", "name"]

# Kept as SQL because the warehouse publishes the same query as a catalog view.
LOOKUP_QUERY = """
SELECT country.id, country.iso, country.name, country.iso3,
       coalesce(spelling.alias_name, country.name) AS alias
FROM {countries} country
FULL JOIN {country_aliases} spelling ON spelling.canonical_name = country.name
"""


def country_dimension(countries: DataFrame) -> DataFrame:
    """Return the country dimension with canonical, title-cased names."""
    return countries.withColumn("name", title_case(col("name")))


class CountryCodes:
    """Exact lookup on the dimension and its aliases, sensitive to case, whitespace and accents."""

    def __init__(self, dimension: DataFrame, aliases: DataFrame):
        self.dimension = dimension
        self.aliases = aliases

    @cached_property
    def _small(self) -> bool:
        """Whether both tables together fit the broadcast limit; `spellings` is smaller still."""
        return fits_broadcast(union_by_name([self.dimension, self.aliases]))

    @cached_property
    def lookup(self) -> DataFrame:
        """The full outer join of the country dimension and its aliases."""
        return self.dimension.sparkSession.sql(
            LOOKUP_QUERY, countries=self.dimension, country_aliases=self.aliases
        )

    def spellings(self, by: MatchMode = "alias") -> DataFrame:
        """Return one (spelling, country_code) row per spelling, with the lowest code on conflict."""
        source = (self.lookup if by == "alias" else self.dimension).filter(
            col(by).isNotNull()
        )
        return source.groupBy(col(by).alias("spelling")).agg(
            F.min("iso3").alias("country_code")
        )

    def attach(
        self,
        df: DataFrame,
        column: str,
        by: MatchMode = "alias",
        matched: str | None = None,
    ) -> DataFrame:
        """Add `country_code` for the names in `column` without adding or dropping rows.

        `matched` names an optional flag column for known spellings, some of which have no code.
        `df` is not shuffled if both lookup tables are small enough to broadcast. Otherwise the
        join is salted to spread skewed names across tasks, which reads `df` twice. Streaming
        input is never salted, as its micro-batches are bounded in size.
        """
        code_lookup = (
            broadcast(self.spellings(by)) if self._small else self.spellings(by)
        )
        if self._small or df.isStreaming:
            joined = df.join(code_lookup, col(column) == col("spelling"), "left")
        else:
            joined = salted_join(
                df.withColumn("_name", col(column)),
                code_lookup.withColumn("_name", col("spelling")),
                ["_name"],
                get_rows_per_salt(df.sparkSession),
                "left",
            ).drop("_name")
        if matched:
            joined = joined.withColumn(matched, col("spelling").isNotNull())
        return joined.drop("spelling")

    def keep_coded(self, df: DataFrame, column: str) -> DataFrame:
        """Add `country_code` by alias and drop rows whose name does not resolve to a code."""
        return self.attach(df, column).filter(col("country_code").isNotNull())
