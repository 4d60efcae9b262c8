"""Reporting views, defined in Spark SQL over the stored tables so any SQL client can query them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import READING_TYPE
from tallyhouse.functions.sql import format_in_list, quoted
from tallyhouse.operators.countries import LOOKUP_QUERY
from tallyhouse.plans import datasets
from tallyhouse.sinks.loading import Target
from tallyhouse.sinks.warehouse import EXTERNAL, Warehouse

# Default reporting region for the marts. Names must match the source spelling exactly.
GULF_STATES = (
    "Bahrain",
    "Kuwait",
    "Oman",
    "Qatar",
    "Saudi Arabia",
    "United Arab Emirates",
)

# Incident mart columns in output order, followed by a mapping from aliases to stored column names.
INCIDENT_MART_COLUMNS = """
    country country_code eventdate region provstate city latitude longitude location summary
    attack_type_1 attack_type_2 target_type target_subtype_1 target_subtype_2 corp1 target1
    nationality corp2 target2 gname motive weapon_type weapon_detail number_killed number_wounded
    propcomment addnotes scite1 scite2 scite3 dbsource
""".split()
STORED_INCIDENT_NAMES = {
    "country": "country_txt",
    "region": "region_txt",
    "attack_type_1": "attacktype1_txt",
    "attack_type_2": "attacktype2_txt",
    "target_type": "targtype1_txt",
    "target_subtype_1": "targsubtype1_txt",
    "target_subtype_2": "targsubtype2_txt",
    "nationality": "natlty1_txt",
    "weapon_type": "weaptype1_txt",
    "weapon_detail": "weapdetail",
    "number_killed": "nkill",
    "number_wounded": "nwound",
}

# Columns available to views for datasets that are split across multiple tables.
_SHARED_COLUMNS = {
    datasets.CUBES.name: (
        "dataset",
        "country_code",
        "country",
        "indicator",
        "date",
        "value",
    ),
    datasets.STATISTICS.name: ("dataset", *datasets.STATISTICS_COLUMNS),
}


def _union_of_tables(source: Target) -> str:
    selects = []
    for table in source.tables:
        renames = source.renames.get(table, {})
        columns = ", ".join(
            f"{renames.get(c, c)} AS {c}" for c in _SHARED_COLUMNS[source.name]
        )
        selects.append(f"SELECT {columns} FROM {{{table}}}")
    return f"({' UNION ALL '.join(selects)})"


@dataclass(frozen=True)
class View:
    """A named query in which each `{name}` placeholder resolves to a source's expected tables.

    `states` lists the countries in the view's reporting region, if it has one.
    """

    name: str
    sources: tuple[Target, ...]
    query: str
    states: Sequence[str] = ()

    @property
    def relations(self) -> list[str]:
        return [name for source in self.sources for name in source.full_names]

    @property
    def full_name(self) -> str:
        return f"{EXTERNAL}.{self.name}"

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Create or replace the view over the warehouse tables, visible to all sessions."""
        query = self.query
        for source in self.sources:
            if source.split_by:
                query = query.replace(f"{{{source.name}}}", _union_of_tables(source))
        return warehouse.create_view(self.full_name, query, self.relations)

    def publish_in_session(self, *dfs: DataFrame) -> DataFrame:
        """Create or replace a session-scoped temporary view, given one DataFrame per source."""
        spark, dfs_by_source = dfs[0].sparkSession, {}
        for source, df in zip(self.sources, dfs, strict=True):
            if source.split_by:
                df = df.filter(df[source.split_by].isin(*source.expected))
            dfs_by_source[source.name] = df
        spark.sql(self.query, **dfs_by_source).createOrReplaceTempView(self.name)
        return spark.table(self.name)


def _listed(states: Sequence[str]) -> str:
    return format_in_list(states).replace("{", "{{").replace("}", "}}")


def rounded_reading_sql(expr: str) -> str:
    """Return SQL that rounds a stored reading or a raw double for display in the marts."""
    return f"double(round(CAST({expr} AS {READING_TYPE})))"


def _selected_readings_sql(states: Sequence[str]) -> str:
    """Return SQL for the region's non-null readings of the mart indicators in all three cubes."""
    return f"""
        (SELECT dataset AS table_name, indicator AS variable, * FROM {{cube}}) reading
        LEFT SEMI JOIN {{mart_indicators}} chosen
            ON chosen.dataset = reading.table_name AND chosen.indicator = reading.variable
        WHERE value IS NOT NULL AND country IN {_listed(states)}
    """


def _selected_observations_sql(states: Sequence[str]) -> str:
    """Return SQL for the region's observations of the selected feed metrics."""
    return f"""
        {{indicator_feed}} observation
        LEFT SEMI JOIN {{mart_indicators}} chosen
            ON chosen.dataset = 'feed' AND chosen.indicator = observation.metric
        WHERE country IN {_listed(states)}
    """


def lookup_view() -> View:
    return View(
        "country_lookup", (datasets.COUNTRIES, datasets.COUNTRY_ALIASES), LOOKUP_QUERY
    )


def history_view(states: Sequence[str] = GULF_STATES) -> View:
    query = f"""
        SELECT table_name, country_code, country, variable, date,
               {rounded_reading_sql("max(value)")} AS value
        FROM {_selected_readings_sql(states)}
        GROUP BY table_name, country_code, country, variable, date
    """
    return View(
        "indicator_history", (datasets.CUBES, datasets.MART_INDICATORS), query, states
    )


def latest_view(states: Sequence[str] = GULF_STATES) -> View:
    # max(struct) prefers a null date, then the latest date, and breaks ties by the largest value.
    query = f"""
        SELECT table_name, country_code, country, variable, newest.date,
               {rounded_reading_sql("newest.value")} AS value
        FROM (
            SELECT table_name, country_code, country, variable,
                   max(struct(date IS NULL AS undated, date, value)) AS newest
            FROM {_selected_readings_sql(states)}
            GROUP BY table_name, country_code, country, variable
        )
    """
    return View(
        "indicator_latest", (datasets.CUBES, datasets.MART_INDICATORS), query, states
    )


def scorecard_view(states: Sequence[str] = GULF_STATES) -> View:
    history = history_view(states)
    pivot_columns = ", ".join(
        f"max(value) FILTER (WHERE country IN {_listed([state])})"
        f" AS {quoted(re.sub(r'\W+', '_', state.lower()))}"
        for state in states
    )
    query = f"""
        SELECT table_name, variable, date, {pivot_columns},
               int(count(*)) AS states, avg(value) AS region_mean
        FROM ({history.query})
        GROUP BY table_name, variable, date
    """
    return View("indicator_scorecard", history.sources, query, states)


def incident_view(states: Sequence[str] = GULF_STATES) -> View:
    columns = ", ".join(
        f"{STORED_INCIDENT_NAMES.get(c, c)} AS {c}" for c in INCIDENT_MART_COLUMNS
    )
    query = (
        f"SELECT {columns} FROM {{incidents}} WHERE country_txt IN {_listed(states)}"
    )
    return View("incident_mart", (datasets.INCIDENTS,), query, states)


def statistics_view(states: Sequence[str] = GULF_STATES) -> View:
    label_columns = ", ".join(datasets.STATISTICS_COLUMNS[:-1])
    query = f"""
        SELECT dataset AS table_name, {label_columns},
               if(abs(value) < double('Infinity'), round(value), NULL) AS value
        FROM {{stats}}
        WHERE country IN {_listed(states)}
    """
    return View("crime_stats_mart", (datasets.STATISTICS,), query, states)


def metric_view(states: Sequence[str] = GULF_STATES) -> View:
    query = f"""
        SELECT country_code, country, metric, year, double(round(value, 2)) AS value
        FROM {_selected_observations_sql(states)} AND round(value, 2) != 0
    """
    return View("metric_mart", (datasets.FEED, datasets.MART_INDICATORS), query, states)


def metric_latest_year_view(states: Sequence[str] = GULF_STATES) -> View:
    query = f"""
        WITH kept AS (SELECT * FROM {_selected_observations_sql(states)})
        SELECT country, country_code, year, metric, coalesce(double(value), 0D) AS value
        FROM kept
        WHERE (metric, year) IN (SELECT metric, max(year) FROM kept GROUP BY metric)
    """
    return View(
        "metric_latest_year", (datasets.FEED, datasets.MART_INDICATORS), query, states
    )


def standard_views(states: Sequence[str] = GULF_STATES) -> tuple[View, ...]:
    """Return the views that a refresh publishes."""
    view_builders = (
        history_view,
        latest_view,
        incident_view,
        statistics_view,
        metric_view,
    )
    return (lookup_view(), *(build_view(states) for build_view in view_builders))
