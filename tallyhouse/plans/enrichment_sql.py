"""DuckDB SQL equivalents of the country code enrichment jobs."""

from tallyhouse.plans.loads_sql import (
    LOAD_INCIDENTS,
    LOAD_INDICATOR_FEED,
    LOAD_SERIES_CUBE,
    SEED_COUNTRIES,
)
from tallyhouse.plans.scans_sql import RANKING_LINES

LOOKUP = f"""
SELECT id, iso, name, iso3, coalesce(alias_name, name) AS alias
FROM ({SEED_COUNTRIES}) FULL JOIN country_aliases ON canonical_name = name
"""


def with_country_code_sql(
    query: str, column: str = "country", by: str = "alias"
) -> str:
    """Build SQL that adds `country_code` to `query` by looking up the names in `column`."""
    return f"""
    SELECT fact.*, country_code
    FROM ({query}) fact
    LEFT JOIN (SELECT {by} AS spelling, min(iso3) AS country_code FROM ({LOOKUP}) GROUP BY ALL)
        ON spelling = fact.{column}
    """


ENRICH_INCIDENTS = with_country_code_sql(LOAD_INCIDENTS, "country_txt")
ENRICH_RANKINGS = with_country_code_sql(
    f"SELECT * EXCLUDE (index_name, line, status) FROM ({RANKING_LINES}) WHERE status = 'ok'"
)
ENRICH_CUBES = with_country_code_sql(LOAD_SERIES_CUBE)
ENRICH_FEED_BY_NAME = with_country_code_sql(LOAD_INDICATOR_FEED, by="name")

CODED_NAMES = f"""
SELECT *, coalesce(country IN (SELECT alias FROM ({LOOKUP})), false) AS is_alias,
       coalesce(country IN (SELECT name FROM ({LOOKUP})), false) AS is_name
FROM (
    SELECT 'incidents' AS source, 'incidents' AS table_name, country_txt AS country, country_code
    FROM ({ENRICH_INCIDENTS})
    UNION ALL
    SELECT 'rankings', 'ranking_' || edition, country, country_code FROM ({ENRICH_RANKINGS})
    UNION ALL
    SELECT 'cubes', 'cube_' || dataset, country, country_code FROM ({ENRICH_CUBES})
    UNION ALL
    SELECT 'feed', 'indicator_feed', country, country_code FROM ({ENRICH_FEED_BY_NAME})
)
"""

ENRICH_AUDIT = f"""
SELECT table_name, count(source) AS total_rows,
       count(*) FILTER (if(source = 'feed', is_name, is_alias)) AS updated_rows,
       count(country_code) AS coded_rows
FROM (
    SELECT unnest(['incidents', 'ranking_2022', 'ranking_2023', 'cube_burglary', 'cube_crime',
                   'cube_homicide', 'indicator_feed']) AS table_name
) LEFT JOIN ({CODED_NAMES}) USING (table_name)
GROUP BY ALL
"""
