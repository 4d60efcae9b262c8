"""DuckDB SQL equivalents of the jobs that combine multiple providers."""

from tallyhouse.plans.current_sql import (
    CODED_INCIDENTS,
    CURRENT_OBSERVATIONS,
    CURRENT_READINGS,
    RANKING_ENTRIES,
)
from tallyhouse.plans.enrichment_sql import with_country_code_sql
from tallyhouse.plans.loads_sql import LOAD_INDICATOR_FEED, LOAD_SERIES_CUBE
from tallyhouse.plans.marts_sql import FIRST_OF_YEAR

UNIFIED_OBSERVATIONS = with_country_code_sql(f"""
SELECT * FROM (
    SELECT 'cube_' || dataset AS source, country, indicator, measure, frequency, date,
           value::DOUBLE AS value
    FROM ({LOAD_SERIES_CUBE})
    UNION ALL BY NAME
    SELECT 'feed' AS source, country, metric AS indicator, 'A' AS frequency, year AS date,
           value::DOUBLE AS value
    FROM ({LOAD_INDICATOR_FEED})
    UNION ALL BY NAME
    SELECT 'stats_' || dataset AS source, country, indicator, measurement AS measure,
           'A' AS frequency, dimension, category, sex, {FIRST_OF_YEAR} AS date, value
    FROM crime_stats
)
WHERE date IS NOT NULL AND isfinite(value)
""")

_FEED_HOMICIDE_RATE = f"""
SELECT country_code, year(year) AS year, avg(value::DOUBLE) AS mean
FROM ({with_country_code_sql(CURRENT_OBSERVATIONS)})
WHERE metric = 'Intentional homicides (per 100,000 people)' AND value IS NOT NULL
GROUP BY ALL
"""


def _cube_mean_sql(condition: str) -> str:
    return f"""
    SELECT country_code, year(date) AS year, avg(value::DOUBLE) AS mean
    FROM ({with_country_code_sql(CURRENT_READINGS)})
    WHERE frequency = 'A' AND {condition}
    GROUP BY ALL
    """


COUNTRY_YEAR_PANEL = f"""
WITH attacks AS (
    SELECT country_code, iyear AS year, count(*) AS incidents, sum(killed) AS killed
    FROM ({CODED_INCIDENTS}) GROUP BY ALL
),
homicide AS ({_FEED_HOMICIDE_RATE}),
law AS ({_cube_mean_sql("dataset = 'homicide' AND indicator = 'Rule of Law'")}),
risk AS (
    SELECT country_code, edition AS year, avg(gti_score) AS mean
    FROM ({RANKING_ENTRIES}) GROUP BY ALL
)
SELECT country_code, year, coalesce(attacks.incidents, 0) AS incidents,
       coalesce(killed, 0) AS killed, homicide.mean AS homicide_rate, law.mean AS rule_of_law,
       risk.mean AS risk_score
FROM attacks FULL JOIN homicide USING (country_code, year)
FULL JOIN law USING (country_code, year) FULL JOIN risk USING (country_code, year)
WHERE country_code IS NOT NULL AND year IS NOT NULL
"""

HOMICIDE_SOURCE_RECONCILIATION = f"""
WITH feed AS ({_FEED_HOMICIDE_RATE}),
cubes AS ({_cube_mean_sql("dataset = 'crime' AND indicator = 'Homicide rate' AND measure = 'Value'")}),
stats AS (
    SELECT DISTINCT ON (country_code, year) country_code, year, value
    FROM ({with_country_code_sql("FROM crime_stats")})
    WHERE dataset = 'homicide' AND indicator = 'Homicide victims' AND isfinite(value)
      AND measurement = 'Rate per 100,000'
      AND dimension = 'Total' AND category = 'Total' AND sex = 'Total'
    ORDER BY received_at DESC, value DESC
)
SELECT country_code, year, feed.mean AS feed_rate, cubes.mean AS cube_rate, value AS stats_rate,
       list_count([feed_rate, cube_rate, stats_rate]) AS sources,
       round(greatest(feed_rate, cube_rate, stats_rate)
             - least(feed_rate, cube_rate, stats_rate), 8) AS spread
FROM feed FULL JOIN cubes USING (country_code, year) FULL JOIN stats USING (country_code, year)
WHERE sources >= 2
"""

INDICATOR_LABEL_MATCHING = f"""
WITH figure AS MATERIALIZED (
    SELECT source, indicator, measure, country_code, year, quantile_disc(value, 0.5) AS value
    FROM (
        SELECT *, year(date) AS year FROM ({UNIFIED_OBSERVATIONS})
        WHERE frequency = 'A' AND (
            NOT starts_with(source, 'stats_')
            OR dimension = 'Total' AND category = 'Total' AND sex = 'Total'
        )
        UNION ALL BY NAME
        {with_country_code_sql("FROM provider_series")}
    )
    WHERE indicator IS NOT NULL AND isfinite(value) AND value != 0
    GROUP BY ALL
)
SELECT a.source AS source_a, a.indicator AS indicator_a, a.measure AS measure_a,
       b.source AS source_b, b.indicator AS indicator_b, b.measure AS measure_b,
       count(*) AS shared_points,
       count(*) FILTER (100 * abs(a.value - b.value) <= greatest(abs(a.value), abs(b.value)))
           AS agreeing_points
FROM figure a JOIN figure b USING (country_code, year)
WHERE a.source < b.source AND split_part(a.source, '_', 1) != split_part(b.source, '_', 1)
    AND a.indicator != b.indicator
GROUP BY ALL
HAVING agreeing_points >= 4 AND 5 * agreeing_points >= 3 * shared_points
"""
