"""DuckDB SQL equivalents of the reporting views."""

from tallyhouse.plans.enrichment_sql import (
    ENRICH_CUBES,
    ENRICH_FEED_BY_NAME,
    ENRICH_INCIDENTS,
    LOOKUP,
)

STATES = (
    "('Bahrain', 'Kuwait', 'Oman', 'Qatar', 'Saudi Arabia', 'United Arab Emirates')"
)

COUNTRY_LOOKUP = LOOKUP

_SELECTED_READINGS = f"""
SELECT dataset AS table_name, country_code, country, indicator AS variable, date,
       round(value)::DOUBLE AS value
FROM ({ENRICH_CUBES}) SEMI JOIN mart_indicators USING (dataset, indicator)
WHERE value IS NOT NULL AND country IN {STATES}
"""

INDICATOR_HISTORY = f"""
SELECT DISTINCT ON (table_name, country, variable, date) *
FROM ({_SELECTED_READINGS})
ORDER BY value DESC
"""

INDICATOR_LATEST = f"""
SELECT DISTINCT ON (table_name, country, variable) *
FROM ({_SELECTED_READINGS})
ORDER BY date DESC NULLS FIRST, value DESC
"""

INDICATOR_SCORECARD = f"""
SELECT table_name, variable, date,
       sum(value) FILTER (country = 'Bahrain') AS bahrain,
       sum(value) FILTER (country = 'Kuwait') AS kuwait,
       sum(value) FILTER (country = 'Oman') AS oman,
       sum(value) FILTER (country = 'Qatar') AS qatar,
       sum(value) FILTER (country = 'Saudi Arabia') AS saudi_arabia,
       sum(value) FILTER (country = 'United Arab Emirates') AS united_arab_emirates,
       count(*) AS states, avg(value) AS region_mean
FROM ({INDICATOR_HISTORY})
GROUP BY ALL
"""

INCIDENT_MART = f"""
SELECT country_txt AS country, country_code, eventdate, region_txt AS region,
       * EXCLUDE (country_txt, country_code, eventdate, region_txt, related_id, received_at)
         RENAME (attacktype1_txt AS attack_type_1, attacktype2_txt AS attack_type_2,
                 targtype1_txt AS target_type, targsubtype1_txt AS target_subtype_1,
                 targsubtype2_txt AS target_subtype_2, natlty1_txt AS nationality,
                 weaptype1_txt AS weapon_type, weapdetail AS weapon_detail,
                 nkill AS number_killed, nwound AS number_wounded)
FROM ({ENRICH_INCIDENTS})
WHERE country_txt IN {STATES}
"""

FIRST_OF_YEAR = (
    "if(year BETWEEN 1 AND 9999, try_cast(printf('%04d-01-01', year) AS DATE), NULL)"
)

CRIME_STATS_MART = f"""
SELECT dataset AS table_name, * EXCLUDE (dataset, received_at) REPLACE (
    {FIRST_OF_YEAR} AS year, if(isfinite(value), round(value), NULL) AS value
)
FROM crime_stats
WHERE dataset IN ('homicide', 'violent_crime', 'corruption') AND country IN {STATES}
"""

_SELECTED_OBSERVATIONS = f"""
SELECT * FROM ({ENRICH_FEED_BY_NAME})
WHERE country IN {STATES}
  AND metric IN (SELECT indicator FROM mart_indicators WHERE dataset = 'feed')
"""

METRIC_MART = f"""
SELECT country_code, country, metric, year, round(value, 2)::DOUBLE AS value
FROM ({_SELECTED_OBSERVATIONS})
WHERE abs(value) >= 0.005
"""

METRIC_LATEST_YEAR = f"""
SELECT country, country_code, year, metric, coalesce(value::DOUBLE, 0) AS value
FROM ({_SELECTED_OBSERVATIONS})
QUALIFY year = max(year) OVER (PARTITION BY metric)
"""
