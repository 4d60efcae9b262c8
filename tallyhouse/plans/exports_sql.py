"""DuckDB SQL for the rows produced by the export jobs."""

from tallyhouse.plans.enrichment_sql import with_country_code_sql
from tallyhouse.plans.loads_sql import LOAD_SERIES_CUBE

SORT_MULTI_KEY = f"""
SELECT row_number() OVER (
           ORDER BY dataset, country, indicator, date DESC NULLS FIRST, value DESC NULLS LAST
       ) AS sort_position,
       dataset, country, indicator, date, value
FROM ({LOAD_SERIES_CUBE})
"""

JDBC_BATCH_WRITE = (
    "SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM crime_stats"
)

SQL_SCRIPT_APPLY = f"""
SELECT dataset, country_code, count(*) AS row_count, max(year) AS latest_year
FROM ({with_country_code_sql("FROM crime_stats")})
GROUP BY ALL
"""
