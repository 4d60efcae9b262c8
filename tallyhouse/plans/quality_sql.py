"""DuckDB reference queries for the data quality checks."""

from tallyhouse.plans.current_sql import STATISTICS_KEY, latest_stats_sql
from tallyhouse.plans.loads_sql import ENVELOPES

CHECK_PRIMARY_KEY = f"""
SELECT * FROM (
    SELECT {STATISTICS_KEY}, count(*) AS row_count, count(*) > 1 AS repeated,
           {" OR ".join(f"{column} IS NULL" for column in STATISTICS_KEY.split(", "))} AS has_null
    FROM crime_stats
    GROUP BY {STATISTICS_KEY}
)
WHERE repeated OR has_null
"""


def _column_checks_sql(table: str, not_null_columns: str, **limits: int) -> str:
    checks = [
        (column, "not_null", f"{column} IS NULL") for column in not_null_columns.split()
    ]
    checks += [
        (column, "max_length", f"length({column}) > {n}")
        for column, n in limits.items()
    ]
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS checked_rows, count(*) FILTER ({condition}) AS violations
        FROM {table}
        """ for column, rule, condition in checks)


CHECK_COLUMNS = f"""
{_column_checks_sql("countries", "id iso name nicename phonecode", iso=2, iso3=3, name=80, nicename=80)}
UNION ALL {_column_checks_sql("crime_stats", "country year", iso3_code=3, country=80)}
UNION ALL {_column_checks_sql("incidents", "country_txt", country_txt=80)}
"""

INCIDENT_COLUMN_PROFILE = """
SELECT column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_rows,
       count(*) FILTER (marker) AS marker_rows,
       count(DISTINCT if(cell.type = 'DOUBLE' AND cell.text = '-0.0', '0.0', cell.text))
           FILTER (NOT marker) AS distinct_values,
       max(length(cell.text)) FILTER (cell.type = 'VARCHAR') AS max_length
FROM (
    SELECT *, if(cell.type = 'DOUBLE', cell.text LIKE '%nan', cell.text IN ('', 'NaN')) AS marker
    FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM incidents)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
GROUP BY ALL
"""

FEED_PAGING_AUDIT = f"""
SELECT fetch_id, indicator_id, count(*) AS responses,
       count(*) FILTER (NOT usable) AS failed_responses, pages_expected,
       count(DISTINCT page) FILTER (page BETWEEN 1 AND pages_expected) AS pages_received,
       responses - failed_responses - pages_received AS surplus_responses,
       coalesce(pages_expected >= 1 AND pages_expected = pages_received, false) AS complete
FROM (
    SELECT *, max(pages) OVER (PARTITION BY fetch_id, indicator_id) AS pages_expected
    FROM ({ENVELOPES})
)
GROUP BY fetch_id, indicator_id, pages_expected
"""

STATS_TOTALS_CHECK = f"""
SELECT *, total - male - female AS difference
FROM (
    SELECT dataset, country, indicator, dimension, category, year,
           sum(figure) FILTER (sex = 'Total') AS total, sum(figure) FILTER (sex = 'Male') AS male,
           sum(figure) FILTER (sex = 'Female') AS female
    FROM ({latest_stats_sql("measurement = 'Count' AND country IS NOT NULL AND year IS NOT NULL")})
    GROUP BY ALL
)
WHERE abs(difference) > 0.5 AND NOT isnan(difference)
"""
