"""DuckDB SQL equivalents of the time series jobs."""

from tallyhouse.plans.current_sql import (
    CURRENT_READINGS,
    SERIES_KEY,
    null_safe_join_sql,
)
from tallyhouse.plans.loads_sql import LOAD_SERIES_CUBE

SERIES_YEAR_CHANGE = f"""
WITH readings AS ({CURRENT_READINGS})
SELECT later.* EXCLUDE (value, exported_at, block_id), later.value::DOUBLE AS value,
       earlier.value::DOUBLE AS previous_value, (later.value - earlier.value)::DOUBLE AS change,
       100 * change / nullif(abs(previous_value), 0) AS change_pct
FROM readings later
LEFT JOIN readings earlier ON {null_safe_join_sql(SERIES_KEY, "earlier", "later")}
    AND year(earlier.date) = year(later.date) - 1
    AND strftime(earlier.date, '%m%d') = strftime(later.date, '%m%d')
"""

SERIES_GAP_FILL = f"""
WITH annual AS (
    SELECT {SERIES_KEY}, year(date) AS known, value::DOUBLE AS value FROM ({CURRENT_READINGS})
    WHERE frequency = 'A' AND month(date) = 1 AND day(date) = 1
),
years AS (
    SELECT {SERIES_KEY}, unnest(range(min(known), max(known) + 1)) AS year FROM annual GROUP BY {SERIES_KEY}
),
around AS (
    SELECT years.*,
           max(known) FILTER (known <= year) AS from_year,
           arg_max(value, known) FILTER (known <= year) AS carried,
           min(known) FILTER (known >= year) AS to_year,
           arg_min(value, known) FILTER (known >= year) AS to_value
    FROM years JOIN annual ON {null_safe_join_sql(SERIES_KEY, "years", "annual")}
    GROUP BY ALL
)
SELECT dataset, country, indicator, measure, year, year = from_year AS observed, carried,
       if(observed, carried,
          round(carried + (to_value - carried) * (year - from_year) / (to_year - from_year), 8)
       ) AS interpolated
FROM around
"""

SERIES_COVERAGE = f"""
WITH spans AS (
    SELECT {SERIES_KEY}, count(DISTINCT date) AS dates_listed,
           count(DISTINCT date) FILTER (value IS NOT NULL) AS dates_filled,
           min(date) FILTER (value IS NOT NULL) AS first_date,
           max(date) FILTER (value IS NOT NULL) AS last_date
    FROM ({LOAD_SERIES_CUBE})
    WHERE country IS NOT NULL AND indicator IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *, max(last_date) OVER (PARTITION BY dataset, indicator, measure, frequency) - last_date
           AS days_behind
FROM (
    SELECT spans.*, value::DOUBLE AS last_value
    FROM spans LEFT JOIN ({CURRENT_READINGS}) reading
        ON {null_safe_join_sql(SERIES_KEY, "spans", "reading")} AND date = last_date
)
"""


def _exact_median(column: str) -> str:
    sorted_values = f"list_sort(list({column}) OVER series)"
    return f"({sorted_values}[(readings + 1) // 2] + {sorted_values}[readings // 2 + 1]) // 2"


# Scale values to integer units of 1e-12 so that dividing by two stays exact in both medians.
SERIES_OUTLIERS = f"""
WITH counted AS (
    SELECT *, replace(value::VARCHAR, '.', '')::HUGEINT * 100 AS units,
           count(*) OVER (PARTITION BY {SERIES_KEY}) AS readings
    FROM ({CURRENT_READINGS})
),
centred AS (
    SELECT *, {_exact_median("units")} AS middle, abs(units - middle) AS deviation
    FROM counted WINDOW series AS (PARTITION BY {SERIES_KEY})
),
spread AS (
    SELECT *, {_exact_median("deviation")} AS mad
    FROM centred WINDOW series AS (PARTITION BY {SERIES_KEY})
)
SELECT {SERIES_KEY}, date, value::DOUBLE AS value, middle / 1e12 AS series_median,
       mad / 1e12 AS series_mad
FROM spread
WHERE readings >= 8 AND mad > 0 AND deviation > 6 * mad
"""
