"""DuckDB reference queries for the revision jobs."""

from tallyhouse.plans.current_sql import (
    CURRENT_INCIDENTS,
    CURRENT_OBSERVATIONS,
    CURRENT_READINGS,
    STATISTICS_KEY,
    NON_NULL_CELLS,
    SERIES_KEY,
    null_safe_join_sql,
    latest_stats_sql,
)

INCIDENT_UPSERT = f"""
SELECT eventid, received_at, iyear, imonth, iday, country_txt, city, attacktype1_txt, gname, nkill,
       nwound, summary, related_id
FROM ({CURRENT_INCIDENTS})
"""

FEED_REVISION_MERGE = CURRENT_OBSERVATIONS

CUBE_CURRENT_READINGS = CURRENT_READINGS

CUBE_REVISION_HISTORY = f"""
WITH exports AS (
    SELECT DISTINCT ON ({SERIES_KEY}, date, exported_at) * FROM ({NON_NULL_CELLS})
    ORDER BY block_id DESC, value DESC
),
changes AS (
    SELECT * FROM exports
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY {SERIES_KEY}, date ORDER BY exported_at)
)
SELECT {SERIES_KEY}, date, row_number() OVER reading AS version, value, exported_at AS valid_from,
       lead(exported_at) OVER reading AS valid_to
FROM changes
WINDOW reading AS (PARTITION BY {SERIES_KEY}, date ORDER BY exported_at)
"""

STATS_REFRESH_DIFF = f"""
SELECT later.* EXCLUDE (figure),
       CASE WHEN earlier.dataset IS NULL THEN 'added' WHEN later.figure IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change,
       earlier.figure AS old_value, later.figure AS new_value
FROM ({latest_stats_sql("true")}) later
LEFT JOIN ({latest_stats_sql("received_at < '2022-01-01'")}) earlier ON {null_safe_join_sql(STATISTICS_KEY, "earlier", "later")}
WHERE earlier.dataset IS NULL OR earlier.figure IS DISTINCT FROM later.figure
"""
