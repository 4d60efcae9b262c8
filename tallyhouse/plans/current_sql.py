"""DuckDB SQL for the current state of each source after applying corrections."""

from tallyhouse.plans.enrichment_sql import with_country_code_sql
from tallyhouse.plans.loads_sql import (
    EXPORTED_CELLS,
    FETCHED_OBSERVATIONS,
    QUAKE_RECORDS,
)
from tallyhouse.plans.scans_sql import RANKING_LINES

SERIES_KEY = "dataset, country, indicator, measure, frequency"
STATISTICS_KEY = (
    "dataset, country, indicator, dimension, category, sex, year, measurement"
)

CURRENT_INCIDENTS = """
SELECT DISTINCT ON (eventid) *,
       if(nkill IS NULL OR isnan(nkill), 0, nkill) AS killed,
       if(nwound IS NULL OR isnan(nwound), 0, nwound) AS wounded
FROM incidents
ORDER BY received_at DESC
"""

CODED_INCIDENTS = with_country_code_sql(CURRENT_INCIDENTS, "country_txt")

NON_NULL_CELLS = f"""
SELECT * FROM ({EXPORTED_CELLS})
WHERE country IS NOT NULL AND indicator IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
"""

CURRENT_READINGS = f"""
SELECT DISTINCT ON ({SERIES_KEY}, date) {SERIES_KEY}, date, value, exported_at, block_id
FROM ({NON_NULL_CELLS})
ORDER BY exported_at DESC, block_id DESC, value DESC
"""

CURRENT_OBSERVATIONS = f"""
SELECT DISTINCT ON (metric, country, year) metric, country, year, value, fetched_at, response_id
FROM ({FETCHED_OBSERVATIONS})
WHERE metric IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, value DESC NULLS LAST
"""

CURRENT_QUAKES = f"""
SELECT DISTINCT ON (event_code) * EXCLUDE (landed_at, line_no)
FROM ({QUAKE_RECORDS})
WHERE event_code IS NOT NULL
ORDER BY landed_at DESC, file_id DESC, line_no DESC
"""

RANKING_ENTRIES = with_country_code_sql(
    f"SELECT * FROM ({RANKING_LINES}) WHERE status IN ('ok', 'multi_word')"
)


def latest_stats_sql(condition: str) -> str:
    """Build SQL for the last received value per key among the statistics matching `condition`."""
    return f"""
    SELECT DISTINCT ON ({STATISTICS_KEY}) {STATISTICS_KEY}, if(isnan(value), NULL, value) AS figure
    FROM crime_stats
    WHERE {condition}
    ORDER BY received_at DESC, figure DESC NULLS LAST
    """


def null_safe_join_sql(join_keys: str, left: str, right: str) -> str:
    """Build a null-safe SQL join condition on `join_keys`."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in join_keys.split(", ")
    )
