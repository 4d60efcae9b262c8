"""DuckDB SQL equivalents of the incident analytics jobs."""

from tallyhouse.plans.current_sql import CODED_INCIDENTS, CURRENT_INCIDENTS
from tallyhouse.plans.loads_sql import EVENT_DATE
from tallyhouse.plans.metrics_sql import COUNTRY_METRICS

INCIDENT_ROLLUP = f"""
SELECT 3 - grouping(region_txt) - grouping(country_code) - grouping(iyear) AS level,
       region_txt AS region, country_code, iyear AS year, count(*) AS incidents,
       sum(killed) AS killed, sum(wounded) AS wounded
FROM ({CODED_INCIDENTS})
GROUP BY ROLLUP (region_txt, country_code, iyear)
HAVING count(*) > 0
"""

INCIDENT_TOP_GROUPS = f"""
SELECT country_code, year,
       row_number() OVER (
           PARTITION BY country_code, year ORDER BY incidents DESC, killed DESC, gname
       ) AS position,
       gname, incidents, killed,
       incidents / sum(incidents) OVER (PARTITION BY country_code, year) AS share
FROM (
    SELECT country_code, iyear AS year, gname, count(*) AS incidents, sum(killed) AS killed
    FROM ({CODED_INCIDENTS})
    WHERE country_code IS NOT NULL AND iyear IS NOT NULL AND gname != 'Unknown'
    GROUP BY ALL
)
QUALIFY position <= 3
"""

INCIDENT_ROLLING_YEAR = f"""
SELECT eventid, country_code, eventdate, count(*) OVER last_year AS prior_incidents,
       coalesce(sum(killed) OVER last_year, 0) AS prior_killed,
       eventdate - max(eventdate) OVER earlier AS days_since_previous
FROM (SELECT *, {EVENT_DATE} AS eventdate FROM ({CODED_INCIDENTS}))
WHERE country_code IS NOT NULL AND eventdate IS NOT NULL
WINDOW in_order AS (PARTITION BY country_code ORDER BY eventdate),
       last_year AS (in_order RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
       earlier AS (in_order RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

INCIDENT_METRIC_ASOF = f"""
SELECT eventid, incident.country_code, iyear AS year, max(year(estimate.year)) AS metric_year,
       arg_max(value, estimate.year) AS stability
FROM ({CODED_INCIDENTS}) incident
LEFT JOIN ({COUNTRY_METRICS}) estimate
    ON metric = 'Political Stability/No Violence (estimate)'
    AND estimate.country_code = incident.country_code AND year(estimate.year) <= iyear
GROUP BY ALL
"""

RELATED_INCIDENT_CLUSTERS = f"""
WITH RECURSIVE incident AS ({CURRENT_INCIDENTS}),
stated AS (
    SELECT eventid, related_id FROM incident WHERE related_id IN (SELECT eventid FROM incident)
),
links(a, b) AS (FROM stated UNION SELECT related_id, eventid FROM stated),
reached(eventid, origin) AS (
    SELECT eventid, eventid FROM incident
    UNION
    SELECT b, origin FROM reached JOIN links ON a = eventid WHERE origin < b
)
SELECT eventid, cluster_id, count(*) OVER members AS cluster_size,
       sum(killed) OVER members AS cluster_killed
FROM incident
JOIN (SELECT eventid, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (eventid)
WINDOW members AS (PARTITION BY cluster_id)
"""
