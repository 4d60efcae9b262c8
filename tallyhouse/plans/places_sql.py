"""Brute-force DuckDB reference queries for the geospatial jobs."""

from tallyhouse.plans.current_sql import CURRENT_INCIDENTS, CURRENT_QUAKES
from tallyhouse.plans.enrichment_sql import ENRICH_INCIDENTS

_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

_HAVERSINE_KM = """
2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(b.longitude - a.longitude) / 2) ** 2
)))
"""

INCIDENT_DOUBLE_REPORTS = f"""
WITH incident AS (FROM ({CURRENT_INCIDENTS}) WHERE imonth > 0 AND iday > 0 AND {_VALID_COORDINATES})
SELECT a.eventid AS eventid_a, b.eventid AS eventid_b, {_HAVERSINE_KM} AS distance_km,
       coalesce(a.dbsource = b.dbsource, false) AS same_source
FROM incident a JOIN incident b USING (iyear, imonth, iday, attacktype1_txt)
WHERE a.eventid < b.eventid AND distance_km <= 1
"""

INCIDENT_GRID_HOTSPOTS = f"""
WITH cells AS (
    SELECT floor(latitude * 2)::INT AS cell_y,
           floor(if(longitude = 180, -180, longitude) * 2)::INT AS cell_x,
           count(*) AS incidents, sum(killed) AS killed
    FROM ({CURRENT_INCIDENTS}) WHERE {_VALID_COORDINATES}
    GROUP BY ALL
)
SELECT own.*, sum(other.incidents)::BIGINT AS nearby_incidents,
       max(own.incidents) >= greatest(5, max(other.incidents)) AS hotspot
FROM cells own JOIN cells other
    ON other.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
    AND abs(own.cell_x - other.cell_x) IN (0, 1, 719)
GROUP BY ALL
"""

QUAKE_SEQUENCES = f"""
WITH RECURSIVE quake AS (FROM ({CURRENT_QUAKES}) WHERE datetime IS NOT NULL AND {_VALID_COORDINATES}),
links AS MATERIALIZED (
    SELECT a.event_code AS one, b.event_code AS other
    FROM quake a JOIN quake b
        ON b.datetime BETWEEN a.datetime - INTERVAL 48 HOUR AND a.datetime + INTERVAL 48 HOUR
    WHERE {_HAVERSINE_KM} <= 25
),
reached(event_code, origin) AS (
    SELECT event_code, event_code FROM quake
    UNION
    SELECT other, origin FROM reached JOIN links ON one = event_code WHERE origin < other
)
SELECT event_code, first(event_code) OVER strongest AS main_shock,
       count(*) OVER (PARTITION BY origin) AS sequence_size,
       CASE WHEN event_code = main_shock THEN 'main'
            WHEN datetime < first(datetime) OVER strongest THEN 'fore' ELSE 'after' END AS role
FROM quake
JOIN (SELECT event_code, min(origin) AS origin FROM reached GROUP BY ALL) USING (event_code)
WINDOW strongest AS (PARTITION BY origin ORDER BY magnitude DESC NULLS LAST, datetime, event_code)
"""

QUAKE_NEAREST_PLACE = f"""
WITH quake AS MATERIALIZED ({CURRENT_QUAKES}),
place AS MATERIALIZED (
    SELECT DISTINCT latitude, longitude, country_code, city FROM ({ENRICH_INCIDENTS})
    WHERE country_code IS NOT NULL AND city IS NOT NULL AND {_VALID_COORDINATES}
),
nearest AS (
    SELECT DISTINCT ON (event_code) event_code, country_code, city,
           round({_HAVERSINE_KM}, 3) AS distance_km
    FROM (FROM quake WHERE {_VALID_COORDINATES}) a
    JOIN place b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE distance_km <= 100
    ORDER BY distance_km, country_code, city
)
SELECT event_code, datetime, magnitude, country_code, city, distance_km
FROM quake LEFT JOIN nearest USING (event_code)
"""
