"""DuckDB SQL equivalents of the alias jobs."""

from tallyhouse.plans.enrichment_sql import CODED_NAMES, LOOKUP, with_country_code_sql
from tallyhouse.plans.loads_sql import SEED_COUNTRIES
from tallyhouse.plans.marts_sql import STATES

UNMATCHED_COUNTRY_NAMES = f"""
SELECT source, country, count(*) AS row_count,
       CASE WHEN if(source = 'feed', is_name, is_alias) THEN 'no_code'
            WHEN if(source = 'feed', is_alias, is_name) THEN 'other_mode'
            ELSE 'unknown' END AS reason
FROM ({CODED_NAMES})
WHERE country IS NOT NULL AND country_code IS NULL
GROUP BY ALL
"""

_MART_NAMES = f"""
SELECT source, country FROM ({CODED_NAMES}) WHERE source != 'rankings'
UNION ALL SELECT 'statistics', country FROM crime_stats
"""

MART_OMISSIONS = f"""
SELECT source, state, country, count(*) AS row_count
FROM ({with_country_code_sql(_MART_NAMES)})
JOIN ({with_country_code_sql(f"SELECT unnest(list_value{STATES}) AS state", "state")}) USING (country_code)
WHERE country NOT IN {STATES}
GROUP BY ALL
"""

ALIAS_CONFLICTS = f"""
SELECT alias, count(*) AS lookup_rows, count(DISTINCT iso3) AS code_count,
       count(*) - count(id) AS orphan_rows,
       CASE WHEN code_count > 1 THEN 'ambiguous' WHEN orphan_rows > 0 THEN 'orphan'
            ELSE 'repeated' END AS problem,
       min(iso3) AS chosen_code,
       (SELECT count(*) FROM incidents WHERE country_txt = lookup.alias) AS incident_rows
FROM ({LOOKUP}) lookup
WHERE alias IS NOT NULL
GROUP BY alias
HAVING lookup_rows > 1 OR orphan_rows > 0
"""

SUPPLIED_CODE_CHECK = f"""
SELECT country, iso3_code, country_code,
       CASE WHEN country_code IS NULL THEN 'unresolved' WHEN iso3_code IS NULL THEN 'missing'
            WHEN iso3_code = country_code THEN 'agree'
            WHEN lower(iso3_code) = lower(country_code) THEN 'case_only'
            ELSE 'conflict' END AS verdict,
       count(*) AS row_count
FROM ({with_country_code_sql("FROM crime_stats")})
GROUP BY ALL
"""

_FOLLOWED_NAMES = f"""
WITH RECURSIVE names AS (
    SELECT country_txt AS country, count(*) AS row_count
    FROM incidents WHERE country_txt IS NOT NULL GROUP BY ALL
),
walks AS (
    SELECT country, [country] AS path FROM names
    UNION
    SELECT country, list_append(path, canonical_name)
    FROM walks JOIN country_aliases ON alias_name = path[-1]
    WHERE NOT list_contains(path, canonical_name)
),
shortest AS (
    SELECT DISTINCT ON (country) country, len(path) - 1 AS hops, path[-1] AS resolved_name
    FROM walks
    WHERE path[-1] IN (SELECT name FROM ({SEED_COUNTRIES}))
    ORDER BY hops, resolved_name
)
SELECT * FROM names LEFT JOIN shortest USING (country)
"""

ALIAS_CHAIN_RESOLUTION = with_country_code_sql(
    _FOLLOWED_NAMES, "resolved_name", by="name"
)
