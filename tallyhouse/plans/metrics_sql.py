"""DuckDB SQL equivalents of the country comparison jobs."""

from tallyhouse.plans.current_sql import CURRENT_OBSERVATIONS, RANKING_ENTRIES
from tallyhouse.plans.enrichment_sql import with_country_code_sql

COUNTRY_METRICS = f"""
SELECT metric, year, country_code, max(value)::DOUBLE AS value
FROM ({with_country_code_sql(CURRENT_OBSERVATIONS)})
WHERE value IS NOT NULL AND country_code IS NOT NULL
GROUP BY ALL
"""

METRIC_WORLD_RANKS = f"""
WITH metrics AS ({COUNTRY_METRICS})
SELECT own.*, count(*) AS countries, 1 + count(*) FILTER (other.value > own.value) AS world_rank,
       100 * count(*) FILTER (other.value < own.value) / nullif(count(*) - 1, 0) AS percentile,
       median(other.value) AS world_median
FROM metrics own JOIN metrics other USING (metric, year)
GROUP BY ALL
"""

METRIC_CORRELATIONS = f"""
WITH metrics AS ({COUNTRY_METRICS})
SELECT own.metric, other.metric AS other_metric, count(*) AS points,
       if(count(DISTINCT own.value) > 1 AND count(DISTINCT other.value) > 1,
          corr(own.value, other.value), NULL) AS correlation
FROM metrics own JOIN metrics other USING (country_code, year)
WHERE own.metric != other.metric
  AND own.metric IN (SELECT indicator FROM mart_indicators WHERE dataset = 'feed')
GROUP BY ALL
HAVING points >= 10
"""

RANKING_MOVERS = f"""
WITH lines AS (
    SELECT DISTINCT ON (index_name, edition, country_code) * FROM ({RANKING_ENTRIES})
    WHERE country_code IS NOT NULL
    ORDER BY report_id, page_no, line_no
)
SELECT index_name, country_code, earlier.gti_rank AS rank_2022, earlier.gti_score AS score_2022,
       later.gti_rank AS rank_2023, later.gti_score AS score_2023,
       rank_2022 - rank_2023 AS places_up, score_2023 - score_2022 AS score_change,
       abs(later.changeinscore_yoy - score_change) <= 0.0015 AS printed_change_ok
FROM (FROM lines WHERE edition = 2022) earlier
FULL JOIN (FROM lines WHERE edition = 2023) later USING (index_name, country_code)
"""
