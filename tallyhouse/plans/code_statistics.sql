-- Gives the yearly statistics a standard country code; then sums them up by dataset and country.

DROP VIEW IF EXISTS statistics_by_country;

/* One row per spelling; otherwise a repeated alias would repeat the figures that use it. */
CREATE OR REPLACE TEMPORARY VIEW country_spellings AS
SELECT coalesce(spelling.alias_name, country.name) AS alias, min(country.iso3) AS country_code
FROM ${countries} country
LEFT JOIN ${country_aliases} spelling ON spelling.canonical_name = country.name
GROUP BY ALL;

-- The figures are counted per name first; so a name that most of them have meets the lookup once.
CREATE OR REPLACE TEMPORARY VIEW coded_statistics
COMMENT 'The code comes from the name; the supplied one is ignored.' AS
SELECT figures.*, spelling.country_code
FROM (
    SELECT dataset, country, count(*) AS row_count, max(year) AS latest_year
    FROM ${crime_stats}
    GROUP BY ALL
) figures
LEFT JOIN country_spellings spelling ON spelling.alias = figures.country;

CREATE TEMPORARY VIEW statistics_by_country AS
SELECT dataset, country_code, sum(row_count) AS row_count, max(latest_year) AS latest_year
FROM coded_statistics
GROUP BY dataset, country_code;
