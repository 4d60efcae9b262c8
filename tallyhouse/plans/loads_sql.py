"""DuckDB SQL equivalents of the load jobs. The other SQL modules build on these queries."""

SEED_COUNTRIES = r"""
SELECT * REPLACE (
    coalesce(array_to_string(list_transform(
        regexp_extract_all(name, '(?s)[\p{L}\p{Nd}]+|.'),
        lambda word: upper(word[1]) || lower(word[2:])
    ), ''), '') AS name
)
FROM countries
"""

CSV_LINES = r"""
SELECT file_id, landed_at, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
       ) AS fields
FROM (
    SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l != '') AS lines
        FROM quake_files
    )
)
"""

NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_OFFSET = r"'(Z|([+-])(\d\d):(\d\d))$'"


def _parse_double_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, {NUMBER_PATTERN}), try_cast({expr} AS DOUBLE), NULL)"


QUAKE_RECORDS = rf"""
SELECT * EXCLUDE (fields)
FROM (
    SELECT file_id,
           try_cast(regexp_replace(fields[2], {_OFFSET}, '') AS TIMESTAMP) - to_minutes(coalesce(
               if(regexp_extract(fields[2], {_OFFSET}, 2) = '-', -1, 1)
               * (try_cast(regexp_extract(fields[2], {_OFFSET}, 3) AS INT) * 60
                  + try_cast(regexp_extract(fields[2], {_OFFSET}, 4) AS INT)), 0)) AS datetime,
           fields[3] AS event_code,
           {_parse_double_sql("fields[4]")} AS latitude,
           {_parse_double_sql("fields[5]")} AS longitude,
           {_parse_double_sql("fields[6]")} AS depth_km,
           {_parse_double_sql("fields[7]")} AS magnitude,
           if(fields[8] SIMILAR TO '[+-]?\d+', try_cast(fields[8] AS BIGINT), NULL) AS stations,
           CASE lower(fields[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS reviewed,
           fields[10] AS place, landed_at, line_no, fields
    FROM ({CSV_LINES})
    WHERE line_no > 1 AND len(fields) = 10
)
WHERE (datetime IS NULL) = (fields[2] IS NULL) AND (latitude IS NULL) = (fields[4] IS NULL)
  AND (longitude IS NULL) = (fields[5] IS NULL) AND (depth_km IS NULL) = (fields[6] IS NULL)
  AND (magnitude IS NULL) = (fields[7] IS NULL) AND (stations IS NULL) = (fields[8] IS NULL)
  AND (reviewed IS NULL) = (fields[9] IS NULL)
"""

LOAD_EVENT_CSV = f"SELECT * EXCLUDE (landed_at, line_no) FROM ({QUAKE_RECORDS})"

EVENT_DATE = """
if(iyear BETWEEN 1 AND 9999, try_cast(
    printf('%04d-%02d-%02d', iyear, if(imonth = 0, 1, imonth), if(iday = 0, 1, iday)) AS DATE
), NULL)
"""


def _missing_text_to_null_sql(names: str) -> str:
    return ", ".join(
        f"nullif(nullif({name}, ''), 'NaN') AS {name}" for name in names.split()
    )


def _nan_to_null_sql(names: str) -> str:
    return ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in names.split()
    )


LOAD_INCIDENTS = f"""
SELECT {_missing_text_to_null_sql("country_txt region_txt provstate city")}, {_nan_to_null_sql("latitude longitude")},
       {_missing_text_to_null_sql("location summary attacktype1_txt attacktype2_txt targtype1_txt targsubtype1_txt")},
       {_missing_text_to_null_sql("corp1 target1 natlty1_txt targsubtype2_txt corp2 target2 gname motive")},
       {_missing_text_to_null_sql("weaptype1_txt weapdetail")}, {_nan_to_null_sql("nkill nwound")},
       {_missing_text_to_null_sql("propcomment addnotes scite1 scite2 scite3 dbsource")},
       related_id, received_at, {EVENT_DATE} AS eventdate
FROM incidents
WHERE eventdate IS NOT NULL OR iyear IS NULL OR imonth IS NULL OR iday IS NULL
"""

ENVELOPES = """
SELECT *, coalesce(json_type(document, '$[1]') = 'ARRAY', false) AS usable,
       if(usable, try_cast(document ->> '$[0].page' AS BIGINT), NULL) AS page,
       if(usable, try_cast(document ->> '$[0].pages' AS BIGINT), NULL) AS pages
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM feed_responses)
"""

OBSERVATIONS_AS_SENT = f"""
SELECT * EXCLUDE (item),
       item ->> '$.indicator.value' AS metric, item ->> '$.country.value' AS country,
       item ->> '$.date' AS date_label,
       if(json_type(item, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.value', NULL)
           AS number
FROM (
    SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(document, '$[1][*]') AS items FROM ({ENVELOPES}) WHERE usable)
)
"""

FETCHED_OBSERVATIONS = rf"""
SELECT response_id, metric, country, try_cast(date_label || '-01-01' AS DATE) AS year,
       try_cast(number AS DECIMAL(38, 10)) AS value, fetched_at
FROM ({OBSERVATIONS_AS_SENT})
WHERE date_label IS NULL OR date_label SIMILAR TO '\d\d\d\d'
"""

LOAD_INDICATOR_FEED = f"SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_OBSERVATIONS})"

CUBE_SERIES = """
SELECT *, labels[list_position(names, 'country')] AS country,
       labels[list_position(names, 'indicator')] AS indicator,
       labels[list_position(names, 'measure')] AS measure,
       labels[list_position(names, 'frequency')] AS frequency
FROM (
    SELECT * EXCLUDE (headers), unnest(headers) AS labels, generate_subscripts(headers, 1) AS j,
           list_transform(dims, lambda dim: CASE lower(dim) WHEN 'location' THEN 'country'
               WHEN 'variable' THEN 'indicator' ELSE lower(dim) END) AS names
    FROM cube_blocks
)
"""

EXPORTED_CELLS = rf"""
SELECT block_id, dataset, country, indicator, measure, frequency,
       if(label SIMILAR TO '\d\d\d\d-\d\d-\d\d', try_cast(label AS DATE), NULL) AS date,
       try_cast(cell::VARCHAR AS DECIMAL(38, 10)) AS value, exported_at
FROM (
    SELECT * EXCLUDE (cells), unnest(date_labels) AS label,
           unnest(list_transform(date_labels, lambda _, i: cells[i][j])) AS cell
    FROM ({CUBE_SERIES})
)
WHERE label IS NULL OR date IS NOT NULL
"""

LOAD_SERIES_CUBE = f"SELECT * EXCLUDE (exported_at) FROM ({EXPORTED_CELLS})"

GRIDS = """
SELECT payload_id, range_name,
       if(json_type(document) = 'OBJECT',
          coalesce(from_json(document -> 'values', '[["VARCHAR"]]'), []), NULL) AS grid
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM sheet_payloads)
"""

GRID_ROWS = f"""
SELECT payload_id, range_name, unnest(grid) AS cells, generate_subscripts(grid, 1) AS row_no
FROM ({GRIDS})
"""

LOAD_ACRONYM_SHEETS = f"""
SELECT payload_id, row_no, cells[2] AS term, cells[3] AS overview, cells[4] AS description,
       cells[5] AS selected, cells[6] AS notes
FROM ({GRID_ROWS})
WHERE range_name = 'Acronyms!A1:ZZ' AND row_no > 3
"""

LOAD_ASSET_SHEETS = f"""
SELECT payload_id, row_no, cells[2] AS master_asset_list, cells[3] AS scope, cells[4] AS hotel,
       cells[5] AS notes
FROM ({GRID_ROWS})
WHERE range_name = 'Project Assets!A1:ZZ' AND row_no > 1
"""

SURROGATE_KEY = """
SELECT *, row_number() OVER (
    PARTITION BY dataset
    ORDER BY received_at, country, indicator, dimension, category, sex, year, measurement,
             iso3_code, value
) AS id
FROM crime_stats
"""
