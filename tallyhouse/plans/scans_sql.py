"""DuckDB reference queries for the scan jobs."""

from tallyhouse.plans.loads_sql import CSV_LINES, GRID_ROWS, GRIDS, NUMBER_PATTERN

RANKING_LINES = r"""
SELECT report_id, index_name, edition, page_no, line_no, line, status,
       if(parsed, try_cast(tokens[1] AS INT), NULL) AS gti_rank,
       if(parsed, array_to_string(tokens[2:-3], ' '), NULL) AS country,
       if(parsed, try_cast(tokens[-2] AS DOUBLE), NULL) AS gti_score,
       if(parsed, try_cast(last_token AS DOUBLE), NULL) AS changeinscore_yoy
FROM (
    SELECT *, regexp_extract_all(line, '[^\p{Z}\t-\r\x85]+') AS tokens,
           replace(tokens[-1], 'GTI', '') AS last_token,
           len(tokens) >= 4 AND tokens[1] SIMILAR TO '\d{1,9}'
               AND tokens[-2] SIMILAR TO '[+-]?\d+(\.\d+)?'
               AND last_token SIMILAR TO '[+-]?\d+(\.\d+)?' AS parsed,
           CASE WHEN len(tokens) < 4 THEN 'short' WHEN NOT parsed THEN 'not_numeric'
                WHEN len(tokens) = 4 THEN 'ok' ELSE 'multi_word' END AS status
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT DISTINCT *, string_split(page_text, chr(10)) AS lines FROM report_pages)
    )
)
WHERE line_no > 3 AND len(tokens) > 0
"""

TEXT_TABLE_EXTRACT = f"SELECT * EXCLUDE (index_name, edition) FROM ({RANKING_LINES})"

SHEET_RANGE_SCAN = f"""
SELECT payload_id, split_part(range_name, '!', 1) AS sheet, row_no,
       'Column ' || place AS column_name, cells[place] AS cell
FROM (
    SELECT *, unnest(range(1, width + 1)) AS place
    FROM (SELECT *, max(len(cells)) OVER (PARTITION BY payload_id) AS width FROM ({GRID_ROWS}))
)
"""

GRID_EXTENT = f"""
SELECT payload_id, range_name,
       CASE WHEN grid IS NULL THEN 'invalid' WHEN len(grid) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       len(grid) AS row_count, width, len(list_filter(lengths, lambda n: n < width)) AS short_rows
FROM (
    SELECT *, list_transform(grid, lambda cells: coalesce(len(cells), 0)) AS lengths,
           if(grid IS NULL, NULL, coalesce(list_max(lengths), 0)) AS width
    FROM ({GRIDS})
)
"""


def _narrowest_type(partition_by: str) -> str:
    when_clauses = (
        f"WHEN bool_and(all_{data_type}) OVER (PARTITION BY {partition_by}) THEN '{data_type}'"
        for data_type in ("bigint", "double", "boolean")
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'string' END"


SCHEMA_INFER = rf"""
WITH lines AS ({CSV_LINES}),
headers AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1) - 1 AS position,
           unnest(fields) AS header
    FROM lines WHERE line_no = 1
),
tallies AS (
    SELECT file_id, position, coalesce(lower(header), 'unnamed') AS column_name,
           count(text) AS value_count,
           bool_and(text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) IS NOT NULL)
               FILTER (text IS NOT NULL) AS all_bigint,
           bool_and(regexp_full_match(text, {NUMBER_PATTERN})) AS all_double,
           bool_and(lower(text) IN ('true', 'false')) AS all_boolean
    FROM (
        SELECT headers.*, fields[position + 1] AS text
        FROM headers LEFT JOIN lines
            ON lines.file_id = headers.file_id AND line_no > 1 AND len(fields) = width
    )
    GROUP BY ALL
)
SELECT file_id, position, column_name, value_count,
       {_narrowest_type("file_id, position")} AS data_type,
       {_narrowest_type("column_name")} AS merged_type
FROM tallies
"""
