"""DuckDB SQL equivalents of the jobs in `undeclared`."""

_QUOTED = '"(?:[^"]|"")*'
_FIELD = rf'(?:{_QUOTED}"?)?[^,\r\n]*'
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

# Duplicate column names get an occurrence suffix; the header must not already contain that name.
_CELLS = rf"""
WITH files AS (
    SELECT file_id, dataset, list_filter(
        regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '{_FIELD}(?:,{_FIELD})*'),
        lambda line: line != ''
    ) AS lines
    FROM csv_files
    WHERE lower(file_path) LIKE '%.csv'
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:{_QUOTED}")?[^,]*),', 1),
        lambda field: replace(regexp_extract(field, '^{_QUOTED}"')[2:-2], '""', '"')
                      || regexp_replace(field, '^{_QUOTED}"', '')
    ) AS texts
    FROM (SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
          FROM files)
),
fields AS (
    SELECT file_id, dataset, row_no, len(texts) AS width, unnest(texts) AS text,
           generate_subscripts(texts, 1) - 1 AS position
    FROM records
    WHERE NOT regexp_full_match(line, '(?:(?:{_QUOTED}")?(?:[^,"][^,]*)?,)*{_QUOTED}')
),
names AS (
    SELECT file_id, width, position, coalesce(nullif(lower(text), ''), 'unnamed') AS name,
           row_number() OVER (PARTITION BY file_id, name ORDER BY position) AS occurrence
    FROM fields
    WHERE row_no = 1
),
cells AS (
    SELECT dataset, concat_ws('_', name, nullif(occurrence, 1)) AS column_name, position,
           nullif(text, '') AS text, file_id, row_no
    FROM fields JOIN names USING (file_id, width, position)
    WHERE row_no > 1
)"""

CSV_COLUMN_TYPES = rf"""{_CELLS}
SELECT dataset, column_name, min(position)::INT AS position, count(text) AS value_count,
       CASE WHEN bool_and(regexp_full_match(text, '[+-]?\d+'))
                 AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{_NUMBER}')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type
FROM cells
GROUP BY dataset, column_name
"""

CSV_STRAY_VALUES = f"""{_CELLS},
kinds AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, column_name) AS filled,
           CASE WHEN regexp_full_match(text, '{_NUMBER}') THEN 'number'
                WHEN lower(text) IN ('true', 'false') THEN 'boolean'
                ELSE 'text' END AS kind
    FROM cells
    WHERE text IS NOT NULL
),
usual AS (
    SELECT dataset, column_name, kind AS usual_kind, count(*) AS usual_values
    FROM kinds
    WHERE kind != 'text'
    GROUP BY dataset, column_name, kind, filled
    HAVING 2 * count(*) > filled
)
SELECT dataset, column_name, usual_kind, usual_values, text, count(*) AS occurrences,
       min(file_id) AS file_id, first(row_no ORDER BY kinds.file_id, kinds.row_no) AS row_no
FROM kinds JOIN usual USING (dataset, column_name)
WHERE kind != usual_kind
GROUP BY dataset, column_name, usual_kind, usual_values, text
"""
