"""DuckDB reference queries for the jobs that read stored CSV files."""

from quayside.plans.common_sql import CSV_FILES, decimal, trim_lower, integer

_FILE_CELLS = f"""{CSV_FILES},
file_columns AS (
    SELECT filename, generate_subscripts(header, 1)::INTEGER AS column_no,
        unnest(header) AS column_name
    FROM headers
),
file_cells AS (
    SELECT filename, row_no, column_no, column_name, nullif(cells[column_no], '') AS cell
    FROM file_columns LEFT JOIN file_records USING (filename)
)"""

LOAD_FILM_FILES = f"""
WITH {CSV_FILES} SELECT filename AS partition_key, name, lead_actor, rating FROM file_records
"""

SCAN_CSV_PARTITION = f"""
WITH {CSV_FILES}
SELECT filename AS partition_key, row_no, name, lead_actor, rating
FROM file_records WHERE filename = 'weekly_picks.csv'
"""

LOAD_EXTRA_COLUMNS = f"""
WITH {_FILE_CELLS}
SELECT * RENAME (filename AS partition_key) FROM file_cells
WHERE cell IS NOT NULL AND column_name NOT IN ('', 'name', 'lead_actor', 'rating')
"""

INFER_CSV_TYPES = f"""
WITH {_FILE_CELLS}
SELECT filename, column_no, column_name, CASE count(cell)
        WHEN 0 THEN 'empty'
        WHEN count({integer("cell")}) THEN 'bigint'
        WHEN count({decimal("cell")}) THEN 'double'
        WHEN count(*) FILTER ({trim_lower("cell")} IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values, count(row_no) - count(cell) AS n_missing
FROM file_cells WHERE NOT (column_no = 1 AND column_name = '')
GROUP BY filename, column_no, column_name
"""

CHECK_STORED_FILES = f"WITH {CSV_FILES} SELECT * FROM file_checks"
