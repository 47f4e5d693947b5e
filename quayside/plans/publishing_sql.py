"""DuckDB reference queries for the publishing jobs."""

from quayside.plans.common_sql import CSV_FILES, VERDICTS

SUBMIT_VALIDATED = f"""
WITH {VERDICTS}
SELECT submission_id, filename, n_rows, accepted, failed_rule, failed_column FROM verdicts
"""

SUBMIT_AND_LOAD = f"WITH {VERDICTS} SELECT * FROM published"

READ_PUBLISHED_LISTS = f"""
WITH {VERDICTS},
layouts AS (
    SELECT filename, submission_id, [c.column_name FOR c IN frame_columns] AS names,
        list_filter(names, lambda n, place:
            n NOT IN ('', 'name', 'lead_actor', 'rating') AND list_position(names, n) = place
        ) AS extra_columns
    FROM current_lists
)
SELECT filename AS partition_key,
    row_number() OVER (PARTITION BY filename ORDER BY r.row_no) - 1 AS row_no,
    name, lead_actor, try_cast(rating AS BIGINT) AS rating, extra_columns,
    [list_filter(other_cells, lambda c: c.column_name = n)[1].cell FOR n IN extra_columns]
        AS extra_cells
FROM layouts JOIN submission_rows r USING (submission_id)
"""

PARTITION_CATALOG = f"""
WITH {VERDICTS},
registered AS (
    SELECT filename, min(submitted_at) AS registered_at, count(*) AS n_versions
    FROM verdicts WHERE accepted GROUP BY filename
)
SELECT filename AS partition_key, registered_at, n_versions, submission_id,
    submitted_at AS updated_at, n_rows
FROM registered JOIN current_lists USING (filename)
"""

PARTITION_RELOAD = f"""
WITH {VERDICTS}, {CSV_FILES}
SELECT * FROM published
UNION ALL
SELECT filename, NULL, name, lead_actor, rating
FROM file_records ANTI JOIN current_lists USING (filename)
"""

EXPIRE_SUBMISSIONS = f"""
WITH {VERDICTS},
replaced AS (
    SELECT submission_id, accepted, lead(submitted_at) OVER (
        PARTITION BY filename, accepted ORDER BY submitted_at, submission_id
    ) AS replaced_at
    FROM verdicts
),
counts AS (SELECT submission_id, count(*) AS n FROM submission_rows GROUP BY submission_id)
SELECT submission_id, CASE
        WHEN accepted IS NULL THEN 'orphan' WHEN NOT accepted THEN 'rejected'
        WHEN replaced_at IS NULL THEN 'current'
        WHEN replaced_at < TIMESTAMP '2025-06-01' THEN 'expired' ELSE 'retained' END AS state,
    coalesce(n, 0) AS n_rows,
    CASE WHEN state IN ('current', 'retained') THEN n_rows ELSE 0 END AS n_rows_left
FROM replaced FULL JOIN counts USING (submission_id)
"""
