"""DuckDB reference queries for the feedback jobs that have exact results."""

from quayside.plans.common_sql import REPORT, VERDICTS, trim_lower

CHECK_REPORT = f"""
WITH {REPORT}
SELECT submission_id, column_name, rule, failures, failures = 0 AS passed FROM report
"""

CHECK_TYPES = f"{CHECK_REPORT} WHERE rule = 'type'"

CHECK_NOT_NULL = f"{CHECK_REPORT} WHERE rule = 'not_null'"

CHECK_RANGE = f"{CHECK_REPORT} WHERE rule = 'range'"

CHECK_FAILURE_CASES = f"WITH {REPORT} SELECT * FROM failing_cells"

# DuckDB measures edit distance in bytes, so replace each non-ASCII character with one byte first.
CHECK_COLUMNS = f"""
WITH {REPORT},
submitted AS (
    SELECT submission_id, generate_subscripts(frame_columns, 1) AS position,
        unnest(frame_columns).column_name AS suggestion
    FROM submissions
),
candidates AS (
    SELECT *, levenshtein(
        regexp_replace({trim_lower("suggestion")}, '[^[:ascii:]]', '?', 'g'), column_name
    )::INTEGER AS distance
    FROM submitted, required
    WHERE suggestion NOT IN ('name', 'lead_actor', 'rating') AND distance <= 2
)
SELECT DISTINCT ON (submission_id, column_name) submission_id, column_name, suggestion, distance
FROM declared LEFT JOIN candidates USING (submission_id, column_name) WHERE NOT listed
ORDER BY distance, position
"""

CHECK_PARTITION_KEYS = r"""
WITH names AS (
    SELECT coalesce(filename, '') AS filename, count(*) AS n_submissions FROM submissions GROUP BY 1
)
SELECT filename, CASE
        WHEN filename = '' THEN 'empty'
        WHEN translate(filename, '/\', '') <> filename OR contains(filename, '..') THEN 'path'
        WHEN translate(filename, '*?[]{}', '') <> filename THEN 'pattern'
        WHEN left(filename, 1) IN ('_', '.') THEN 'hidden'
        WHEN count(*) OVER (PARTITION BY lower(filename)) > 1 THEN 'case_clash'
        ELSE 'ok' END AS verdict,
    n_submissions
FROM names
"""

CHECK_REPEATED_FILMS = f"""
SELECT submission_id, {trim_lower("name")} AS name, {trim_lower("lead_actor")} AS lead_actor,
    count(*) AS n_rows, min(row_no) AS first_row_no, count(DISTINCT rating) AS n_ratings
FROM submission_rows r WHERE r.name IS NOT NULL AND r.lead_actor IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SALVAGE_REJECTED_ROWS = rf"""
WITH {VERDICTS},
rejected_rows AS (
    SELECT r.*,
        try_cast(regexp_extract(rating, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS BIGINT) AS whole
    FROM submission_rows r JOIN verdicts USING (submission_id) WHERE NOT accepted
)
SELECT submission_id, row_no, name, lead_actor, whole AS rating, CASE
    WHEN name IS NULL THEN 'no_name' WHEN lead_actor IS NULL THEN 'no_lead_actor'
    WHEN r.rating IS NULL THEN 'no_rating' WHEN whole IS NULL THEN 'not_whole'
    WHEN whole NOT BETWEEN 0 AND 10 THEN 'out_of_range' ELSE 'usable' END AS verdict
FROM rejected_rows r
"""

CONTRACT_CHANGE_IMPACT = f"""
WITH {VERDICTS},
judged AS (
    SELECT submission_id, rating NOT BETWEEN 1 AND 10 AS bad_rating,
        length(trim(name, ' ')) NOT BETWEEN 1 AND 200
            OR length(trim(lead_actor, ' ')) NOT BETWEEN 1 AND 200 AS bad_text
    FROM published
)
SELECT filename AS partition_key, n_rows, count(*) FILTER (bad_rating) AS n_bad_rating,
    count(*) FILTER (bad_text) AS n_bad_text, count(*) FILTER (bad_rating OR bad_text) AS n_failing,
    n_failing = 0 AS still_accepted
FROM current_lists LEFT JOIN judged USING (submission_id) GROUP BY filename, n_rows
"""
