"""DuckDB reference queries for the submission history jobs."""

from quayside.plans.common_sql import VERDICTS

SUBMISSION_ROUNDS = f"""
WITH {VERDICTS},
numbered AS (
    SELECT *, 1 + count(*) FILTER (accepted) OVER (
        PARTITION BY filename ORDER BY submitted_at, submission_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS round_no
    FROM verdicts WHERE filename IS NOT NULL
)
SELECT filename, round_no, count(*) AS attempts, min(submitted_at) AS started_at,
    date_sub('second', min(submitted_at), max(submitted_at)) AS seconds,
    max(submission_id) FILTER (accepted) AS accepted_id
FROM numbered GROUP BY filename, round_no
"""

FILMS_AS_OF = f"""
WITH {VERDICTS},
current_then AS (
    SELECT DISTINCT ON (filename) submission_id FROM verdicts
    WHERE accepted AND received_at < TIMESTAMP '2025-04-01'
    ORDER BY filename, submitted_at DESC, submission_id DESC
)
SELECT * FROM accepted_rows SEMI JOIN current_then USING (submission_id)
"""

RESUBMISSION_CHANGES = f"""
WITH {VERDICTS},
steps AS (
    SELECT submission_id, lag(submission_id) OVER (
        PARTITION BY filename ORDER BY submitted_at, submission_id
    ) AS previous_id
    FROM verdicts WHERE accepted
),
previous_rows AS (
    SELECT partition_key, s.submission_id, name, lead_actor, rating
    FROM steps s JOIN accepted_rows r ON r.submission_id = s.previous_id
)
SELECT *, count(*) AS delta FROM (FROM accepted_rows EXCEPT ALL FROM previous_rows) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM previous_rows EXCEPT ALL FROM accepted_rows) GROUP BY ALL
"""

DUPLICATE_SUBMISSIONS = f"""
WITH {VERDICTS},
contents AS (
    SELECT submission_id, list_sort(list((name, lead_actor, rating))) AS content
    FROM accepted_rows GROUP BY submission_id
)
SELECT submission_id, filename, first(submission_id) OVER alike AS original_id,
    filename = first(filename) OVER alike AS same_key, n_rows
FROM contents JOIN verdicts USING (submission_id)
WINDOW alike AS (PARTITION BY content ORDER BY submitted_at, submission_id)
QUALIFY submission_id <> original_id
"""
