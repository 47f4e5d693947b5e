"""DuckDB reference queries for the final output of the submission streaming jobs."""

from quayside.plans.common_sql import VERDICTS

STREAM_SUBMISSIONS = f"WITH {VERDICTS} SELECT * FROM published"

STREAM_VERDICT_COUNTS = f"""
WITH {VERDICTS}
SELECT submitted_at::DATE AS submitted_day, coalesce(failed_rule, 'accepted') AS outcome,
    count(*) AS n_submissions, sum(n_rows)::BIGINT AS n_rows
FROM verdicts GROUP BY ALL
"""

STREAM_UNFIXED_REJECTIONS = f"""
WITH {VERDICTS}
SELECT submission_id, filename, submitter, submitted_at + INTERVAL 24 HOUR AS deadline
FROM verdicts r
WHERE NOT accepted AND deadline < (SELECT max(submitted_at) FROM submissions) AND NOT EXISTS (
    FROM verdicts a WHERE a.accepted AND a.filename = r.filename
        AND a.submitted_at BETWEEN r.submitted_at AND r.submitted_at + INTERVAL 24 HOUR
)
"""
