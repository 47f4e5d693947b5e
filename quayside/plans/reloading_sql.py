"""DuckDB reference queries for the reloading jobs."""

from quayside.plans.common_sql import CSV_FILES, VERDICTS

_OLD_AND_NEW_CTES = f"""{VERDICTS}, {CSV_FILES},
old_rows AS (SELECT filename, name, lead_actor, rating FROM file_records),
new_rows AS (
    SELECT * FROM old_rows ANTI JOIN current_lists USING (filename)
    UNION ALL
    SELECT partition_key, nullif(name, ''), nullif(lead_actor, ''), rating FROM published
)"""

RELOAD_FILM_KEY = f"""
WITH {_OLD_AND_NEW_CTES}
SELECT filename AS partition_key, name, lead_actor, rating
FROM new_rows WHERE filename IN ('weekly_picks.csv', 'archive_full.csv')
UNION ALL
SELECT * FROM old_rows WHERE filename NOT IN ('weekly_picks.csv', 'archive_full.csv')
"""

BACKFILL_FILM_KEYS = f"""
WITH {_OLD_AND_NEW_CTES},
added AS (FROM new_rows EXCEPT ALL FROM old_rows),
removed AS (FROM old_rows EXCEPT ALL FROM new_rows),
counted AS (
    SELECT filename,
        (SELECT count(*) FROM added WHERE filename = f.filename) AS n_added,
        (SELECT count(*) FROM removed WHERE filename = f.filename) AS n_removed,
        (SELECT count(*) FROM new_rows WHERE filename = f.filename) AS n_rows
    FROM (SELECT filename FROM film_files UNION SELECT filename FROM current_lists) f
)
SELECT filename AS partition_key, CASE
        WHEN filename NOT IN (SELECT filename FROM film_files) THEN 'missing'
        WHEN n_added + n_removed > 0 THEN 'stale' ELSE 'fresh' END AS state,
    n_added, n_removed, n_rows
FROM counted
"""

COMPACT_FILM_TABLE = f"""
WITH {VERDICTS}
SELECT filename AS partition_key, submission_id, name, lead_actor, rating
FROM current_lists LEFT JOIN published USING (submission_id)
"""
