"""DuckDB reference query for the final output of the drop folder stream."""

from quayside.plans.common_sql import CSV_FILES

STREAM_FILM_FILES = f"""
WITH {CSV_FILES}
SELECT filename AS partition_key, name, lead_actor, rating
FROM file_records JOIN file_checks USING (filename) WHERE passed
"""
