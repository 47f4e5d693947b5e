"""DuckDB reference queries for the refresh pipelines."""

from quayside.plans.common_sql import FETCHED, RESIDENT, ROTATION_PERIOD

INGEST_PEOPLE = (
    f"WITH {FETCHED} SELECT * EXCLUDE (response_id, record_no) FROM fetched_people"
)

REFRESH_PLANETS = f"""
WITH {FETCHED}
SELECT * EXCLUDE (response_id, record_no) REPLACE ({ROTATION_PERIOD} AS rotation_period)
FROM fetched_planets
"""

REFRESH_HOMEWORLDS = f"""
WITH {FETCHED}
SELECT p.*, w.name AS homeworld_name, w.url
FROM (SELECT {RESIDENT} FROM fetched_people) p LEFT JOIN fetched_planets w ON p.homeworld = w.url
"""
