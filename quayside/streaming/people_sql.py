"""DuckDB reference queries for the final output of the people streaming jobs."""

from quayside.plans.common_sql import (
    LATEST_RECORDS,
    PERSON_TEXT_COLUMNS,
    RESIDENT,
    RESPONSES,
    TRACKED_PERSON,
    text_fields,
)

STREAM_PEOPLE_UPSERT = f"""
WITH {RESPONSES},
arrived AS (
    SELECT {text_fields(*PERSON_TEXT_COLUMNS)}, response_id, record_no
    FROM good_records WHERE endpoint = 'people'
)
SELECT DISTINCT ON (url) {TRACKED_PERSON}, response_id
FROM arrived WHERE url IS NOT NULL AND edited IS NOT NULL
ORDER BY url, edited DESC, response_id DESC, record_no DESC
"""

STREAM_HOMEWORLDS = f"""
WITH {LATEST_RECORDS}
SELECT p.*, w.name AS homeworld_name
FROM (SELECT DISTINCT url AS person_url, edited, {RESIDENT} FROM raw_people) p
LEFT JOIN planets w ON p.homeworld = w.url
"""
