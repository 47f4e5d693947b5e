"""DuckDB reference queries for the change tracking and upsert jobs."""

from quayside.plans.common_sql import (
    FETCHED,
    LATEST_RECORDS,
    PLANET_TEXT_COLUMNS,
    RESIDENT,
    TRACKED_PERSON,
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in PLANET_TEXT_COLUMNS[1:-2]
)


def _build_latest_fetched_sql(table: str) -> str:
    return f"""
    SELECT DISTINCT ON (url) * FROM {table} WHERE url IS NOT NULL AND edited IS NOT NULL
    ORDER BY url, edited DESC, response_id DESC, record_no DESC"""


def _build_homeworlds_sql(condition: str) -> str:
    def build_latest_sql(table: str) -> str:
        return f"(SELECT DISTINCT ON (url) * FROM {table} WHERE {condition} ORDER BY edited DESC)"

    return f"""
    SELECT p.*, w.name AS homeworld_name
    FROM (SELECT url AS person_url, {RESIDENT} FROM {build_latest_sql("raw_people")}) p
    LEFT JOIN {build_latest_sql("raw_planets")} w ON p.homeworld = w.url"""


UPSERT_PEOPLE = f"""
WITH {LATEST_RECORDS}, {FETCHED},
incoming AS ({_build_latest_fetched_sql("fetched_people")})
SELECT {TRACKED_PERSON}, 'kept' AS action FROM people p
WHERE NOT EXISTS (FROM incoming i WHERE i.url = p.url AND i.edited > p.edited)
UNION ALL
SELECT {TRACKED_PERSON},
    CASE WHEN url IN (SELECT url FROM people) THEN 'updated' ELSE 'inserted' END
FROM incoming i WHERE NOT EXISTS (FROM people p WHERE p.url = i.url AND p.edited >= i.edited)
"""

PLANET_REFRESH_CHANGES = f"""
WITH {LATEST_RECORDS}, {FETCHED},
compared AS (
    SELECT coalesce(o.url, n.url) AS url,
        CASE WHEN o.url IS NULL THEN 'added' WHEN n.url IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        list_filter([{_CHANGED_COLUMNS}], lambda c: c IS NOT NULL AND o.url = n.url)
            AS changed_columns,
        o.edited AS old_edited, n.edited AS new_edited
    FROM planets o FULL JOIN ({_build_latest_fetched_sql("fetched_planets")}) n ON o.url = n.url
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""

PEOPLE_HISTORY = f"""
WITH versions AS (SELECT DISTINCT url, edited, {RESIDENT} FROM raw_people),
starts AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY url ORDER BY edited)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
        OR homeworld IS DISTINCT FROM lag(homeworld) OVER w
        OR mass IS DISTINCT FROM lag(mass) OVER w
)
SELECT url, (row_number() OVER w)::INTEGER AS period_no, name, homeworld, mass,
    edited AS valid_from, lead(edited) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY url ORDER BY edited)
"""

HOMEWORLDS_INCREMENTAL = f"""
SELECT n.*, CASE
    WHEN o.person_url IS NULL THEN 'added' WHEN n IS DISTINCT FROM o THEN 'changed'
    ELSE 'same' END AS change
FROM ({_build_homeworlds_sql("true")}) n
LEFT JOIN ({_build_homeworlds_sql("edited < '2025-06'")}) o ON n.person_url = o.person_url
"""
