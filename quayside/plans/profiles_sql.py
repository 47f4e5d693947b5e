"""DuckDB reference queries for the exact profiling jobs."""

from quayside.plans.common_sql import (
    BIRTH_YEAR,
    FETCHED,
    HEIGHT,
    MASS,
    PERSON_TEXT_COLUMNS,
    PLACEHOLDERS,
    PLANET_TEXT_COLUMNS,
    null_if_placeholder,
    decimal,
    trim_lower,
    integer,
)

_COLUMNS = [
    (table, name)
    for table, names in (
        ("raw_people", PERSON_TEXT_COLUMNS),
        ("raw_planets", PLANET_TEXT_COLUMNS),
    )
    for name in names
]
_UNPIVOTED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}', '{name}', {name} FROM {t}" for t, name in _COLUMNS
)
_CELLS_CTE = f"""
text_columns(table_name, column_name) AS (VALUES {", ".join(map(repr, _COLUMNS))}),
texts(table_name, column_name, token) AS ({_UNPIVOTED_CELLS_SQL}),
cells AS (
    SELECT *, {null_if_placeholder("token")} AS value, value IS NULL AS missing, {decimal("token")} AS number,
        {integer("token")} AS whole
    FROM texts
)"""


def _build_numeric_values_sql(table: str) -> str:
    return f"""
    SELECT unnest(['height', 'mass', 'birth_year']) AS column_name,
        unnest([{HEIGHT}, {MASS}, {BIRTH_YEAR}]) AS value
    FROM {table}"""


PLACEHOLDER_CENSUS = f"""
WITH {_CELLS_CTE}
SELECT table_name, column_name, token, count(*) AS n_rows, token IN {PLACEHOLDERS} AS listed
FROM texts WHERE {trim_lower("token")} IN {PLACEHOLDERS} OR {trim_lower("token")} = 'n/a' GROUP BY ALL
"""

PROFILE_RAW_COLUMNS = f"""
WITH {_CELLS_CTE}
SELECT table_name, column_name, count(missing) AS n_rows, count(*) FILTER (missing) AS n_missing,
    count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length,
    count(number) AS n_numeric, min(number) AS min_number, max(number) AS max_number
FROM text_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
"""

CHECK_FIELD_RULES = f"""
WITH {_CELLS_CTE},
judged AS (
    SELECT *, CASE value_type WHEN 'int' THEN whole WHEN 'double' THEN number END AS fitted
    FROM field_rules JOIN text_columns USING (table_name, column_name)
    LEFT JOIN cells USING (table_name, column_name)
),
counts AS (
    SELECT rule_id, count(*) FILTER (required AND missing) AS null_failures,
        count(value) FILTER (value_type IN ('int', 'double') AND fitted IS NULL) AS type_failures,
        count(*) FILTER (fitted < min_value OR fitted > max_value) AS range_failures
    FROM judged GROUP BY rule_id
)
SELECT rule_id, null_failures IS NOT NULL AS present, null_failures, type_failures, range_failures,
    coalesce(null_failures + type_failures + range_failures = 0, false) AS passed
FROM field_rules LEFT JOIN counts USING (rule_id)
"""

LEARN_FIELD_BOUNDS = f"""
WITH {FETCHED},
sorted AS (
    SELECT column_name, list(value ORDER BY value) AS items, count(*) AS n
    FROM ({_build_numeric_values_sql("raw_people")}) WHERE value IS NOT NULL GROUP BY column_name
),
bounds AS (
    SELECT column_name, items[(n + 3) // 4] AS q1, items[(3 * n + 3) // 4] AS q3,
        round(q1 - 3 * (q3 - q1), 6) AS min_value, round(q3 + 3 * (q3 - q1), 6) AS max_value
    FROM sorted
)
SELECT column_name, min_value, max_value, count(value) AS n_new,
    count(*) FILTER (value < min_value) AS n_below, count(*) FILTER (value > max_value) AS n_above
FROM (VALUES ('height'), ('mass'), ('birth_year')) names(column_name)
LEFT JOIN bounds USING (column_name) LEFT JOIN ({_build_numeric_values_sql("fetched_people")}) USING (column_name)
GROUP BY ALL
"""
