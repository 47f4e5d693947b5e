"""DuckDB reference queries for the cleaning jobs."""

from quayside.plans.common_sql import (
    BIRTH_YEAR,
    HEIGHT,
    MASS,
    PERSON_TEXT_COLUMNS,
    PLACEHOLDERS,
    ROTATION_PERIOD,
    null_if_placeholder,
    decimal,
    trim_lower,
    integer,
)


def _parse_count_sql(name: str) -> str:
    return f"""{integer(f"replace({name}, ',', '')")} AS {name}"""


def _parse_tags_sql(name: str) -> str:
    tags = f"list_transform(string_split({null_if_placeholder(name)}, ','), lambda part: {trim_lower('part')})"
    is_first_occurrence = f"tag <> '' AND list_position({tags}, tag) = place"
    return f"list_filter({tags}, lambda tag, place: {is_first_occurrence}) AS {name}"


CLEAN_SENTINELS = f"""
SELECT * REPLACE ({", ".join(f"{null_if_placeholder(name)} AS {name}" for name in PERSON_TEXT_COLUMNS)})
FROM raw_people
"""

CLEAN_PEOPLE = f"""
SELECT * REPLACE ({HEIGHT} AS height, {MASS} AS mass, {BIRTH_YEAR} AS birth_year)
FROM ({CLEAN_SENTINELS})
"""

CLEAN_PLANETS = (
    f"SELECT * REPLACE ({ROTATION_PERIOD} AS rotation_period) FROM raw_planets"
)

CLEAN_PLANETS_FULL = f"""
SELECT url, edited, {null_if_placeholder("name")} AS name, {_parse_count_sql("rotation_period")},
    {_parse_count_sql("orbital_period")}, {_parse_count_sql("diameter")}, {_parse_count_sql("population")},
    {decimal("replace(gravity, 'g', '')")} AS gravity,
    {decimal("replace(surface_water, '%', '')")} AS surface_water,
    {_parse_tags_sql("climate")}, {_parse_tags_sql("terrain")}
FROM raw_planets
"""

QUARANTINE_UNPARSABLE = f"""
WITH checked(table_name, url, edited, column_name, raw_value, number) AS (
    SELECT 'raw_people', url, edited, 'height', height, {HEIGHT} FROM raw_people
    UNION ALL SELECT 'raw_people', url, edited, 'mass', mass, {MASS} FROM raw_people
    UNION ALL
    SELECT 'raw_people', url, edited, 'birth_year', birth_year, {BIRTH_YEAR} FROM raw_people
    UNION ALL
    SELECT 'raw_planets', url, edited, 'rotation_period', rotation_period, {ROTATION_PERIOD}
    FROM raw_planets
)
SELECT table_name, url, edited, column_name, raw_value, count(*) AS n_rows
FROM checked
WHERE number IS NULL AND raw_value IS NOT NULL
    AND (table_name = 'raw_planets' OR raw_value NOT IN {PLACEHOLDERS})
GROUP BY ALL
"""

CLEAN_CAST_INT = (
    f"SELECT url, edited, height AS raw_value, {HEIGHT} AS height FROM raw_people"
)

CLEAN_GROUPED_NUMBER = (
    f"SELECT url, edited, mass AS raw_value, {MASS} AS mass FROM raw_people"
)

CLEAN_UNIT_NUMBER = f"""
SELECT url, edited, birth_year AS raw_value, {BIRTH_YEAR} AS birth_year FROM raw_people
"""
