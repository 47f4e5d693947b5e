"""DuckDB reference queries for the whole-table jobs."""

from quayside.plans.common_sql import LATEST_RECORDS, trim_lower

SCAN_TABLE = "SELECT * FROM raw_planets"

PROJECT_SELECT = "SELECT name, homeworld, mass FROM raw_people"

PROJECT_RENAME = "SELECT * RENAME (name AS homeworld_name) FROM raw_planets"

PROJECT_REPLACE_COLUMN = f"""
SELECT * REPLACE ({trim_lower("climate")} AS climate, {trim_lower("terrain")} AS terrain) FROM raw_planets
"""

SINK_TABLE_OVERWRITE = f"WITH {LATEST_RECORDS} SELECT * FROM people"

SINK_CSV = """
SELECT submission_id, row_no, name, lead_actor, rating,
    list_filter(other_cells, lambda entry: entry.column_name = 'notes')[1].cell AS notes
FROM submission_rows
"""
