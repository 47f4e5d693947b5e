"""DuckDB reference query for cleaning endpoints with no declared schema."""

from quayside.plans.common_sql import (
    BIRTH_YEAR,
    HEIGHT,
    MASS,
    RESPONSES,
    null_if_placeholder,
)
from quayside.plans.service_sql import SOURCE_RECORDS_INFER

CLEAN_ANY_ENDPOINT = f"""
WITH {RESPONSES},
given AS (
    SELECT response_id, record_no, f.key AS field_name, f.value
    FROM chosen_records, json_each(record) f WHERE f.type <> 'NULL'
),
landed AS (
    SELECT *, {null_if_placeholder("(value ->> '$')")} AS text, text AS height, text AS mass,
        text AS birth_year, endpoint || '/' || field_name AS measure, CASE
            WHEN measure = 'people/mass' THEN 'double'
            WHEN measure IN ('people/height', 'people/birth_year', 'planets/rotation_period')
                THEN 'int'
            ELSE inferred_type END AS column_type
    FROM chosen_records JOIN ({SOURCE_RECORDS_INFER}) USING (endpoint)
    LEFT JOIN given USING (response_id, record_no, field_name)
)
SELECT endpoint, response_id, record_no::INTEGER AS record_no, field_name, column_type, CASE
        WHEN column_type IN ('string', 'bigint', 'boolean') THEN text
        WHEN column_type = 'int' THEN CASE
            WHEN inferred_type = 'double' OR field_name = 'birth_year' THEN {BIRTH_YEAR}
            ELSE {HEIGHT} END::VARCHAR
        END AS cell,
    CASE WHEN column_type = 'double' THEN {MASS} END AS double_value,
    CASE column_type
        WHEN 'array' THEN json_array_length(value)
        WHEN 'struct' THEN len(list_filter(json_type(value, '$.*'), lambda kind: kind <> 'NULL'))
        END::INTEGER AS n_items
FROM landed
"""
