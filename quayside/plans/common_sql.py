"""DuckDB SQL fragments shared by the reference queries.

The SQL favors readability over performance and shares no logic with the jobs it verifies.
"""

PLACEHOLDERS = "('unknown', 'none', 'null', 'na', '')"
PERSON_TEXT_COLUMNS = (
    "url name height mass hair_color skin_color eye_color birth_year gender homeworld "
    "created edited"
).split()
PLANET_TEXT_COLUMNS = (
    "url name rotation_period orbital_period diameter climate gravity terrain surface_water "
    "population created edited"
).split()


def null_if_placeholder(expr: str) -> str:
    """Return SQL that replaces placeholder values with null."""
    return f"(CASE WHEN {expr} NOT IN {PLACEHOLDERS} THEN {expr} END)"


def trim_lower(expr: str) -> str:
    """Return SQL that trims spaces from a string and lowercases it."""
    return f"lower(trim({expr}, ' '))"


def integer(expr: str, dtype: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN try_cast({expr} AS {dtype}) END)"


def decimal(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast({expr} AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({parsed})"
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


def text_fields(*names: str) -> str:
    """Return a select list that extracts fields of the JSON ``record`` as strings."""
    return ", ".join(
        f"json_extract_string(record, '$.{name}') AS {name}" for name in names
    )


def list_fields(*names: str) -> str:
    """Return a select list that extracts fields of the JSON ``record`` as string arrays."""
    return ", ".join(
        f"CASE WHEN json_type(record, '$.{name}') = 'ARRAY' "
        f"THEN json_extract_string(record, '$.{name}[*]') END AS {name}"
        for name in names
    )


HEIGHT = integer("height", "INTEGER")
MASS = decimal("replace(mass, ',', '')")
BIRTH_YEAR = (
    f"""try_cast(trunc({decimal("replace(birth_year, 'BBY', '')")}) AS INTEGER)"""
)
ROTATION_PERIOD = integer("rotation_period", "INTEGER")
RESIDENT = f"{null_if_placeholder('name')} AS name, {null_if_placeholder('homeworld')} AS homeworld, {MASS} AS mass"
TRACKED_PERSON = f"""url, {null_if_placeholder("name")} AS name, {HEIGHT} AS height, {MASS} AS mass,
    {BIRTH_YEAR} AS birth_year, {null_if_placeholder("homeworld")} AS homeworld, edited"""

LATEST_RECORDS = """
people AS (SELECT DISTINCT ON (url) * FROM raw_people ORDER BY url, edited DESC),
planets AS (SELECT DISTINCT ON (url) * FROM raw_planets ORDER BY url, edited DESC)"""

RESPONSES = """
documents AS (SELECT *, try_cast(body AS JSON) AS doc FROM api_responses),
responses AS (
    SELECT *, json_extract(doc, '$.results[*]') AS records, CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY'
            OR len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) > 0
            THEN 'no_results'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok' END AS outcome
    FROM documents
),
good AS (SELECT * FROM responses WHERE outcome IN ('ok', 'empty')),
chosen AS (
    SELECT DISTINCT ON (endpoint, request_url) * FROM good
    ORDER BY endpoint, request_url, requested_at DESC, response_id DESC
),
good_records AS (
    SELECT response_id, endpoint, listing_id, requested_at,
        generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM good
),
chosen_records AS (SELECT * FROM good_records SEMI JOIN chosen USING (response_id))"""

FETCHED = f"""{RESPONSES},
fetched_people AS (
    SELECT {text_fields(*PERSON_TEXT_COLUMNS[:-2])},
        {list_fields("films", "species", "vehicles", "starships")},
        {text_fields("created", "edited")}, response_id, record_no
    FROM chosen_records WHERE endpoint = 'people'
),
fetched_planets AS (
    SELECT {text_fields(*PLANET_TEXT_COLUMNS[:-2])}, {list_fields("residents", "films")},
        {text_fields("created", "edited")}, response_id, record_no
    FROM chosen_records WHERE endpoint = 'planets'
)"""

REPORT = """
required(column_name, place) AS (VALUES ('name', 1), ('lead_actor', 2), ('rating', 3)),
declared AS (
    SELECT submission_id, r.column_name, place,
        list_filter(frame_columns, lambda c: c.column_name = r.column_name) AS entries,
        len(entries) > 0 AS listed,
        coalesce(CASE WHEN r.column_name = 'rating'
            THEN entries[1].dtype IN ('int8', 'int16', 'int32', 'int64')
            ELSE entries[1].dtype = 'string' END, false) AS typed
    FROM submissions, required r
),
required_cells AS (
    SELECT d.*, row_no,
        CASE column_name WHEN 'name' THEN name WHEN 'rating' THEN rating ELSE lead_actor END AS cell
    FROM declared d JOIN submission_rows USING (submission_id) WHERE listed
),
failing_cells AS (
    SELECT submission_id, row_no, column_name,
        CASE WHEN cell IS NULL THEN 'not_null' ELSE 'range' END AS rule, cell
    FROM required_cells
    WHERE cell IS NULL OR (column_name = 'rating' AND typed
        AND NOT regexp_full_match(cell, '[+]?0*([0-9]|10)|-0+'))
),
report AS (
    SELECT submission_id, column_name, 'present' AS rule, (NOT listed)::BIGINT AS failures,
        place AS turn
    FROM declared
    UNION ALL
    SELECT submission_id, column_name, 'type', (NOT typed)::BIGINT, place * 10 + 2
    FROM declared WHERE listed
    UNION ALL
    SELECT submission_id, column_name, r.rule, (
        SELECT count(*) FROM failing_cells f
        WHERE f.submission_id = d.submission_id AND f.column_name = d.column_name
            AND f.rule = r.rule
    ), place * 10 + step
    FROM declared d, (VALUES ('not_null', 1), ('range', 3)) r(rule, step)
    WHERE listed AND (r.rule = 'not_null' OR (column_name = 'rating' AND typed))
)"""

VERDICTS = rf"""{REPORT},
failures AS (
    SELECT submission_id, column_name, rule, turn FROM report WHERE failures > 0
    UNION ALL
    SELECT submission_id, NULL, 'key', 0 FROM submissions
    WHERE filename IS NULL OR left(filename, 1) IN ('', '_', '.') OR contains(filename, '..')
        OR translate(filename, '/\*?[]{{}}', '') <> filename
),
verdicts AS (
    SELECT s.*, f.rule IS NULL AS accepted, f.rule AS failed_rule, f.column_name AS failed_column,
        (SELECT count(*) FROM submission_rows r WHERE r.submission_id = s.submission_id) AS n_rows
    FROM submissions s
    LEFT JOIN (SELECT DISTINCT ON (submission_id) * FROM failures ORDER BY submission_id, turn) f
        USING (submission_id)
),
accepted_rows AS (
    SELECT filename AS partition_key, submission_id, name, lead_actor,
        try_cast(rating AS BIGINT) AS rating
    FROM verdicts JOIN submission_rows USING (submission_id) WHERE accepted
),
current_lists AS (
    SELECT DISTINCT ON (filename) * FROM verdicts WHERE accepted
    ORDER BY filename, submitted_at DESC, submission_id DESC
),
published AS (SELECT * FROM accepted_rows SEMI JOIN current_lists USING (submission_id))"""

CSV_FILES = rf"""
token_lists AS (
    SELECT filename, regexp_extract_all(
        regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(10),
        '("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)'
    ) AS tokens
    FROM film_files
),
tokens AS (
    SELECT filename, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM token_lists
),
cells AS (
    SELECT filename, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY filename ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no
    FROM tokens
),
lines AS (
    SELECT filename, list(cell ORDER BY place) AS cells,
        row_number() OVER (PARTITION BY filename ORDER BY line_no) - 2 AS row_no
    FROM cells GROUP BY filename, line_no HAVING count(*) > 1 OR max(raw) <> ''
),
headers AS (
    SELECT f.filename, coalesce(cells, []) AS header
    FROM film_files f LEFT JOIN lines l ON l.filename = f.filename AND row_no = -1
),
file_records AS (
    SELECT *, nullif(cells[list_position(header, 'name')], '') AS name,
        nullif(cells[list_position(header, 'lead_actor')], '') AS lead_actor,
        nullif(cells[list_position(header, 'rating')], '') AS rating_cell,
        {integer("rating_cell")} AS rating
    FROM lines JOIN headers USING (filename) WHERE row_no >= 0
),
file_checks AS (
    SELECT filename,
        (3 - len(list_intersect(h.header, ['name', 'lead_actor', 'rating'])))::INTEGER AS n_absent,
        count(row_no) AS n_rows,
        count(*) FILTER (len(cells) <> len(h.header)) AS n_ragged,
        count(row_no) FILTER (
            ('name' IN h.header AND name IS NULL)
            OR ('lead_actor' IN h.header AND lead_actor IS NULL)
            OR ('rating' IN h.header AND rating_cell IS NULL)
        ) AS n_incomplete,
        count(rating_cell) FILTER (rating IS NULL OR rating NOT BETWEEN 0 AND 10) AS n_bad_ratings,
        n_absent + n_ragged + n_incomplete + n_bad_ratings = 0 AS passed
    FROM headers h LEFT JOIN file_records USING (filename) GROUP BY filename, h.header
)"""
