"""DuckDB reference queries for the API response jobs."""

from quayside.plans.common_sql import RESPONSES, text_fields

SOURCE_PAGED_API = f"""
WITH {RESPONSES},
tries AS (
    SELECT *, outcome IN ('ok', 'empty') AS fetched,
        row_number() OVER (PARTITION BY request_url ORDER BY requested_at, response_id) AS attempt
    FROM responses QUALIFY attempt <= 3
),
stops AS (
    SELECT request_url, coalesce(min(attempt) FILTER (fetched), max(attempt)) AS attempt
    FROM tries GROUP BY request_url
)
SELECT request_url, attempt::INTEGER AS attempts, fetched, response_id, http_status,
    CASE WHEN fetched THEN len(records) END AS n_records
FROM tries JOIN stops USING (request_url, attempt)
"""

FETCH_COLLECTIONS = f"""
WITH RECURSIVE answers AS (
    SELECT p.request_url AS page_url, response_id, n_records, try_cast(body AS JSON) AS doc,
        CASE WHEN json_type(doc, '$.next') = 'VARCHAR' THEN doc ->> '$.next' END AS next_url,
        CASE WHEN json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.count' AS BIGINT) END AS n_announced
    FROM ({SOURCE_PAGED_API}) p JOIN api_responses USING (response_id) WHERE fetched
),
starts AS (SELECT DISTINCT request_url AS start_url FROM api_responses WHERE page_no = 1),
seeds AS (
    SELECT start_url, start_url AS page_url FROM starts
    UNION
    SELECT start_url,
        start_url[:-2] || unnest(generate_series(2, ceil(n_announced / n_records)::BIGINT))
    FROM starts JOIN answers ON page_url = start_url
    WHERE ends_with(start_url, 'page=1') AND next_url IS NOT NULL AND n_records > 0
),
reached AS (
    FROM seeds
    UNION
    SELECT start_url, next_url FROM reached JOIN answers USING (page_url) WHERE next_url IS NOT NULL
)
SELECT start_url, page_url, response_id IS NOT NULL AS fetched, response_id, n_records
FROM reached LEFT JOIN answers USING (page_url)
"""

SOURCE_JSON_ENVELOPE = f"""
WITH {RESPONSES}
SELECT response_id, coalesce(record_no, 0)::INTEGER AS record_no, r.endpoint, outcome,
    {text_fields("url", "name")}
FROM responses r LEFT JOIN good_records USING (response_id)
"""

SOURCE_RECORDS_INFER = f"""
WITH {RESPONSES},
fields AS (
    SELECT endpoint, f.key AS field_name, CASE
        WHEN f.type NOT IN ('BIGINT', 'UBIGINT') THEN nullif(f.type, 'NULL')
        WHEN try_cast(f.value AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END AS kind
    FROM chosen_records, json_each(record) f
)
SELECT endpoint, field_name, CASE
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS inferred_type,
    count(*) AS n_present, count(*) - count(kind) AS n_null
FROM fields GROUP BY endpoint, field_name
"""

RECORD_SCHEMA_DRIFT = f"""
WITH {RESPONSES},
days AS (
    SELECT *, lag(fetch_day) OVER (PARTITION BY endpoint ORDER BY fetch_day) AS day_before
    FROM (SELECT DISTINCT endpoint, requested_at::DATE AS fetch_day FROM good_records)
),
shapes AS (
    SELECT endpoint, requested_at::DATE AS seen_on, f.key AS field_name, CASE
            WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(f.type)
            ELSE 'number' END AS kind,
        count(*) AS n_records
    FROM good_records, json_each(record) f WHERE f.type <> 'NULL' GROUP BY ALL
)
SELECT endpoint, fetch_day, field_name, kind,
    CASE WHEN max(seen_on) = fetch_day THEN 'appeared' ELSE 'vanished' END AS change,
    max(n_records) AS n_records
FROM days JOIN shapes USING (endpoint)
WHERE day_before IS NOT NULL AND seen_on IN (fetch_day, day_before)
GROUP BY endpoint, fetch_day, field_name, kind HAVING count(*) = 1
"""

LISTING_COMPLETENESS = f"""
WITH {RESPONSES},
asked AS (
    SELECT endpoint, listing_id, count(*) AS n_requests, count(DISTINCT request_url) AS n_pages
    FROM api_responses GROUP BY ALL
),
answered AS (
    SELECT endpoint, listing_id, count(*) AS good_pages,
        max(try_cast(json_extract(doc, '$.count') AS BIGINT))
            FILTER (json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')) AS declared_count
    FROM chosen GROUP BY ALL
),
received AS (
    SELECT endpoint, listing_id, count(*) AS records,
        count(DISTINCT json_extract_string(record, '$.url')) AS urls
    FROM chosen_records GROUP BY ALL
)
SELECT endpoint, listing_id, n_requests, n_pages, coalesce(good_pages, 0) AS n_good_pages,
    coalesce(records, 0) AS n_records, coalesce(urls, 0) AS n_urls, declared_count,
    coalesce(n_good_pages = n_pages AND n_urls = declared_count, false) AS complete
FROM asked
LEFT JOIN answered USING (endpoint, listing_id) LEFT JOIN received USING (endpoint, listing_id)
"""

FOLLOW_NEXT_LINKS = f"""
WITH RECURSIVE {RESPONSES},
answers AS MATERIALIZED (
    SELECT DISTINCT ON (request_url) request_url,
        CASE WHEN json_type(doc, '$.next') = 'VARCHAR'
            THEN json_extract_string(doc, '$.next') END AS next_url
    FROM good ORDER BY request_url, requested_at DESC, response_id DESC
),
walks(start_url, page_url, visited) AS (
    SELECT DISTINCT request_url, request_url, [request_url] FROM api_responses WHERE page_no = 1
    UNION ALL
    SELECT start_url, next_url, list_append(visited, next_url)
    FROM walks JOIN answers ON request_url = page_url WHERE NOT list_contains(visited, next_url)
)
SELECT start_url, page_url, (len(visited) - 1)::INTEGER AS hops, CASE
    WHEN request_url IS NULL THEN 'unanswered'
    WHEN next_url IS NULL THEN 'last'
    WHEN list_contains(visited, next_url) THEN 'loop'
    ELSE 'linked' END AS state
FROM walks LEFT JOIN answers ON request_url = page_url
"""
