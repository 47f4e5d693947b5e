"""DuckDB reference query for the final output of the API health stream."""

from quayside.plans.common_sql import RESPONSES

STREAM_FETCH_ERRORS = f"""
WITH {RESPONSES}
SELECT endpoint,
    time_bucket(INTERVAL 15 MINUTE, requested_at) - quarters * INTERVAL 15 MINUTE AS window_start,
    count(*) AS n_requests, count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS n_failed,
    count(*) FILTER (http_status = 429) AS n_throttled
FROM responses, range(4) back(quarters) GROUP BY ALL
"""
