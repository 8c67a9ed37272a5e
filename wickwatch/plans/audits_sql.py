"""DuckDB reference queries that the tests compare with the audit jobs' results."""

from wickwatch.plans.traffic_sql import CALLS

ACCESS_AUDIT = rf"""
WITH {CALLS},
gate AS (
    SELECT call_id, service, path, status_code, security_enabled, CASE
        WHEN container <> '' THEN container
        WHEN client_host IN ('127.0.0.1', '::1', 'localhost') THEN 'localhost'
        ELSE nullif(coalesce(hostname, client_host), '') END AS identity,
        string_split(coalesce(container_whitelist, 'localhost,frontend-app,worker-service,scheduler'), ',') AS entries
    FROM calls LEFT JOIN services USING (service) LEFT JOIN dns_records ON ip = client_host)
SELECT call_id, service, coalesce(identity, 'unknown') AS caller, CASE
        WHEN NOT security_enabled THEN 'disabled'
        WHEN path IN ('/v1/healthz', '/v1/readyz', '/metrics', '/v1/metrics') THEN 'bypass'
        WHEN list_contains([regexp_replace(entry, '^\s+|\s+$', '', 'g') FOR entry IN entries], identity)
            THEN 'authorized'
        ELSE 'unauthorized' END AS decision,
    (decision = 'unauthorized') <> (status_code = 403) AS mismatch
FROM gate"""

RATE_LIMIT_AUDIT = f"""
WITH {CALLS}
SELECT call_id, service, caller, date_trunc('minute', started_at) AS minute_start,
    row_number() OVER (PARTITION BY service, caller, minute_start ORDER BY started_at, call_id) AS call_no,
    coalesce(rate_limit_per_minute, 100) AS call_limit, coalesce(status_code = 429, false) AS enforced
FROM calls LEFT JOIN services USING (service) WHERE rate_limit_enabled IS NOT false QUALIFY call_no > call_limit"""

TIMEOUT_AUDIT = f"""
WITH {CALLS}
SELECT service, path AS endpoint, limit_seconds, count(*) AS calls, count(*) FILTER (status = 'timeout') AS timeouts,
    100 * avg((status = 'timeout')::INT) AS timeout_percent,
    count(*) FILTER (latency_ms > 1000 * limit_seconds) AS over_limit,
    count(*) FILTER (status = 'timeout' AND latency_ms < 1000 * limit_seconds) AS cut_early
FROM (SELECT *, coalesce(inference_timeout_s, 240) AS limit_seconds FROM predictions LEFT JOIN services USING (service))
GROUP BY ALL"""

SIZE_LIMIT_AUDIT = f"""
WITH {CALLS}
SELECT service, caller, 1048576 * coalesce(max_request_size_mb, 10)::BIGINT AS limit_bytes, count(*) AS oversized,
    count(*) FILTER (status_code = 413) AS refused, max(request_size_bytes) AS largest_bytes
FROM calls LEFT JOIN services USING (service) WHERE request_size_bytes > limit_bytes GROUP BY ALL"""
