"""DuckDB reference queries that the tests use to verify the log jobs."""

_JSON_NUMBER = "CASE WHEN json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(doc ->> '{0}' AS {1}) END"

RECORDS = rf"""
records AS (
    SELECT line_id, instance_id, service, try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S,%g') AS ts,
        doc ->> 'level' AS level, doc ->> 'logger' AS logger, doc ->> 'message' AS message,
        doc ->> 'request_id' AS request_id, doc ->> 'container' AS container, doc ->> 'client_host' AS client_host,
        doc ->> 'path' AS path, doc ->> 'method' AS method,
        {_JSON_NUMBER.format("status_code", "INT")} AS status_code,
        {_JSON_NUMBER.format("latency_ms", "DOUBLE")} AS latency_ms,
        {_JSON_NUMBER.format("model_inference_ms", "DOUBLE")} AS model_inference_ms,
        {_JSON_NUMBER.format("queue_time_ms", "DOUBLE")} AS queue_time_ms,
        doc ->> 'series_id' AS series_id,
        {_JSON_NUMBER.format("rows", "INT")} AS input_rows,
        {_JSON_NUMBER.format("pred_len", "INT")} AS pred_len,
        {_JSON_NUMBER.format("series_count", "INT")} AS series_count,
        {_JSON_NUMBER.format("request_size_bytes", "BIGINT")} AS request_size_bytes,
        {_JSON_NUMBER.format("response_size_bytes", "BIGINT")} AS response_size_bytes,
        doc ->> 'error_type' AS error_type, doc ->> 'error_message' AS error_message,
        {_JSON_NUMBER.format("timeout_seconds", "DOUBLE")} AS timeout_seconds,
        doc ->> 'exc_info' AS exc_info
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM service_logs)
    WHERE json_type(doc, 'level') = 'VARCHAR' AND json_type(doc, 'message') = 'VARCHAR' AND ts IS NOT NULL
        AND regexp_full_match(doc ->> 'timestamp', '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d,\d\d\d'))"""

LOG_INGEST = f"WITH {RECORDS} SELECT * EXCLUDE (service) FROM records"

LOG_SEARCH = f"""
WITH {RECORDS}
SELECT line_id, phrase, instance_id, ts, level, message
FROM (SELECT *, unnest(['timeout', 'rate limit', 'unauthorized access', 'out of memory']) AS phrase FROM records)
WHERE level IN ('WARNING', 'ERROR', 'CRITICAL')
    AND (contains(lower(message), phrase) OR contains(lower(exc_info), phrase))"""

REQUEST_TRACES = f"""
WITH {RECORDS}
SELECT p.line_id, p.request_id, split_part(p.message, ' ', 1) AS kind, split_part(p.message, ' ', 3) AS outcome,
    c.line_id IS NOT NULL AS closed, c.status_code, p.latency_ms AS prediction_ms, c.latency_ms AS total_ms,
    round(c.latency_ms - p.latency_ms, 2) AS overhead_ms
FROM records p
LEFT JOIN records c ON c.message = 'request completed' AND c.instance_id = p.instance_id AND c.request_id = p.request_id
    AND c.ts BETWEEN p.ts AND p.ts + INTERVAL 5 SECOND
WHERE p.request_id IS NOT NULL AND regexp_full_match(p.message, '(single|batch) prediction (completed|failed|timeout)')
QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY c.ts, c.line_id) = 1"""

ERROR_PATTERNS = f"""
WITH {RECORDS},
failures AS (
    SELECT service, instance_id, ts, [text FOR text IN string_split(exc_info, chr(10)) IF text <> ''][-1] AS raised,
        CASE WHEN raised IS NULL THEN coalesce(error_type, 'unknown') ELSE split_part(raised, ': ', 1) END AS kind,
        CASE WHEN raised IS NULL THEN coalesce(error_message, message) ELSE raised[length(kind) + 3:] END AS detail
    FROM records WHERE level IN ('ERROR', 'CRITICAL'))
SELECT service, kind AS error_type, regexp_replace(detail, '[0-9]+', '#', 'g') AS pattern, count(*) AS failures,
    count(DISTINCT instance_id) AS instances, min(ts) AS first_seen, max(ts) AS last_seen
FROM failures GROUP BY ALL"""

UNAUTHORIZED_SOURCES = f"""
WITH {RECORDS},
refusals AS (
    SELECT service, instance_id, ts, string_split(message[45:-2], ' (IP: ') AS parts
    FROM records WHERE message LIKE 'Unauthorized access attempt from container: % (IP: %)')
SELECT array_to_string(parts[:-2], ' (IP: ') AS container, parts[-1] AS ip, count(*) AS attempts,
    count(DISTINCT service) AS services, count(DISTINCT instance_id) AS instances, min(ts) AS first_seen,
    max(ts) AS last_seen
FROM refusals GROUP BY ALL"""

STARTUP_TIMES = f"""
WITH {RECORDS},
steps AS (
    SELECT *, CASE WHEN lead(message) OVER later = 'predictor manager ready' THEN epoch(lead(ts) OVER later - ts) END
        AS load_seconds
    FROM records WHERE message IN ('initializing predictor manager', 'predictor manager ready')
    WINDOW later AS (PARTITION BY instance_id ORDER BY ts, line_id))
SELECT line_id, instance_id, row_number() OVER (PARTITION BY instance_id ORDER BY ts, line_id)::INT AS start_no,
    ts AS started_at, load_seconds, coalesce(load_seconds <= 300, false) AS in_time
FROM steps WHERE message = 'initializing predictor manager'"""
