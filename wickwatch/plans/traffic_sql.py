"""DuckDB reference queries that produce the expected results for the traffic job tests."""

CALLS = """
calls AS (SELECT DISTINCT *, coalesce(nullif(container, ''), nullif(client_host, ''), 'unknown') AS caller
    FROM api_calls),
predictions AS (
    SELECT *, path AS route, CASE status_code WHEN 200 THEN 'success'
    WHEN 500 THEN 'error' ELSE 'timeout' END AS status,
        started_at + to_microseconds(round(coalesce(latency_ms, 0) * 1000)::BIGINT) AS ended_at
    FROM calls WHERE path IN ('/v1/predict/single', '/v1/predict/batch') AND status_code IN (200, 500, 504))"""

REQUEST_METRICS = f"""
WITH {CALLS}
SELECT instance_id, route, status, ts, count(*) AS new_calls, (sum(count(*)) OVER so_far)::BIGINT AS requests_total,
    sum(sum(coalesce(latency_ms, 0) / 1000)) OVER so_far AS duration_sum
FROM (SELECT *, make_timestamp((epoch_us(ended_at) + 14999999) // 15000000 * 15000000) AS ts FROM predictions)
GROUP BY instance_id, route, status, ts WINDOW so_far AS (PARTITION BY instance_id, route, status ORDER BY ts)"""

REQUEST_HISTOGRAMS = f"""
WITH {CALLS},
observed AS (
    SELECT service, route, 'duration' AS metric, latency_ms / 1000 AS value,
        unnest('[0.05, 0.1, 0.25, 0.5, 1, 2, 5, 10, inf]'::DOUBLE[]) AS le FROM predictions
    UNION ALL SELECT service, route, 'inference', model_inference_ms / 1000,
        unnest('[0.05, 0.1, 0.5, 1, 2, 5, 10, inf]'::DOUBLE[]) FROM predictions
    UNION ALL SELECT service, route, 'input_size', input_rows,
        unnest('[50, 100, 200, 400, 800, 1600, inf]'::DOUBLE[]) FROM predictions)
SELECT service, route, metric, le, count(*) FILTER (value <= le) AS cumulative, count(*) AS observations,
    sum(value) AS value_sum
FROM observed WHERE value IS NOT NULL GROUP BY ALL"""

REQUEST_RATES = f"""
WITH {CALLS},
counted AS (SELECT service, route, status, started_at
    FROM predictions UNION ALL SELECT service, 'all', 'all', started_at FROM predictions)
SELECT service, route, status, ts, count(*) FILTER (started_at > ts - INTERVAL 1 MINUTE) / 60 AS rate_1m,
    count(*) FILTER (started_at > ts - INTERVAL 5 MINUTE) / 300 AS rate_5m, count(*) / 600 AS rate_10m
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 30 SECOND, started_at), started_at + INTERVAL 10 MINUTE,
        INTERVAL 30 SECOND)) AS ts
    FROM counted)
WHERE ts >= started_at GROUP BY ALL"""

REQUESTS_IN_FLIGHT = f"""
WITH {CALLS}
SELECT a.call_id, a.started_at, count(*) FILTER (b.instance_id = a.instance_id) AS on_instance,
    count(*) FILTER (b.service = a.service) AS in_service, count(*) AS in_fleet
FROM predictions a JOIN predictions b ON b.started_at <= a.started_at AND a.started_at < b.ended_at
WHERE a.ended_at > a.started_at GROUP BY ALL"""

LATENCY_PERCENTILES = f"""
WITH {CALLS},
steps AS (
    SELECT *, lag(le, 1, 0) OVER h AS lower, lag(cumulative, 1, 0) OVER h AS below, 0.95::DOUBLE * observations AS rank
    FROM ({REQUEST_HISTOGRAMS}) WHERE metric = 'duration' WINDOW h AS (PARTITION BY service, route ORDER BY le)),
estimates AS (
    SELECT service, route,
        arg_min(CASE WHEN isinf(le) THEN 10 ELSE lower + (le - lower) * (rank - below) / (cumulative - below) END, le)
            AS bucket_p95
    FROM steps WHERE cumulative >= rank GROUP BY ALL)
SELECT service, route, count(latency_ms) AS calls, quantile_cont(latency_ms / 1000, 0.5) AS p50,
    quantile_cont(latency_ms / 1000, 0.95) AS p95, quantile_cont(latency_ms / 1000, 0.99) AS p99, bucket_p95
FROM predictions JOIN estimates USING (service, route) GROUP BY ALL"""

STATUS_CODE_PROFILE = f"""
WITH {CALLS}
SELECT service, path, count(*) AS calls, count(*) FILTER (status_code = 200) AS s200,
    count(*) FILTER (status_code = 403) AS s403, count(*) FILTER (status_code = 422) AS s422,
    count(*) FILTER (status_code = 429) AS s429, count(*) FILTER (status_code = 500) AS s500,
    count(*) FILTER (status_code = 503) AS s503, count(*) FILTER (status_code = 504) AS s504,
    count(status_code) - s200 - s403 - s422 - s429 - s500 - s503 - s504 AS other_status,
    count(*) - count(status_code) AS no_status
FROM calls GROUP BY service, path"""

SLOWEST_REQUESTS = f"""
WITH {CALLS}
SELECT service, row_number() OVER (PARTITION BY service ORDER BY latency_ms DESC, call_id)::INT AS place, call_id, path,
    status_code, latency_ms, queue_time_ms, model_inference_ms, input_rows,
    model_inference_ms / nullif(latency_ms, 0) AS inference_share
FROM predictions WHERE latency_ms IS NOT NULL QUALIFY place <= 20"""

LANE_ATTRIBUTION = f"""
WITH {CALLS},
routed AS (
    SELECT service, latency_ms, CASE
        WHEN regexp_matches(path, '^/v1/(healthz|readyz|metrics)') THEN 'probe'
        WHEN lower(device_header) IN ('cpu', 'gpu') THEN 'header'
        WHEN contains(lower(path), '/v1/predict/batch') THEN 'batch_path' ELSE 'default' END AS reason,
        CASE reason WHEN 'header' THEN lower(device_header) WHEN 'batch_path' THEN 'gpu' ELSE 'cpu' END AS lane
    FROM calls)
SELECT service, lane, reason, count(*) AS calls, count(*) / sum(count(*)) OVER (PARTITION BY service) AS share,
    avg(latency_ms) AS mean_latency_ms
FROM routed GROUP BY service, lane, reason"""

SLO_REPORT = f"""
WITH {CALLS},
measured AS (
    SELECT service, started_at::DATE AS report_date, quantile_cont(latency_ms / 1000, 0.5) AS p50,
        quantile_cont(latency_ms / 1000, 0.95) AS p95, quantile_cont(latency_ms / 1000, 0.99) AS p99,
        avg((status_code = 500)::INT) AS error_rate, avg((status_code = 504)::INT) AS timeout_rate
    FROM predictions GROUP BY ALL),
bounds(indicator, target, acceptable, critical) AS (
    VALUES ('p50', 1, 2, 5), ('p95', 2, 5, 10), ('p99', 5, 10, 20),
        ('error_rate', 0.001, 0.01, 0.05), ('timeout_rate', 0.0005, 0.005, 0.02))
SELECT service, report_date, indicator, value, CASE
    WHEN value < target THEN 'target' WHEN value < acceptable THEN 'acceptable'
    WHEN value > critical THEN 'critical' ELSE 'degraded' END AS band
FROM (UNPIVOT measured ON p50, p95, p99, error_rate, timeout_rate INTO NAME indicator VALUE value)
JOIN bounds USING (indicator)"""
