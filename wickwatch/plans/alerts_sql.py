"""DuckDB reference queries that the tests compare with the alert jobs' results."""

from wickwatch.plans.logs_sql import LOG_INGEST
from wickwatch.plans.metrics_sql import FIVE_MINUTES, QUANTILES

ALERT_RUNS = f"""{FIVE_MINUTES}, {QUANTILES.format(owner="instance_id")},
routes AS (
    SELECT instance_id, labels['route'] AS route, ts, sum(increase) AS requests,
        sum(increase) FILTER (labels['status'] = 'error') AS errors,
        sum(latest) FILTER (labels['status'] = 'error') AS error_count
    FROM windows WHERE name = 'api_requests_total' GROUP BY ALL),
memory AS (
    SELECT instance_id, u.labels['name'] AS container, ts, u.latest / nullif(l.latest, 0) AS used
    FROM windows u JOIN windows l USING (instance_id, label_text, ts)
    WHERE u.name = 'container_memory_usage_bytes' AND l.name = 'container_spec_memory_limit_bytes'
        AND u.labels['name'] LIKE '%forecast-api%'),
holding(instance_id, ts, rule, subject, hold, severity) AS (
    SELECT instance_id, ts, 'service_down', '', 1, 'critical' FROM windows WHERE name = 'up' AND latest = 0
    UNION ALL SELECT instance_id, ts, 'high_error_rate', route, 2, 'critical'
        FROM routes WHERE errors / nullif(requests, 0) > 0.05
    UNION ALL SELECT instance_id, ts, 'model_not_loaded', route, 5, 'critical'
        FROM routes JOIN windows USING (instance_id, ts) WHERE error_count > 0 AND name = 'up' AND latest = 1
    UNION ALL SELECT instance_id, ts, 'high_latency', route, 5, 'warning'
        FROM quantiles WHERE name = 'api_request_duration_seconds_bucket' AND level = 'p95' AND value > 5
    UNION ALL SELECT instance_id, ts, 'high_timeout_rate', route, 3, 'warning'
        FROM routes JOIN windows USING (instance_id, ts)
        WHERE name = 'api_timeouts_total' AND labels['endpoint'] = route AND increase / nullif(requests, 0) > 0.005
    UNION ALL SELECT instance_id, ts, 'high_memory', container, 5, 'warning' FROM memory WHERE used > 0.9
    UNION ALL SELECT instance_id, ts, 'high_concurrency', '', 5, 'warning'
        FROM windows WHERE name = 'api_concurrent_requests' AND latest > 20
    UNION ALL SELECT instance_id, ts, 'rate_limiting', labels['container'], 5, 'warning'
        FROM windows WHERE name = 'api_rate_limit_hits_total' AND increase / 300 > 1
    UNION ALL SELECT instance_id, ts, 'slow_inference', route, 10, 'info'
        FROM quantiles WHERE name = 'api_model_inference_seconds_bucket' AND level = 'p95' AND value > 3
    UNION ALL SELECT instance_id, ts, 'low_throughput', route, 15, 'info' FROM routes WHERE requests / 300 < 0.1
    UNION ALL SELECT instance_id, ts, 'security_events', labels['container'], 5, 'info'
        FROM windows WHERE name = 'api_security_events_total' AND labels['event'] = 'unauthorized'
            AND increase / 300 > 0.1),
runs AS (
    SELECT instance_id, rule, subject, severity, min(ts) AS pending_at, min(ts) + to_minutes(hold) AS firing_at,
        max(ts) AS last_at
    FROM (SELECT *, epoch(ts) / 30 - row_number() OVER (PARTITION BY instance_id, rule, subject ORDER BY ts) AS run
        FROM holding)
    GROUP BY instance_id, rule, subject, severity, hold, run)"""

_SERVICES = """
SELECT instance_id, first(service ORDER BY samples DESC, service) AS service
FROM (SELECT instance_id, service, count(*) AS samples FROM metric_samples GROUP BY ALL) GROUP BY instance_id"""

ALERT_EVALUATION = f"""
WITH {ALERT_RUNS}
SELECT instance_id, rule, subject, pending_at, service, severity, firing_at, last_at
FROM runs JOIN ({_SERVICES}) USING (instance_id) WHERE firing_at <= last_at"""

ALERT_NOTIFICATIONS = f"""
WITH firing AS (
    SELECT service, rule, severity, ts, count(*) AS alerts,
        epoch(ts) / 30 - row_number() OVER (PARTITION BY service, rule ORDER BY ts) AS run
    FROM (SELECT *, unnest(generate_series(firing_at, last_at, INTERVAL 30 SECOND)) AS ts FROM ({ALERT_EVALUATION}))
    GROUP BY service, rule, severity, ts),
aged AS (SELECT *, epoch(ts - min(ts) OVER (PARTITION BY service, rule, run)) AS age FROM firing)
SELECT service, rule, ts + INTERVAL 10 SECOND AS notify_at,
    CASE severity WHEN 'info' THEN 'default' ELSE severity || '-alerts' END AS receiver,
    (age / 43200)::INT AS repeat_no, alerts
FROM aged WHERE age % 43200 = 0"""

ALERT_REVIEW = f"""
WITH {ALERT_RUNS},
spaced AS (
    SELECT *, pending_at - lag(last_at) OVER (PARTITION BY instance_id, rule, subject ORDER BY pending_at) AS pause
    FROM runs)
SELECT service, rule, count(DISTINCT instance_id) AS instances, count(*) AS runs,
    count(*) FILTER (firing_at > last_at) AS suppressed, count(*) FILTER (firing_at <= last_at) AS fired,
    coalesce(sum(epoch(last_at - firing_at) + 30) FILTER (firing_at <= last_at), 0) / 60 AS firing_minutes,
    count(*) FILTER (pause <= INTERVAL 10 MINUTE) AS flaps
FROM spaced JOIN ({_SERVICES}) USING (instance_id) GROUP BY ALL"""

INCIDENT_REPORTS = f"""
WITH fired AS MATERIALIZED (SELECT row_number() OVER () AS episode, * FROM ({ALERT_EVALUATION})),
seen AS (
    SELECT DISTINCT episode, call_id, status_code, latency_ms,
        coalesce(nullif(container, ''), nullif(client_host, ''), 'unknown') AS caller
    FROM fired JOIN api_calls USING (instance_id)
    WHERE started_at > pending_at - INTERVAL 5 MINUTE AND started_at <= last_at),
said AS (
    SELECT episode, message FROM fired JOIN ({LOG_INGEST}) USING (instance_id)
    WHERE ts > pending_at - INTERVAL 5 MINUTE AND ts <= last_at AND level IN ('WARNING', 'ERROR', 'CRITICAL'))
SELECT instance_id, rule, subject, pending_at, last_at, severity,
    (SELECT count(*) FROM seen WHERE episode = f.episode) AS calls,
    (SELECT count(*) FROM seen WHERE episode = f.episode AND status_code >= 500) AS failed_calls,
    (SELECT count(*) FROM seen WHERE episode = f.episode AND status_code BETWEEN 400 AND 499) AS refused_calls,
    (SELECT call_id FROM seen WHERE episode = f.episode AND latency_ms IS NOT NULL
        ORDER BY latency_ms DESC, call_id LIMIT 1) AS slowest_call_id,
    (SELECT caller FROM seen WHERE episode = f.episode
        GROUP BY caller ORDER BY count(*) DESC, caller LIMIT 1) AS top_caller,
    (SELECT count(*) FROM said WHERE episode = f.episode) AS problem_lines,
    (SELECT message FROM said WHERE episode = f.episode
        GROUP BY message ORDER BY count(*) DESC, message LIMIT 1) AS top_message
FROM fired f"""
