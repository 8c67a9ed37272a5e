"""Reference DuckDB SQL queries used by the tests to verify the capacity jobs."""

from wickwatch.plans.metrics_sql import POINTS
from wickwatch.plans.traffic_sql import CALLS

HEALTH_STATUS = """
SELECT DISTINCT report_id, instance_id, ts, if(model_loaded, 'healthy', 'degraded') AS status,
    if(model_loaded, 'healthy', 'loading') AS model_status,
    CASE WHEN memory.total_bytes > 0 AND memory.available_bytes IS NOT NULL
        THEN if(memory.available_bytes * 10 > memory.total_bytes, 'healthy', 'warning') END AS memory_status,
    CASE WHEN disk.total_bytes > 0 AND disk.free_bytes IS NOT NULL
        THEN if(disk.free_bytes * 10 > disk.total_bytes, 'healthy', 'warning') END AS disk_status,
    round_even(memory.process_bytes * 100 / 1048576, 0) / 100 AS process_mb,
    round_even(memory.available_bytes * 100 / 1048576, 0) / 100 AS available_mb,
    round_even(disk.free_bytes * 100 / 1073741824, 0) / 100 AS disk_free_gb
FROM health_reports"""

RESOURCE_SLO_REPORT = """
SELECT instance_id, ts::DATE AS report_date, count(*) AS reports,
    max(memory.process_bytes) / 1073741824 AS peak_memory_gb,
    CASE WHEN peak_memory_gb < 3 THEN 'target' WHEN peak_memory_gb < 4 THEN 'acceptable'
        WHEN peak_memory_gb <= 4.5 THEN 'degraded' WHEN peak_memory_gb > 4.5 THEN 'critical' END AS memory_band,
    avg(cpu_percent) AS mean_cpu,
    CASE WHEN round(mean_cpu, 6) BETWEEN 70 AND 90 THEN 'target'
        WHEN round(mean_cpu, 6) BETWEEN 50 AND 95 THEN 'acceptable'
        WHEN round(mean_cpu, 6) > 98 THEN 'critical' WHEN mean_cpu IS NOT NULL THEN 'degraded' END AS cpu_band
FROM (SELECT DISTINCT * FROM health_reports) GROUP BY instance_id, report_date"""

MEMORY_GROWTH_TREND = """
WITH readings AS (
    SELECT instance_id, memory.process_bytes / 1048576 AS mb, uptime_seconds / 3600 AS hours,
        uptime_seconds < lag(uptime_seconds) OVER (PARTITION BY instance_id ORDER BY ts, report_id) AS restarted
    FROM (SELECT DISTINCT * FROM health_reports) WHERE mb IS NOT NULL)
SELECT instance_id, count(*) AS reports, regr_slope(mb, hours) AS mb_per_hour,
    CASE WHEN min(mb) < max(mb) THEN corr(mb, hours) END AS correlation, max(mb) AS peak_mb,
    count(*) FILTER (restarted) AS restarts
FROM readings GROUP BY instance_id HAVING count(DISTINCT hours) >= 2"""

LATENCY_LOAD_CORRELATION = f"""
WITH {CALLS}, {POINTS},
loaded AS (
    SELECT c.service, latency_ms, input_rows, CASE WHEN p.ts > started_at - INTERVAL 5 MINUTE THEN p.value END AS level
    FROM predictions c
    ASOF LEFT JOIN (SELECT * FROM points WHERE name = 'api_concurrent_requests') p
        ON p.instance_id = c.instance_id AND p.ts <= started_at
    WHERE latency_ms IS NOT NULL)
SELECT service, count(*) AS calls, count(level) AS matched, avg(level) AS mean_load,
    nullif(corr(latency_ms, level), 'NaN') AS load_correlation,
    nullif(corr(latency_ms, input_rows), 'NaN') AS size_correlation
FROM loaded GROUP BY service"""

LATENCY_BY_CONCURRENCY = f"""
WITH {CALLS},
loads AS (
    SELECT p.call_id, count(q.call_id) AS on_instance
    FROM predictions p LEFT JOIN predictions q ON q.instance_id = p.instance_id AND q.started_at <= p.started_at
        AND epoch_us(p.started_at) < epoch_us(q.started_at) + round(q.latency_ms * 1000)::BIGINT
    GROUP BY ALL)
SELECT coalesce(device, 'unknown') AS device, CASE
        WHEN on_instance <= 1 THEN 'alone' WHEN on_instance <= 10 THEN 'light'
        WHEN on_instance <= 20 THEN 'heavy' ELSE 'overload' END AS load,
    count(*) AS calls, avg((status <> 'success')::INT) AS failure_rate, quantile_cont(latency_ms / 1000, 0.5) AS p50,
    quantile_cont(latency_ms / 1000, 0.95) AS p95, quantile_cont(latency_ms / 1000, 0.99) AS p99
FROM predictions JOIN loads USING (call_id) LEFT JOIN instances USING (instance_id)
GROUP BY ALL"""

BATCHING_OPPORTUNITIES = f"""
WITH {CALLS},
queued AS (
    SELECT service, caller, row_number() OVER burst AS place
    FROM predictions WHERE route = '/v1/predict/single' AND status = 'success'
    WINDOW burst AS (PARTITION BY service, caller, time_bucket(INTERVAL 5 SECOND, started_at), pred_len, sample_count))
SELECT service, caller, count(*) AS single_calls, count(*) FILTER (place % 10 <> 1) AS saved_calls,
    max(place) AS largest_burst
FROM queued GROUP BY ALL HAVING saved_calls > 0"""
