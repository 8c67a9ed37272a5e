"""Reference DuckDB SQL query used by the tests to verify the dashboard job."""

from wickwatch.plans.metrics_sql import FAILURE_RATIOS, FIVE_MINUTES, QUANTILES, WINDOWS

DASHBOARD_PANELS = f"""
WITH {FIVE_MINUTES}, {WINDOWS.format(name="minutes", minutes=1)}, {QUANTILES.format(owner="service")},
ratios AS (SELECT * FROM ({FAILURE_RATIOS}) WHERE requests > 0),
parts(service, ts, panel, legend, value, divisor) AS (
    SELECT service, ts, 'request_rate', labels['route'] || ' ' || labels['status'], increase, 60
        FROM minutes WHERE name = 'api_requests_total'
    UNION ALL SELECT service, ts, 'total_rate', 'total', increase, 60 FROM minutes WHERE name = 'api_requests_total'
    UNION ALL SELECT service, ts, 'p95_latency', route, value, 1 FROM quantiles
        WHERE name LIKE '%duration%' AND level = 'p95'
    UNION ALL SELECT service, ts, 'latency', level || ' ' || route, value, 1 FROM quantiles WHERE name LIKE '%duration%'
    UNION ALL SELECT service, ts, 'failures', 'error ' || route, error_ratio, 1 FROM ratios
    UNION ALL SELECT service, ts, 'failures', 'timeout ' || route, timeout_ratio, 1 FROM ratios
    UNION ALL SELECT service, ts, 'concurrency', 'total', latest, 1 FROM windows WHERE name = 'api_concurrent_requests'
    UNION ALL SELECT service, ts, 'inference', level || ' ' || route, value, 1
        FROM quantiles WHERE name LIKE '%inference%' AND level <> 'p99'
    UNION ALL SELECT service, ts, 'input_size', 'p95 ' || route, value, 1
        FROM quantiles WHERE name LIKE '%input_size%' AND level = 'p95'
    UNION ALL SELECT service, ts, 'security', coalesce(labels['event'], 'rate_limit') || ' ' || labels['container'],
        increase, 300
        FROM windows WHERE name IN ('api_security_events_total', 'api_rate_limit_hits_total'))
SELECT *, CASE panel
    WHEN 'total_rate' THEN CASE WHEN value >= 100 THEN 'red' WHEN value >= 50 THEN 'yellow' ELSE 'green' END
    WHEN 'p95_latency' THEN CASE WHEN value >= 5 THEN 'red' WHEN value >= 2 THEN 'yellow' ELSE 'green' END END AS band
FROM (SELECT service, panel, legend, ts, sum(value) / max(divisor) AS value FROM parts WHERE value IS NOT NULL
    GROUP BY ALL)"""
