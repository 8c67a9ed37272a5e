"""DuckDB reference queries for the release jobs, used to compute expected results in tests."""

from wickwatch.plans.alerts_sql import ALERT_RUNS
from wickwatch.plans.traffic_sql import CALLS

RELEASE_GATE = f"""
WITH {ALERT_RUNS},
grid AS (
    SELECT release_id, instance_id, started_at,
        unnest(generate_series(time_bucket(INTERVAL 30 SECOND, started_at), started_at + INTERVAL 30 MINUTE,
            INTERVAL 30 SECOND)) AS ts
    FROM instances),
findings AS (
    SELECT instance_id, ts, bool_or(labels['status'] = 'error' AND increase / 300 >= 0.01) AS errors,
        bool_or(name = 'api_timeouts_total' AND increase / 300 >= 0.005) AS timeouts,
        bool_or(name = 'up' AND latest = 1) AS up
    FROM windows GROUP BY ALL),
slow AS (SELECT DISTINCT instance_id, ts, true AS slow FROM quantiles
    WHERE name LIKE '%duration%' AND level = 'p95' AND value >= 5)
SELECT release_id, count(*) AS checks, count(*) FILTER (errors) AS error_checks,
    count(*) FILTER (s.slow) AS latency_checks,
    count(*) FILTER (timeouts) AS timeout_checks, count(*) FILTER (up IS NOT true) AS down_checks,
    error_checks + latency_checks + timeout_checks + down_checks = 0 AS passed
FROM grid LEFT JOIN findings USING (instance_id, ts) LEFT JOIN slow s USING (instance_id, ts)
WHERE ts > started_at + INTERVAL 1 MINUTE GROUP BY release_id"""

ROLLBACK_TRIGGERS = f"""
WITH {ALERT_RUNS},
conditions(instance_id, ts, reason, hold) AS (
    SELECT instance_id, ts, 'errors', 2 FROM routes GROUP BY ALL HAVING sum(errors) / nullif(sum(requests), 0) > 0.05
    UNION SELECT instance_id, ts, 'latency', 5 FROM buckets WHERE name LIKE '%duration%' GROUP BY instance_id, ts, route
        HAVING sum(increase) FILTER (le = 10) / nullif(sum(increase) FILTER (isinf(le)), 0) < 0.95
    UNION SELECT instance_id, ts, 'down', 1 FROM windows WHERE name = 'up' AND latest = 0
    UNION SELECT instance_id, ts, 'memory', 5 FROM memory WHERE used > 0.95),
triggers AS (
    SELECT * FROM conditions
    QUALIFY lag(ts, 2 * hold) OVER (PARTITION BY instance_id, reason ORDER BY ts) = ts - to_minutes(hold))
SELECT release_id, reason, ts AS triggered_at, instance_id FROM triggers JOIN instances USING (instance_id)
QUALIFY row_number() OVER (PARTITION BY release_id, reason ORDER BY ts, instance_id) = 1"""

CANARY_COMPARISON = f"""
WITH {CALLS},
variants AS (
    SELECT release_id, variant, count(*) AS n, count(*) FILTER (status = 'error') / count(*) AS rate,
        quantile_cont(latency_ms, 0.95) AS p95
    FROM predictions JOIN instances USING (instance_id) GROUP BY ALL)
SELECT release_id, s.n AS stable_calls, c.n AS canary_calls, c.n / (s.n + c.n) AS canary_share,
    s.rate AS stable_error_rate,
    c.rate AS canary_error_rate, s.p95 AS stable_p95_ms, c.p95 AS canary_p95_ms, c.rate > s.rate AS canary_worse
FROM variants s JOIN variants c USING (release_id) WHERE s.variant = 'stable' AND c.variant = 'canary'"""

RELEASE_ERROR_SHIFT = f"""
WITH {CALLS},
releases AS (
    SELECT service, release_id, min(started_at) AS deployed_at,
        lag(release_id) OVER (PARTITION BY service ORDER BY min(started_at), release_id) AS previous_release_id
    FROM instances GROUP BY service, release_id),
evidence AS (
    SELECT r.*, (p.status = 'error')::INT AS failed,
        i.release_id = r.release_id AND p.started_at >= deployed_at
            AND p.started_at < deployed_at + INTERVAL 30 MINUTE AS early,
        i.release_id = previous_release_id AND p.started_at < deployed_at AS earlier
    FROM releases r JOIN instances i USING (service) LEFT JOIN predictions p USING (instance_id))
SELECT service, release_id, deployed_at, previous_release_id, count(*) FILTER (early) AS early_calls,
    avg(failed) FILTER (early) AS early_error_rate, avg(failed) FILTER (earlier) AS previous_error_rate,
    CASE WHEN early_error_rate + previous_error_rate IS NOT NULL
        THEN early_error_rate >= 0.01 AND early_error_rate > previous_error_rate END AS spike
FROM evidence GROUP BY service, release_id, deployed_at, previous_release_id"""
