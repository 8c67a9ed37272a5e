"""DuckDB reference queries that the tests compare with the availability jobs' results."""

from wickwatch.plans.metrics_sql import POINTS

_MONITORED_TICKS = f"""{POINTS},
ups AS (SELECT * FROM points WHERE name = 'up'),
grid AS (
    SELECT instance_id, service, min(ts) AS since,
        unnest(generate_series(time_bucket(INTERVAL 30 SECOND, min(ts)), max(ts), INTERVAL 30 SECOND)) AS tick
    FROM ups GROUP BY instance_id, service),
watched AS (
    SELECT g.instance_id, g.service, tick, CASE WHEN u.ts > tick - INTERVAL 30 SECOND THEN u.value END AS value,
        max(tick) OVER (PARTITION BY g.instance_id) AS watched_until
    FROM grid g ASOF JOIN ups u ON u.instance_id = g.instance_id AND u.ts <= tick WHERE tick >= since)"""

SERVICE_OUTAGES = f"""
WITH {_MONITORED_TICKS}
SELECT instance_id, min(tick) AS down_from, max(tick) AS down_to, count(value) AS failed_ticks,
    count(*) - count(value) AS absent_ticks, max(tick) < max(watched_until) AS recovered
FROM (
    SELECT *, epoch(tick) / 30 - row_number() OVER (PARTITION BY instance_id ORDER BY tick) AS run
    FROM watched WHERE coalesce(value, 0) = 0)
GROUP BY instance_id, run HAVING count(*) >= 3"""

ERROR_BUDGET = f"""
WITH {_MONITORED_TICKS}
SELECT service, date_trunc('month', tick)::DATE AS month_start, count(*) / 2 AS watched_minutes,
    count(*) FILTER (down) / 2 AS down_minutes, 1 - down_minutes / watched_minutes AS availability,
    43 - down_minutes AS budget_left_minutes, down_minutes * 1000 <= watched_minutes AS target_met
FROM (SELECT service, tick, bool_and(coalesce(value, 0) = 0) AS down FROM watched GROUP BY ALL)
GROUP BY service, month_start"""
