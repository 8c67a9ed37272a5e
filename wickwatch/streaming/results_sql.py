"""DuckDB reference queries that the tests use to verify the final results of the streaming jobs."""

from wickwatch.plans.alerts_sql import ALERT_RUNS
from wickwatch.plans.audits_sql import RATE_LIMIT_AUDIT
from wickwatch.plans.candles_sql import HISTORY, TICKS_TO_CANDLES
from wickwatch.plans.logs_sql import RECORDS
from wickwatch.plans.metrics_sql import POINTS
from wickwatch.plans.requests_sql import CACHE_REPLAY, PARSED_REQUESTS
from wickwatch.plans.traffic_sql import CALLS

STREAM_CANDLES = TICKS_TO_CANDLES

STREAM_CANDLE_VALIDATION = f"""
WITH {HISTORY}
SELECT feed_seq, series_id, ts, CASE
    WHEN bad_price THEN 'bad_price' WHEN bad_size THEN 'bad_size' WHEN low_too_high THEN 'low_too_high'
    WHEN high_too_low THEN 'high_too_low' WHEN ts <= last_ts THEN 'not_ascending' ELSE 'ok' END AS verdict, last_ts
FROM (
    SELECT *, max(ts) FILTER (valid)
        OVER (PARTITION BY series_id ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ts
    FROM checked)"""

STREAM_FORECAST_REFRESH = f"""
WITH {HISTORY},
contexts AS (
    SELECT series_id, max(ts) AS origin_ts, coalesce(min(gap), 60000000) AS gap, list(close ORDER BY ts) AS c,
        unnest(range(1, 121))::INT AS step
    FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series_id ORDER BY ts)) AS gap FROM history
        WHERE i > n - 400)
    GROUP BY series_id)
SELECT series_id, step, origin_ts, origin_ts + to_microseconds(step * gap) AS ts, len(c)::INT AS context_rows,
    c[-1] + step * (c[-1] - c[1]) / greatest(len(c) - 1, 1) AS close
FROM contexts"""

STREAM_PREDICT_REQUESTS = f"""
WITH {PARSED_REQUESTS}
SELECT horizons.*,
    CASE WHEN isfinite(c[1])
        AND isfinite(c[-1]) THEN c[-1] + step * (c[-1] - c[1]) / greatest(len(c) - 1, 1) END AS close
FROM horizons
JOIN (SELECT request_no, item_pos, list(close ORDER BY pos)[-512:] AS c FROM inputs GROUP BY ALL)
    USING (request_no, item_pos)"""

STREAM_REQUEST_COALESCING = f"""
WITH RECURSIVE {CACHE_REPLAY}
SELECT request_no, service, route, sent_at FROM served WHERE served_by = request_no"""

STREAM_REQUEST_RATES = f"""
WITH {CALLS},
windows AS (
    SELECT service, route, ts, count(*) AS calls, count(*) / 300 AS rate, count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (status = 'timeout') AS timeouts, list(latency_ms) AS latencies
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 30 SECOND, started_at), started_at + INTERVAL 5 MINUTE,
            INTERVAL 30 SECOND)) AS ts
        FROM predictions)
    WHERE ts >= started_at GROUP BY ALL)
SELECT * EXCLUDE (latencies),
    [len([ms FOR ms IN latencies IF ms <= le]) FOR le IN '[50, 100, 250, 500, 1000, 2000, 5000, 10000, inf]'::DOUBLE[]]
        AS buckets
FROM windows"""

STREAM_RATE_LIMIT = f"""
SELECT service, caller, minute_start, max(call_no) AS calls, call_limit, max(call_no) - call_limit AS excess
FROM ({RATE_LIMIT_AUDIT}) GROUP BY service, caller, minute_start, call_limit"""

STREAM_REQUEST_TRACES = f"""
WITH {RECORDS}
SELECT p.line_id AS prediction_line_id, c.line_id AS closing_line_id, request_id,
    round(c.latency_ms - p.latency_ms, 2) AS overhead_ms
FROM records p JOIN records c USING (instance_id, request_id)
WHERE p.message IN ('single prediction completed', 'batch prediction completed') AND c.message = 'request completed'
    AND c.ts BETWEEN p.ts AND p.ts + INTERVAL 5 SECOND"""

STREAM_COUNTER_INCREASE = f"""
WITH {POINTS},
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY instance_id, name, label_text ORDER BY ts) AS previous,
        CASE WHEN value < previous THEN value ELSE value - previous END AS delta
    FROM points WHERE suffix(name, '_total'))
SELECT instance_id, name, label_text AS labels, ts, delta, value < previous AS was_reset,
    sum(delta) OVER (PARTITION BY instance_id, name, label_text ORDER BY ts) AS running_increase
FROM steps WHERE previous IS NOT NULL"""

STREAM_ALERT_STATE = f"""
WITH {ALERT_RUNS}
SELECT instance_id, rule, subject, pending_at AS ts, 'pending' AS state FROM runs
UNION ALL SELECT instance_id, rule, subject, firing_at, 'firing' FROM runs WHERE firing_at <= last_at
UNION ALL SELECT instance_id, rule, subject, last_at + INTERVAL 30 SECOND,
    if(firing_at <= last_at, 'resolved', 'cancelled') FROM runs"""
