"""DuckDB reference queries that the tests use to verify the forecast jobs."""

from wickwatch.plans.candles_sql import HISTORY, TICKS_TO_CANDLES

TICKS_TO_FORECAST = f"""
WITH contexts AS (
    SELECT series_id, max(ts) AS origin, list(close ORDER BY ts)[-400:] AS c, unnest(range(1, 13))::INT AS step
    FROM ({TICKS_TO_CANDLES}) GROUP BY series_id)
SELECT series_id, step, origin + to_minutes(step) AS ts, len(c)::INT AS context_rows,
    c[-1] + step * (c[-1] - c[1]) / greatest(len(c) - 1, 1) AS close
FROM contexts"""

FORECAST_BASELINES = f"""
WITH {HISTORY},
contexts AS (
    SELECT series_id, list(close ORDER BY ts) AS c, unnest(range(1, 121))::INT AS step
    FROM history WHERE i > n - 400 GROUP BY series_id)
SELECT series_id, step, c[-1] AS last_close, c[-1] + step * (c[-1] - c[1]) / greatest(len(c) - 1, 1) AS drift_close,
    list_avg(c[-20:]) AS mean_close, CASE WHEN len(c) >= 24 THEN c[len(c) - 23 + (step - 1) % 24] END AS seasonal_close
FROM contexts"""

FORECAST_AR1 = f"""
WITH RECURSIVE {HISTORY},
pairs AS (SELECT *, lag(close) OVER (PARTITION BY series_id ORDER BY ts) AS previous FROM history WHERE i > n - 400),
fits AS (
    SELECT series_id, arg_max(close, ts) AS newest, count(previous) >= 3 AND min(previous) < max(previous) AS fitted,
        CASE WHEN fitted THEN greatest(-1, least(1, regr_slope(close, previous))) ELSE 1 END AS phi,
        CASE WHEN fitted THEN regr_avgy(close, previous) - phi * avg(previous) ELSE 0 END AS intercept
    FROM pairs GROUP BY series_id),
rollout AS (
    SELECT series_id, 0 AS step, phi, intercept, newest AS close FROM fits
    UNION ALL SELECT series_id, step + 1, phi, intercept, intercept + phi * close FROM rollout WHERE step < 120)
SELECT * FROM rollout WHERE step > 0"""

SAMPLING_DISTRIBUTION = f"""
WITH {HISTORY},
bins AS (
    SELECT series_id, round(1000 * ln(close / lag(close) OVER (PARTITION BY series_id ORDER BY ts)))::INT AS bin
    FROM history WHERE i > n - 512),
ranked AS (
    SELECT series_id, bin, count(*) AS observed,
        row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, bin)::INT AS bin_rank
    FROM bins WHERE bin IS NOT NULL GROUP BY series_id, bin),
weighted AS (
    SELECT *, unnest(['default', 'sharp', 'wide']) AS setting, unnest([0, 5, 0]) AS top_k,
        unnest([0.9, 0.9, 1]::DOUBLE[]) AS top_p, pow(observed, 1 / unnest([1, 0.7, 1.3]::DOUBLE[])) AS weight
    FROM ranked),
kept AS (
    SELECT * FROM weighted WHERE top_k = 0 OR bin_rank <= top_k WINDOW s AS (PARTITION BY series_id, setting)
    QUALIFY (sum(weight) OVER (s ORDER BY bin_rank) - weight) / sum(weight) OVER s < top_p - 1e-9)
SELECT series_id, setting, bin, observed, bin_rank,
    weight / sum(weight) OVER (PARTITION BY series_id, setting) AS probability
FROM kept"""

LOOKBACK_BACKTEST = f"""
WITH {HISTORY},
origins AS (SELECT *, unnest([1, 10, 50, 120]) AS horizon
    FROM (SELECT *, unnest([50, 100, 400]) AS lookback FROM history))
SELECT o.series_id, lookback, horizon, count(*) AS origins,
    avg(abs(o.close + horizon * (o.close - f.close) / (lookback - 1) - a.close) / a.close) AS drift_mape,
    avg(abs(o.close - a.close) / a.close) AS last_mape
FROM origins o
JOIN history f ON f.series_id = o.series_id AND f.i = o.i - lookback + 1
JOIN history a ON a.series_id = o.series_id AND a.i = o.i + horizon
GROUP BY ALL"""
