"""Reference DuckDB SQL queries used by the tests to verify the market data jobs."""

HISTORY = """
checked AS (
    SELECT DISTINCT *,
        list_bool_or([p IS NULL OR isnan(p) OR p <= 0 FOR p IN [open, high, low, close]]) AS bad_price,
        list_bool_or([coalesce(isnan(s) OR s < 0, false) FOR s IN [volume, amount]]) AS bad_size,
        low > open OR low > close AS low_too_high,
        high < open OR high < close AS high_too_low,
        NOT (bad_price OR bad_size OR low_too_high OR high_too_low) AS valid,
        list_contains([open, high, low, close, volume, amount], 'Infinity'::DOUBLE) AS infinite
    FROM candles),
history AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i, count(*) OVER (PARTITION BY series_id) AS n
    FROM (
        SELECT series_id, ts, open, high, low, close, coalesce(volume, 0) AS volume, coalesce(amount, 0) AS amount
        FROM checked WHERE valid AND NOT infinite
        QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY feed_seq DESC) = 1))"""

CANDLE_STORE_UPSERT = f"""
WITH {HISTORY}
SELECT series_id, ts, open, high, low, close, volume, amount, feed_seq FROM checked WHERE valid
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY feed_seq DESC) = 1"""

CANDLE_FEED_QUALITY = f"""
WITH {HISTORY},
gaps AS (SELECT series_id, epoch(ts - lag(ts) OVER (PARTITION BY series_id ORDER BY ts)) AS gap FROM history)
SELECT series_id, delivered, delivered - count(*) AS redelivered,
    count(*) FILTER (bad_price) AS bad_price, count(*) FILTER (bad_size) AS bad_size,
    count(*) FILTER (NOT (bad_price OR bad_size OR valid)) AS bad_shape,
    count(*) FILTER (valid AND infinite) AS infinite,
    coalesce(kept, 0) AS history_rows, count(*) FILTER (valid AND NOT infinite) - history_rows AS superseded,
    max_gap_seconds, history_rows >= 10 AS ready
FROM checked
JOIN (SELECT series_id, count(*) AS delivered FROM candles GROUP BY ALL) USING (series_id)
LEFT JOIN (SELECT series_id, count(*) AS kept, max(gap) AS max_gap_seconds FROM gaps GROUP BY ALL) USING (series_id)
GROUP BY series_id, delivered, kept, max_gap_seconds"""

_Z_SCORE = """
    CASE WHEN min({0}) OVER s = max({0}) OVER s THEN 0
    ELSE greatest(-5, least(5, ({0} - avg({0}) OVER s) / (stddev_pop({0}) OVER s + 0.00001))) END AS z_{0}"""

NORMALISED_CONTEXT = f"""
WITH {HISTORY}
SELECT series_id, ts, (i - min(i) OVER s)::INT AS pos,
    {",".join(_Z_SCORE.format(name) for name in ("open", "high", "low", "close", "volume", "amount"))},
    minute(ts)::INT AS minute_of_hour, hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
    day(ts)::INT AS day_of_month, month(ts)::INT AS month_of_year
FROM history WHERE i > n - 512 WINDOW s AS (PARTITION BY series_id)"""

CANDLE_TOKENS = f"""
WITH {HISTORY},
scored AS (
    SELECT series_id, ts, avg(close) OVER s AS mean, stddev_pop(close) OVER s AS sd, {_Z_SCORE.format("close")}
    FROM history WINDOW s AS (PARTITION BY series_id))
SELECT series_id, ts, cell // 32 AS coarse, cell % 32 AS fine,
    mean + (cell - 512) / 100 * (sd + 0.00001) AS decoded_close
FROM (SELECT *, 512 + round(100 * z_close)::INT AS cell FROM scored)"""

CANDLE_RESAMPLE = f"""
WITH {HISTORY}
SELECT series_id, width, date_trunc(width, h.ts)::TIMESTAMP AS ts, arg_min(open, i) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, i) AS close, sum(volume) AS volume, sum(amount) AS amount, count(*) AS bars
FROM (SELECT *, unnest(['hour', 'day']) AS width FROM history) h GROUP BY ALL"""

TICKS_TO_CANDLES = """
SELECT series_id, date_trunc('minute', t.ts) AS ts, first(price ORDER BY t.ts, tick_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY t.ts, tick_id) AS close, sum(size) AS volume, sum(price * size) AS amount,
    count(*) AS trades
FROM (SELECT DISTINCT *, coalesce(quantity, 0) AS size FROM trade_ticks) t
WHERE isfinite(price) AND price > 0 AND isfinite(size) AND size >= 0
GROUP BY ALL"""
